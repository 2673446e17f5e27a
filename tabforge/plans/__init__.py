"""End-to-end jobs, one module per data set.  Every job is a function of
``(spark, tables_dir)`` that reads the raw tables it needs from ``tables_dir``
and returns a DataFrame; jobs that persist results also write them."""
