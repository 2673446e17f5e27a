"""Column-expression building blocks. Everything here returns ``pyspark.sql.Column``
objects, so the work stays inside whole-stage code generation on the executors."""
