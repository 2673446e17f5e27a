"""tabforge: distributed feature engineering and predictive modelling on Spark.

Subpackages:

* ``sources``   -- reading raw tables (with schema checks), feature stores and sinks.
* ``functions`` -- Column-expression building blocks (dates, statistics, hashing, text).
* ``operators`` -- DataFrame-to-DataFrame operators and fitted estimators: profiling,
  ordering, imputation, encoding, scaling, reduction, text, models, metrics, validation.
* ``plans``     -- end-to-end jobs per data set, composed from the operators.
* ``streaming`` -- Structured Streaming jobs over arriving report tables.
"""

__version__ = "0.1.0"
