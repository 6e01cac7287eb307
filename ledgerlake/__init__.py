"""ledgerlake: invoice lines to a checked star schema and sales reports, on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   — reading, landing and writing tables (Parquet, workbooks, CSV, JDBC).
* ``functions`` — column expressions (text cleaning, money, dates, keys, classification).
* ``operators`` — reusable distributed building blocks (de-duplication, modal values,
  dense numbering and tiles, data checks, running maxima).
* ``plans``     — the two modelling profiles (``warehouse`` and ``etl``), analytics,
  data-quality reports and the build jobs that store results.
* ``streaming`` — Structured Streaming versions of staging and the incremental reports.
* ``jobs``      — one ``(spark, data_dir)`` function per published query.
"""

__version__ = "0.1.0"
