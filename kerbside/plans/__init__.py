"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in ``inputs``. Plans that write data run in a new
workspace, so they never modify production targets, and return the output read back from it.

Where a plan can be expressed in plain SQL, ``sql/<plan>.sql`` contains the equivalent DuckDB query.
The tests compare the two results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]
