"""tablewright: cleaning, profiling, summarising and forecasting of tables on Spark.

Every public function maps DataFrames to DataFrames (or writes them), so the
operators compose with ``DataFrame.transform`` and with each other.

* ``tablewright.sources``   - reading uploaded CSV lines and workbooks, writing CSV and workbooks
* ``tablewright.functions`` - column expressions: missing values, rounding, names, periods, parsing
* ``tablewright.operators`` - cleaning, merging, aggregating, profiling, outliers, series, forecasts
* ``tablewright.plans``     - the named jobs over the retail tables, each taking ``(spark, data_dir)``
* ``tablewright.streaming`` - incremental ingest, upsert and monitoring jobs
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python tasks (pandas UDFs, applyInPandas) carry this package's code with
    # them, so executors need not have it installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
