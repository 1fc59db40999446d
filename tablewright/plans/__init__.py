"""Named jobs over the retail tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame. Where the result is fully
determined by SQL, a ``*_SQL`` constant beside the job states it for DuckDB over
the same tables (registered as views under their names); the tests compare both.
"""
