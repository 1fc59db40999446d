"""Partition-replacing writes shared by the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.runtime import path_exists, written


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into the partitions it holds, replacing exactly those partitions.

    If there is a table, the rows are written elsewhere first, as compressed Parquet,
    so ``df`` may be computed from the very partitions it replaces."""
    stable = written(df, "replacing") if path_exists(df.sparkSession, path) else df
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def kept_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, without rows as long as no batch has come."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
