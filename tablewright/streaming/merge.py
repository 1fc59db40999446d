"""Keyed merges into partitioned tables: upserts of corrected records and
latest-report tables with daily totals.

A batch touches only the partitions its keys fall into; those partitions are
read, combined with the batch, reduced to one winner per key and written back.
Winners are chosen by a total order, so applying a batch twice, or batches in
pieces, yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.values import q, without_nans
from tablewright.runtime import path_exists
from tablewright.streaming.tables import replace_partitions

BUCKET = "bucket"
MONTH = "month"


def _winners(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def upsert(batch: DataFrame, target: str, key: str, order: Sequence[Column], buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``target`` by ``key``: per key the row first
    in ``order`` wins (newer replaces older, new keys are inserted). The table is
    partitioned by a hash bucket of the key, and only touched buckets are rewritten."""
    spark = batch.sparkSession
    rows = without_nans(batch).withColumn(BUCKET, F.pmod(F.xxhash64(q(key)), F.lit(buckets)).cast("int"))
    if path_exists(spark, target):
        touched = [row[0] for row in rows.select(BUCKET).distinct().collect()]
        old = spark.read.parquet(target).where(F.col(BUCKET).isin(touched)).select(*rows.columns)
        rows = rows.unionByName(old)
    replace_partitions(_winners(rows, [key], order), target, [BUCKET])


def latest_wins_order(time: str, tie: str, rest: Sequence[str]) -> list[Column]:
    """Latest ``time`` first, then the greatest ``tie`` (NULL lowest), then every
    other column, so that only identical rows tie."""
    return [q(time).desc_nulls_last(), q(tie).desc_nulls_last()] + [q(c).asc_nulls_first() for c in rest]


def merge_daily_reports(batch: DataFrame, latest_path: str, daily_path: str) -> None:
    """Fold door-counter reports into (1) the latest report per (sensor_id, counted_on)
    and (2) visitor totals per (store_id, counted_on), rewriting only the months the
    batch touches; both tables are partitioned by month."""
    spark = batch.sparkSession
    order = [F.col("reported_at").desc(), F.col("visitors").desc_nulls_last(), F.col("store_id").asc(),
             F.col("door").asc_nulls_first()]
    rows = batch.select("sensor_id", "store_id", "counted_on", "visitors", "door", "reported_at", F.date_format("counted_on", "yyyyMM").cast("int").alias(MONTH))
    months = [row[0] for row in rows.select(MONTH).distinct().collect()]
    if path_exists(spark, latest_path):
        rows = rows.unionByName(spark.read.parquet(latest_path).where(F.col(MONTH).isin(months)))
    replace_partitions(_winners(rows, ["sensor_id", "counted_on"], order), latest_path, [MONTH])
    fresh = spark.read.parquet(latest_path).where(F.col(MONTH).isin(months))
    daily = fresh.groupBy("store_id", "counted_on", MONTH).agg(
        F.coalesce(F.sum("visitors"), F.lit(0)).cast("long").alias("visitors"),
        F.countDistinct("sensor_id").cast("int").alias("sensors"))
    replace_partitions(daily, daily_path, [MONTH])
