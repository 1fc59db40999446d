"""Incremental jobs over the till records and door-counter reports.

Each job streams its table's Parquet files (or applies batches) and returns the table
it keeps. ``state_dir`` is the folder for that table and the stream's progress: a job that
is started again with the same one goes on where it stopped. Without it, a run begins anew in
a folder of its own under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.values import percent, quality_score
from tablewright.runtime import read_table, scratch_path
from tablewright.streaming.ingest import (
    batch_figures, distinct_appender, ingest_distinct, run_stream,
)
from tablewright.streaming.merge import latest_wins_order, merge_daily_reports, upsert
from tablewright.streaming.tables import kept_table
from tablewright.plans.schemas import DOOR_COUNTS, TILL_RECORDS
from tablewright.plans.sql_text import SHOP_COLUMNS, shop_clean_select


def stream_txn_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Till records streamed into an append-only table of distinct rows."""
    run = state_dir or scratch_path(spark, "stream_txn_ingest")
    return ingest_distinct(spark, data_dir, "*shop_txn*.parquet", TILL_RECORDS, f"{run}/table", f"{run}/checkpoint",
                           time_column="loaded_at", max_files_per_trigger=files_at_once)


STREAM_TXN_INGEST_SQL = f"SELECT DISTINCT {shop_clean_select()} FROM shop_txn"


def quality_from_figures(figures: DataFrame, distinct_rows: DataFrame, ncols: int) -> DataFrame:
    tot = figures.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.sum("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"))
    d = distinct_rows.agg(F.count(F.lit(1)).alias("__d"))
    out = tot.crossJoin(d).select(
        "rows", "missing_cells", (F.col("rows") - F.col("__d")).alias("duplicate_rows"),
        percent(F.col("missing_cells"), F.col("rows") * F.lit(ncols)).alias("missing_pct"),
        percent(F.col("rows") - F.col("__d"), F.col("rows")).alias("duplicate_pct"))
    return out.withColumn("quality_score", quality_score(F.col("missing_pct"), F.col("duplicate_pct")))


def stream_quality_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Missing cells, duplicate rows and quality score of the till-record feed, kept per batch."""
    run = state_dir or scratch_path(spark, "stream_quality_monitor")
    sink = distinct_appender(f"{run}/distinct", "loaded_at", batch_figures(TILL_RECORDS, f"{run}/figures"))
    run_stream(spark, data_dir, "*shop_txn*.parquet", TILL_RECORDS, f"{run}/checkpoint", sink, files_at_once)
    return quality_from_figures(kept_table(spark, f"{run}/figures", "rows long, missing_cells long"),
                                kept_table(spark, f"{run}/distinct", TILL_RECORDS), len(TILL_RECORDS.fields))


def upsert_txn_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current till records: per record_id the latest load, merged batch by batch in load order."""
    df = read_table(spark, data_dir, "shop_txn")
    target = f"{scratch_path(spark, 'upsert_txn_corrections')}/table"
    order = latest_wins_order("loaded_at", "sales_amount",
                              [c for c in SHOP_COLUMNS if c not in ("loaded_at", "sales_amount")])
    years = [r[0] for r in df.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        upsert(df.where(F.year("loaded_at") == y), target, "record_id", order)
    return spark.read.parquet(target).select(*SHOP_COLUMNS)


UPSERT_TXN_CORRECTIONS_SQL = f"""
SELECT {", ".join(SHOP_COLUMNS)} FROM (
  SELECT {shop_clean_select()},
         row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC NULLS LAST,
                            CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END DESC NULLS LAST,
                            {", ".join(f"{c} ASC NULLS FIRST" for c in SHOP_COLUMNS if c not in ("loaded_at", "sales_amount"))}) AS rn
  FROM shop_txn) WHERE rn = 1
"""


def stream_traffic_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None, files_at_once: int | None = None) -> DataFrame:
    """Daily visitors per store from door-counter reports streamed in report order."""
    run = state_dir or scratch_path(spark, "stream_traffic_daily")
    latest, daily = f"{run}/latest", f"{run}/daily"

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_daily_reports(batch, latest, daily)

    run_stream(spark, data_dir, "*store_traffic*.parquet", DOOR_COUNTS, f"{run}/checkpoint", sink, files_at_once)
    return kept_table(spark, daily, "store_id long, counted_on date, visitors long, sensors int").select(
        "store_id", "counted_on", "visitors", "sensors")


STREAM_TRAFFIC_DAILY_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, counted_on
                                        ORDER BY reported_at DESC, visitors DESC NULLS LAST) AS rn
           FROM store_traffic)
SELECT store_id, counted_on, COALESCE(SUM(visitors), 0)::BIGINT AS visitors, COUNT(DISTINCT sensor_id)::INT AS sensors
FROM l WHERE rn = 1 GROUP BY store_id, counted_on
"""
