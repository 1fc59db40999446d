"""Append-only ingest of till records with whole-row de-duplication.

Each micro-batch drops repeats within itself and rows already in the table (by a
null-safe comparison of every column, NaN read as NULL), then writes its new rows
to the partition ``batch_id = <id>``. A batch re-run after a failure overwrites
its own partition and compares only with earlier batches, so nothing is lost or
repeated. The comparison reads only the table's rows whose load time falls in
the batch's range (exact repeats share their load time), which row-group
statistics let the parquet reader skip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.values import is_missing, q, without_nans
from tablewright.runtime import path_exists
from tablewright.streaming.tables import replace_partitions

BATCH = "batch_id"


def null_safe_anti_join(new: DataFrame, old: DataFrame, columns: list[str]) -> DataFrame:
    cond = None
    for c in columns:
        part = new[c].eqNullSafe(old[c])
        cond = part if cond is None else cond & part
    return new.join(old, cond, "left_anti")


def distinct_appender(target: str, time_column: str | None,
                      on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function appending each batch's new distinct rows to ``target``.

    ``on_batch(raw_batch, new_rows, batch_id)`` may record per-batch figures."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = batch.columns
        rows = without_nans(batch).dropDuplicates()
        if path_exists(spark, target):
            old = _table(spark, target, batch.schema).where(F.col(BATCH) < F.lit(batch_id)).select(*[q(c) for c in cols])
            if time_column is not None:
                bounds = rows.agg(F.min(q(time_column)).alias("lo"), F.max(q(time_column)).alias("hi")).collect()[0]
                if bounds["lo"] is not None:
                    old = old.where(q(time_column).between(bounds["lo"], bounds["hi"]) | q(time_column).isNull())
            rows = null_safe_anti_join(rows, old, cols)
        new = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        replace_partitions(new, target, [BATCH])
        if on_batch is not None:
            written = _table(spark, target, batch.schema) if path_exists(spark, target) else new.limit(0)
            on_batch(batch, written.where(F.col(BATCH) == batch_id), batch_id)
    return write


def _table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The table at ``target``; its schema is given because it may hold no file yet."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(target)


def run_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: T.StructType, checkpoint: str,
               sink: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source_dir`` matching ``file_glob``, then stop.

    A match may also be a folder, as Spark writes tables; all its files are read.
    Progress is kept in ``checkpoint``; a later run resumes after the last
    committed batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}").writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_distinct(spark: SparkSession, source_dir: str, file_glob: str, schema: T.StructType, target: str,
                    checkpoint: str, time_column: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files into an append-only table of distinct rows; return the table."""
    run_stream(spark, source_dir, file_glob, schema, checkpoint, distinct_appender(target, time_column),
               max_files_per_trigger)
    if not path_exists(spark, target):  # no row has arrived yet
        return spark.createDataFrame([], schema)
    return _table(spark, target, schema).select(*[q(f.name) for f in schema.fields])


def batch_figures(schema: T.StructType, figures_path: str):
    """``on_batch`` hook writing (batch_id, rows, missing_cells, new_distinct) per batch."""
    def record(raw: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        miss = None
        for f in schema.fields:
            part = F.count_if(is_missing(raw, f.name))
            miss = part if miss is None else miss + part
        counts = raw.agg(F.count(F.lit(1)).alias("rows"), miss.cast("long").alias("missing_cells"))
        new = new_rows.agg(F.count(F.lit(1)).alias("new_distinct"))
        out = counts.crossJoin(new).withColumn(BATCH, F.lit(batch_id).cast("long"))
        replace_partitions(out, figures_path, [BATCH])
    return record
