"""Jobs over analysts' uploaded CSV files: reading, names, types and quality."""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import clean_name, unique_names
from tablewright.functions.parsing import TIME_WORDS, first_layout, parse_by_layout, to_number
from tablewright.functions.values import percent, quality_score as score_of
from tablewright.operators import series
from tablewright.operators.ranges import number_rows
from tablewright.operators.sessions import session_tables, write_session_tables
from tablewright.runtime import materialize, read_table, scratch_path, written
from tablewright.sources.uploads import UploadScan, scan_uploads

#: Months forecast for uploaded files.
HORIZON = 6


def scan(spark: SparkSession, data_dir: str) -> UploadScan:
    return scan_uploads(read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_lines"))


def scan_once(spark: SparkSession, data_dir: str) -> UploadScan:
    """The scan stored once, for jobs that read its parts several times."""
    return scan_uploads(read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_lines"),
                        keep=lambda df: written(df, "scan"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cells of every readable uploaded CSV file."""
    return scan(spark, data_dir).cells


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per uploaded file: kind, shape as read, or the reason it was not read."""
    return scan(spark, data_dir).manifest


@F.pandas_udf(T.StringType())
def _clean_names(names: pd.Series) -> pd.Series:
    return names.map(clean_name)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unique(names: pd.Series) -> pd.Series:
    return names.map(lambda arr: unique_names(list(arr)))


def cleaned_headers(headers: DataFrame) -> DataFrame:
    return headers.select("file_id", "col_pos", "column_name", _clean_names(F.col("column_name")).alias("clean_name"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, de-underscored, title-cased header names of every readable CSV file."""
    return cleaned_headers(scan(spark, data_dir).headers)


def unique_per_file(named: DataFrame, name: str) -> DataFrame:
    """Names of each file made unique (ignoring case) left to right by col_pos."""
    lists = named.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col_pos", F.col(name).alias("n")))),
                    lambda s: s["n"]).alias("names"))
    return lists.select("file_id", F.posexplode(_unique(F.col("names"))).alias("col_pos", "name")) \
        .select("file_id", F.col("col_pos").cast("int"), "name")


def dedupe_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned header names numbered where they repeat within a file."""
    return unique_per_file(cleaned_headers(scan(spark, data_dir).headers), "clean_name")


def _layouts(cells: DataFrame) -> DataFrame:
    """The layout of each (file, column): the first that parses its first present cell."""
    first = cells.where(F.col("cell").isNotNull()).groupBy("file_id", "col_pos").agg(
        F.min_by("cell", "row_no").alias("__first"))
    return first.select("file_id", "col_pos", first_layout(F.col("__first")).alias("layout"))


def _parsed_cells(cells: DataFrame) -> DataFrame:
    with_layout = cells.join(_layouts(cells), ["file_id", "col_pos"], "left")
    return with_layout.withColumn("ts", parse_by_layout(F.col("cell"), F.col("layout")))


def _date_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of date columns with their timestamps. They're stored first, because layouts are found in the
    same cells that are then parsed: otherwise all files would be read and split twice."""
    cells = scan(spark, data_dir).cells.where(F.lower("column_name").contains("date"))
    return _parsed_cells(written(cells.select("file_id", "row_no", "col_pos", "column_name", "cell"), "dates"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps of the cells of date columns, one layout per column."""
    return _date_cells(spark, data_dir).select("file_id", "row_no", "col_pos", "cell", "ts")


def promote_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column: its layout and whether every present cell parses under it."""
    parsed = _date_cells(spark, data_dir)
    out = parsed.groupBy("file_id", "col_pos", "column_name").agg(
        F.first("layout", ignorenulls=True).alias("layout"), F.count("cell").alias("present"),
        F.count("ts").alias("parsed"))
    return out.select("file_id", "col_pos", "column_name", "layout", "present", "parsed",
                      (F.col("layout").isNotNull() & (F.col("parsed") == F.col("present"))
                       & (F.col("present") > 0)).alias("promoted"))


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose name marks a time and whose cells mostly parse as dates."""
    return _time_columns(_parsed_cells(scan(spark, data_dir).cells.where(names_a_time(F.col("column_name")))))


def names_a_time(name: Column) -> Column:
    return reduce(or_, [F.lower(name).contains(word) for word in TIME_WORDS])


def _time_columns(parsed: DataFrame) -> DataFrame:
    found = parsed.groupBy("file_id", "col_pos", "column_name").agg(F.count("cell").alias("present"), F.count("ts").alias("parsed"))
    return found.withColumn("is_time", F.col("parsed") > F.col("present") / 2)


def upload_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of every numeric column of every readable file, and Holt's forecast of the next six months.

    Months go by the file's leftmost column that holds dates. A column needs three dated values, two of
    them different, and three months. A file without such a column gets a row of kind "status"."""
    s = scan_once(spark, data_dir)
    parsed = materialize(_parsed_cells(s.cells.where(names_a_time(F.col("column_name")))))
    first = _time_columns(parsed).where("is_time").groupBy("file_id").agg(F.min("col_pos").alias("col_pos"))
    dates = parsed.where("ts is not null").join(first, ["file_id", "col_pos"], "left_semi").select("file_id", "row_no", "ts")
    numbers = s.cells.where(F.col("kind").isin("bigint", "double") & F.col("number").isNotNull() & ~names_a_time(F.col("column_name")))
    keys = ["file_id", "column_name"]
    dated = materialize(numbers.join(dates, ["file_id", "row_no"]).select(*keys, "ts", "number"))
    usable = dated.groupBy(*keys).agg(F.count("*").alias("n"), (F.min("number") < F.max("number")).alias("varied")).where("n >= 3 and varied")
    months = series.resample_sum(dated.join(usable, keys, "left_semi"), keys, "ts", "number", "M")
    long_enough = months.groupBy(*keys).count().where("count >= 3")
    history = materialize(months.join(long_enough, keys, "left_semi"))
    forecast = series.holt_fixed(history, keys, 0.5, 0.3, HORIZON).join(series.future_calendar(history, keys, "M", HORIZON), [*keys, "step"])
    rest = s.manifest.where("kind = 'csv' and error is null").join(history, "file_id", "left_anti")
    row = lambda df, kind, name, ds, value: df.select("file_id", name.alias("column_name"), F.lit(kind).alias("kind"), ds.alias("ds"), value.alias("value"))
    return (row(history, "history", F.col("column_name"), F.col("ds"), F.col("y"))
            .union(row(forecast, "forecast", F.col("column_name"), F.col("ds"), F.col("yhat")))
            .union(row(rest, "status", F.lit(None).cast("string"), F.lit(None).cast("date"), F.lit(None).cast("double"))))


def merge_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column that two files of a session share: how well its values match, and how many rows merging on it gives."""
    s = scan_once(spark, data_dir)
    sessions = read_table(spark, data_dir, "upload_files").select("file_id", "session_id")
    columns = s.headers.join(sessions, "file_id").select("session_id", "file_id", "column_name", F.col("kind").isin("bigint", "double").alias("numeric"))
    left, right = columns.alias("l"), columns.alias("r")
    shared = (F.col("l.session_id") == F.col("r.session_id")) & (F.col("l.column_name") == F.col("r.column_name")) & (F.col("l.file_id") < F.col("r.file_id"))
    pairs = materialize(left.join(right, shared).select("l.session_id", F.col("l.file_id").alias("left_file_id"), F.col("r.file_id").alias("right_file_id"),
                                                        "l.column_name", (F.col("l.numeric") & F.col("r.numeric")).alias("as_number")))
    counts = s.cells.groupBy("file_id", "column_name", "cell", "number").agg(F.count("*").alias("n"))
    key = ["left_file_id", "right_file_id", "column_name"]
    sides = pairs.select(*key, "as_number", F.inline(F.array(
        F.struct(F.col("left_file_id").alias("file_id"), F.lit(True).alias("on_left")), F.struct(F.col("right_file_id").alias("file_id"), F.lit(False).alias("on_left")))))
    # Equal values of both files meet in one group, so no pair of rows is ever made.
    values = (counts.join(sides, ["file_id", "column_name"])
              .groupBy(*key, F.when(F.col("as_number"), F.col("number")).alias("number"), F.when(~F.col("as_number"), F.col("cell")).alias("text"))
              .agg(*[F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(name) for name, side in (("l", F.col("on_left")), ("r", ~F.col("on_left")))]))
    present, both = F.col("number").isNotNull() | F.col("text").isNotNull(), (F.col("l") > 0) & (F.col("r") > 0)
    figures = values.groupBy(*key).agg(
        F.count_if(present & (F.col("l") > 0)).alias("left_values"), F.count_if(present & (F.col("r") > 0)).alias("right_values"),
        F.count_if(present & both).alias("common_values"), F.sum(F.when(both, F.col("l") * F.col("r")).otherwise(F.col("l") + F.col("r"))).alias("merged_rows"))
    return pairs.join(figures, key, "left").select("session_id", *key, *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("left_values", "right_values", "common_values", "merged_rows")])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns holding at least one number, converted cell by cell."""
    cells = scan(spark, data_dir).cells.where(F.col("kind") == "string")
    withnum = materialize(cells.select("file_id", "row_no", "col_pos", "cell", to_number(F.col("cell")).alias("number")))
    hits = withnum.where(F.col("number").isNotNull()).select("file_id", "col_pos").distinct()
    return withnum.join(hits, ["file_id", "col_pos"], "left_semi").select("file_id", "row_no", "col_pos", "cell", "number")


def _typed_value(kind: F.Column, cell: F.Column, number: F.Column) -> F.Column:
    """A cell's value as compared between rows: numbers by value, booleans by truth, text exactly."""
    return (F.when(kind.isin("bigint", "double"), number.cast("string"))
            .when(kind == "boolean", F.lower(cell)).otherwise(cell))


def file_figures(s: UploadScan) -> DataFrame:
    """Per readable file: rows, columns, missing cells and duplicate rows."""
    files = s.manifest.where((F.col("kind") == "csv") & F.col("error").isNull()).select("file_id", "rows", "columns")
    v = _typed_value(F.col("kind"), F.col("cell"), F.col("number"))
    per_row = s.cells.groupBy("file_id", "row_no").agg(
        F.count_if(F.col("cell").isNull()).alias("__m"),
        F.array_sort(F.collect_list(F.struct("col_pos", v.alias("v")))).alias("__sig"))
    dup = per_row.groupBy("file_id", "__sig").agg(F.count(F.lit(1)).alias("__c"), F.sum("__m").alias("__m"))
    agg = dup.groupBy("file_id").agg(F.sum("__m").alias("missing_cells"),
                                     F.sum(F.col("__c") - 1).alias("duplicate_rows"))
    out = files.join(agg, "file_id", "left")
    return out.select("file_id", "rows", "columns",
                      F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
                      F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"))


def file_quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every readable uploaded CSV file, ranked worst first."""
    figs = file_figures(scan_once(spark, data_dir))
    mp = percent(F.col("missing_cells"), F.col("rows") * F.col("columns"))
    dp = percent(F.col("duplicate_rows"), F.col("rows"))
    scored = materialize(figs.withColumn("quality_score", score_of(mp, dp)))
    worst_first = [F.col("quality_score").isNull(), F.col("quality_score"), F.col("file_id")]
    return number_rows(scored, worst_first, "rank").withColumn("rank", F.col("rank").cast("int"))


def clean_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload session: the quality figures of its CSV files merged on their common column.

    The figures don't need the merged table. A full outer join chain on one key
    gives, for every key value k, the product over files of max(rows with k, 1)
    rows; its missing and distinct rows follow from per-(file, k) figures, so
    each session's figures are a few grouped aggregates over the cells. The tables
    themselves are written as CSV, beside a manifest of the files and their errors."""
    files = read_table(spark, data_dir, "upload_files").select("file_id", "session_id")
    s = scan_once(spark, data_dir)
    folder = scratch_path(spark, "sessions")
    write_session_tables(materialize(session_tables(files, s)), f"{folder}/tables")
    s.manifest.write.parquet(f"{folder}/manifest")
    good = s.manifest.where((F.col("kind") == "csv") & F.col("error").isNull()) \
        .select("file_id", "rows", "columns").join(files, "file_id")
    per_session = good.groupBy("session_id").agg(F.count(F.lit(1)).alias("files_read"),
                                                 F.min("file_id").alias("__first"))
    heads = s.headers.join(good.select("file_id", "session_id"), "file_id")
    shared = heads.groupBy("session_id", "column_name").agg(F.countDistinct("file_id").alias("__n"),
                                                           F.min(F.col("kind").isin("bigint", "double")).alias("__num"))
    shared = shared.join(per_session, "session_id").where((F.col("__n") == F.col("files_read"))
                                                          & (F.col("files_read") > 1))
    keys = shared.groupBy("session_id").agg(F.min(F.struct("column_name", "__num")).alias("__k")) \
        .select("session_id", F.col("__k.column_name").alias("key"), F.col("__k.__num").alias("numeric_key"))
    plan = per_session.join(keys, "session_id", "left")
    # Sessions merging files: every file; other sessions: only their first file.
    members = good.join(plan, "session_id").where(F.col("key").isNotNull() | (F.col("file_id") == F.col("__first")))
    cells = s.cells.join(members.select("file_id", "session_id", "key", "numeric_key"), "file_id")
    v = _typed_value(F.col("kind"), F.col("cell"), F.col("number"))
    is_key = F.col("key").isNotNull() & (F.col("column_name") == F.col("key"))
    key_value = F.when(F.col("numeric_key"), F.col("number").cast("string")).otherwise(F.col("cell"))
    rows = cells.groupBy("session_id", "file_id", "row_no").agg(
        F.max(F.when(is_key, F.struct(key_value.alias("k")))).alias("__key"),
        F.count_if(F.col("cell").isNull() & ~is_key).alias("__m"),
        F.count_if(F.col("cell").isNull() & is_key).alias("__km"),
        F.array_sort(F.collect_list(F.when(~is_key, F.struct("col_pos", v.alias("v"))))).alias("__sig"))
    rows = rows.withColumn("__k", F.col("__key.k"))
    per_fk = rows.groupBy("session_id", "file_id", "__k").agg(
        F.count(F.lit(1)).alias("c"), F.countDistinct("__sig").alias("dist"), F.sum("__m").alias("miss"),
        F.sum("__km").alias("kmiss"))
    per_fk = per_fk.join(members.select("file_id", "columns"), "file_id")
    fileset = members.select("session_id", "file_id", "columns")
    present_keys = per_fk.select("session_id", "__k").distinct()
    grid = present_keys.join(fileset, "session_id")
    pf = per_fk.drop("columns").withColumnRenamed("__k", "__k2").withColumnRenamed("session_id", "__s2") \
        .withColumnRenamed("file_id", "__f2")
    full = grid.join(pf, (grid["session_id"] == pf["__s2"]) & (grid["file_id"] == pf["__f2"])
                     & grid["__k"].eqNullSafe(pf["__k2"]), "left").drop("__k2", "__s2", "__f2")
    full = full.withColumn("c", F.coalesce("c", F.lit(0))).withColumn("dist", F.coalesce("dist", F.lit(0)))
    by_key = full.groupBy("session_id", "__k").agg(
        F.exp(F.sum(F.log(F.greatest(F.col("c"), F.lit(1)).cast("double")))).alias("__rows_d"),
        F.exp(F.sum(F.log(F.greatest(F.col("dist"), F.lit(1)).cast("double")))).alias("__dist_d"),
        F.collect_list(F.struct("c", "miss", "kmiss", "columns")).alias("__parts"))
    by_key = by_key.withColumn("rows_k", F.round("__rows_d").cast("long")) \
        .withColumn("dist_k", F.round("__dist_d").cast("long"))
    part_missing = F.aggregate(
        F.col("__parts"), F.lit(0).cast("long"),
        lambda acc, p: acc + F.when(p["c"] > 0, (p["miss"] * F.col("rows_k") / p["c"]).cast("long"))
        .otherwise(F.col("rows_k") * (p["columns"] - 1)))
    key_missing = F.when(F.col("__k").isNull(), F.col("rows_k")).otherwise(F.lit(0))
    totals = by_key.groupBy("session_id").agg(
        F.sum("rows_k").alias("rows"), F.sum(part_missing + key_missing).alias("__miss_keyed"),
        F.sum(F.col("rows_k") - F.col("dist_k")).alias("duplicate_rows"))
    ncols = members.groupBy("session_id").agg(F.sum("columns").alias("__cols"), F.count(F.lit(1)).alias("__f"))
    out = per_session.join(plan.select("session_id", "key"), "session_id").join(totals, "session_id", "left") \
        .join(ncols, "session_id")
    columns = F.when(F.col("key").isNotNull(), F.col("__cols") - F.col("__f") + 1).otherwise(F.col("__cols"))
    # Sessions without a shared key use their first file; its missing cells include every column.
    figures = file_figures(s).select("file_id", F.col("missing_cells").alias("__fm"),
                                     F.col("duplicate_rows").alias("__fd"), F.col("rows").alias("__fr"))
    out = out.join(figures, out["__first"] == figures["file_id"], "left")
    rows_col = F.when(F.col("key").isNotNull(), F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.col("__fr"))
    miss_col = F.when(F.col("key").isNotNull(), F.coalesce(F.col("__miss_keyed"), F.lit(0))).otherwise(F.col("__fm"))
    dup_col = F.when(F.col("key").isNotNull(), F.coalesce(F.col("duplicate_rows"), F.lit(0))).otherwise(F.col("__fd"))
    res = out.select("session_id", F.col("files_read").cast("int"), rows_col.cast("long").alias("rows"),
                     columns.cast("int").alias("columns"), miss_col.cast("long").alias("missing_cells"),
                     dup_col.cast("long").alias("duplicate_rows"))
    mp = percent(F.col("missing_cells"), F.col("rows") * F.col("columns"))
    dp = percent(F.col("duplicate_rows"), F.col("rows"))
    return res.withColumn("quality_score", score_of(mp, dp))


def clean_upload_sessions_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged, cleaned table of every upload session, written as CSV: its lines, as cells."""
    tables = materialize(session_tables(read_table(spark, data_dir, "upload_files"), scan_once(spark, data_dir)))
    write_session_tables(tables, scratch_path(spark, "session-tables"))
    return tables
