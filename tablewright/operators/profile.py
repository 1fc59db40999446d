"""Data-quality profiles: counts, missing cells, duplicates, column statistics.

Each profile is one or two wide aggregates over the table, never an action per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.values import (
    bool_text, is_missing, kind_of, numeric_columns, percent, q, quality_score as score_of, text_columns,
    value_of, without_nans,
)
from tablewright.operators.quantiles import column_quantiles, null_safe_join


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _missing_total(df: DataFrame):
    total = None
    for c in df.columns:
        part = F.count_if(is_missing(df, c))
        total = part if total is None else total + part
    return total if total is not None else F.lit(0)


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, numeric columns and missing cells (NULL or NaN)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).alias("columns"),
                  F.lit(len(numeric_columns(df))).alias("numeric_columns"),
                  _missing_total(df).cast("long").alias("missing_cells"))


def missing_summary(df: DataFrame) -> DataFrame:
    """One row: missing cells, all cells, and the missing percentage (NULL for no rows)."""
    ncols = len(df.columns)
    base = df.agg(_missing_total(df).cast("long").alias("missing_cells"),
                  (F.count(F.lit(1)) * F.lit(ncols)).cast("long").alias("total_cells"))
    return base.withColumn("missing_pct", percent(F.col("missing_cells"), F.col("total_cells")))


def column_completeness(df: DataFrame) -> DataFrame:
    """Per column: present and missing cells, percent missing and distinct present values.

    Each column is grouped by itself, so that a task holds the different values of one column only."""
    parts = []
    for c in df.columns:
        cells = df.groupBy(value_of(df, c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(cells.agg(F.lit(c).alias("column_name"),
                               F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"),
                               F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
                               F.count("value").alias("distinct")))
    return reduce(DataFrame.unionByName, parts).select(
        "column_name", "present", "missing", percent(F.col("missing"), F.col("present") + F.col("missing")).alias("missing_pct"),
        "distinct")


def _row_groups(df: DataFrame, *figures: Column) -> DataFrame:
    """Equal rows grouped, with their count ``__c`` and ``figures``; NULL equals NULL and NaN equals NaN.

    Rows are told apart by 128 bits, two hashes of their cells in opposite order, so that a group takes
    the same little memory however wide the rows are."""
    cells = [q(c) for c in df.columns]
    gaps = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in cells])  # hashes pass over NULL
    return df.groupBy(F.xxhash64(gaps, *cells).alias("__h1"), F.xxhash64(*cells[::-1], gaps).alias("__h2")).agg(
        F.count(F.lit(1)).alias("__c"), *figures)


def _row_counts(df: DataFrame) -> DataFrame:
    """rows and distinct rows; grouping treats NULL = NULL and NaN = NaN."""
    return _row_groups(df).agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("rows"),
                               F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: rows, rows repeating an earlier row in every column, and their share."""
    c = _row_counts(df)
    return c.select("rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    percent(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("duplicate_pct"))


def quality_figures(df: DataFrame) -> DataFrame:
    """rows, missing cells, duplicate rows, both percentages and the quality score, in one pass.

    Missing cells are counted per group of equal rows, so one shuffle serves both figures."""
    ncols = len(df.columns)
    miss = _missing_total(df) if df.columns else F.lit(0)
    groups = _row_groups(df, miss.alias("__m"))
    tot = groups.agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("rows"),
                     F.count(F.lit(1)).cast("long").alias("__d"),
                     F.coalesce(F.sum("__m"), F.lit(0)).cast("long").alias("missing_cells"))
    tot = tot.select("rows", "missing_cells", (F.col("rows") - F.col("__d")).alias("duplicate_rows"),
                     percent(F.col("missing_cells"), F.col("rows") * F.lit(ncols)).alias("missing_pct"),
                     percent(F.col("rows") - F.col("__d"), F.col("rows")).alias("duplicate_pct"))
    return tot.withColumn("quality_score", score_of(F.col("missing_pct"), F.col("duplicate_pct")))


def quality_score(df: DataFrame) -> DataFrame:
    """One row: missing %, duplicate % and max(0, 100 - 0.5 missing% - 0.3 duplicate%)."""
    return quality_figures(df).select("missing_pct", "duplicate_pct", "quality_score")


def type_distribution(df: DataFrame) -> DataFrame:
    """Columns per data type, from the schema alone."""
    spark = df.sparkSession
    counts: dict[str, list] = {}
    for f in df.schema.fields:
        name = f.dataType.simpleString()
        entry = counts.setdefault(name, [0, kind_of(f.dataType) == "number", isinstance(f.dataType, T.StringType)])
        entry[0] += 1
    rows = [(k, v[0], v[1], v[2]) for k, v in counts.items()]
    return spark.createDataFrame(rows, "type_name string, columns int, is_numeric boolean, is_categorical boolean")


def _figures(df: DataFrame, values: Mapping[str, Column], figures: Callable[[str, Column], list[Column]]) -> dict[str, Row]:
    """The aggregates that ``figures`` makes of each column's name and values, all in one pass over the table."""
    found = df.agg(*[F.struct(*figures(c, v)).alias(f"s{i}") for i, (c, v) in enumerate(values.items())]).first()
    return dict(zip(values, found))


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column with values: mean, sample std, bias-corrected skewness and
    excess kurtosis (0.0 where undefined), and IQR and z-score outlier counts."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                      if kind_of(f.dataType) == "number"]
    schema = ("column_name string, mean double, std double, skewness double, kurtosis double, "
              "outliers_iqr long, outliers_zscore long")
    values = {c: value_of(df, c).cast("double") for c in cols}

    def moments(_: str, v: Column) -> list[Column]:
        n, sdp = F.count(v).cast("double"), F.stddev_pop(v)
        sd = F.when(n > 1, sdp * F.sqrt(n / (n - 1)))
        skew = F.when((n >= 3) & (sd > 0), F.skewness(v) * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when((n >= 4) & (sd > 0), ((n + 1) * F.kurtosis(v) + 6) * (n - 1) / ((n - 2) * (n - 3)))
        return [(F.sum(v) / n).alias("mean"), sdp.alias("sdp"), *[
            F.coalesce(x, F.lit(0.0)).alias(name) for name, x in (("std", sd), ("skewness", skew), ("kurtosis", kurt))]]

    def outliers(c: str, v: Column) -> list[Column]:
        (q1, q3), mean, sdp = quartiles[c], F.lit(found[c]["mean"]), F.lit(found[c]["sdp"])
        return [F.count_if((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).alias("iqr"),
                F.count_if((sdp > 0) & (F.abs(v - mean) / sdp > 3)).alias("zscore")]

    found = _figures(df, values, moments) if cols else {}
    values = {c: v for c, v in values.items() if found[c]["mean"] is not None}
    if not values:
        return df.sparkSession.createDataFrame([], schema)
    quartiles = column_quantiles(df, values, [0.25, 0.75])
    out = _figures(df, values, outliers)
    return df.sparkSession.createDataFrame(
        [(c, *[found[c][x] for x in ("mean", "std", "skewness", "kurtosis")], out[c]["iqr"], out[c]["zscore"]) for c in values], schema)


def _text_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value"))
                                for c in columns]))
    return df.select(*[q(k) for k in keep], cells.alias("__c")) \
        .select(*[q(k) for k in keep], "__c.column_name", "__c.value").where(F.col("value").isNotNull())


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column with values: distinct values, the mode (ties to the smallest
    value in code-point order) and its count."""
    cols = list(columns) if columns is not None else text_columns(df)
    counts = _text_long(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("nc"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique"), best.alias("b")) \
        .select("column_name", "unique", F.col("b.v").alias("mode"), (-F.col("b.nc")).alias("mode_count"))


def category_samples(df: DataFrame, order_by: Sequence[str], columns: Sequence[str] | None = None,
                     k: int = 5) -> DataFrame:
    """Per text column with values: distinct count and the first ``k`` distinct
    values in row order (``order_by``, then the value itself).

    The distinct values and the first key of their first rows are found first. Only rows up to
    the k-th of these can hold a sample, so only they are compared by all keys."""
    cols = list(columns) if columns is not None else text_columns(df)
    long = _text_long(df, cols, keep=order_by)
    key = q(order_by[0])
    seen = long.groupBy("column_name", "value").agg(F.min(key).alias("__t"), F.max(key.isNull()).alias("__none"))
    distinct = seen.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    soonest = Window.partitionBy("column_name").orderBy(F.when(~F.col("__none"), F.col("__t")))  # NULL comes first
    until = (seen.withColumn("__rank", F.rank().over(soonest)).where(F.col("__rank") <= k)
             .groupBy("column_name").agg(F.max(F.when(~F.col("__none"), F.col("__t"))).alias("__until")))
    early = long.join(F.broadcast(until), "column_name").where(key.isNull() | (key <= F.col("__until")))
    first = early.groupBy("column_name", "value").agg(F.min(F.struct(*[q(o) for o in order_by])).alias("o"))
    w = Window.partitionBy("column_name").orderBy("o", "value")
    top = first.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    samples = top.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "value"))), lambda s: s["value"]).alias("samples"))
    return distinct.join(samples, "column_name")


def value_counts(df: DataFrame) -> DataFrame:
    """Rows per distinct present value of every text column: column_name, value, count."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df.sparkSession.createDataFrame([], "column_name string, value string, count bigint")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).alias("value")) for c in text]))
    return df.select(cells).where("value is not null").groupBy("column_name", "value").count()


def describe_all(df: DataFrame) -> DataFrame:
    """Long-form descriptive statistics of every column.

    Numbers: count, mean, std, min, 25%, 50%, 75%, max. Timestamps: count, then
    mean, min, quartiles and max as timestamps. Text and booleans: count, unique,
    top (ties to the smallest) and freq. Quartiles are exact and interpolated.
    """
    spark = df.sparkSession
    num = [f.name for f in df.schema.fields if kind_of(f.dataType) == "number"]
    tim = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]
    txt = [f.name for f in df.schema.fields if f.name not in num and f.name not in tim
           and isinstance(f.dataType, (T.StringType, T.BooleanType))]
    parts = []
    cols = [F.col("column_name"), F.col("stat"), F.col("num_value").cast("double"),
            F.col("time_value").cast("timestamp_ntz"), F.col("text_value").cast("string")]
    mv = num + tim
    if mv:
        conv = {c: value_of(df, c) for c in num}
        conv.update({c: _ntz_micros(df, c) for c in tim})
        values = {c: v.cast("double") for c, v in conv.items()}

        def moments(c: str, v: Column) -> list[Column]:
            # The mean of timestamps is taken over exact decimals, so that it keeps microsecond precision.
            mean = F.avg(conv[c].cast("decimal(38,0)")).cast("double") if c in tim else F.avg(v)
            return [F.count(v), mean, F.stddev_samp(v), F.min(v), F.max(v)]

        found, quartiles = _figures(df, values, moments), column_quantiles(df, values, [0.25, 0.5, 0.75])
        st = spark.createDataFrame([(c, *found[c], *quartiles[c]) for c in mv], (
            "column_name string, count long, mean double, std double, min double, max double, p25 double, p50 double, p75 double"))
        stats = ["mean", "std", "min", "25%", "50%", "75%", "max"]
        src = {"mean": "mean", "std": "std", "min": "min", "25%": "p25", "50%": "p50", "75%": "p75", "max": "max"}
        tim_list = F.array(*[F.lit(c) for c in tim]) if tim else F.array().cast("array<string>")
        is_time = F.array_contains(tim_list, F.col("column_name"))
        entries = [F.struct(F.lit("count").alias("stat"), F.coalesce("count", F.lit(0)).cast("double").alias("num"),
                            F.lit(None).cast("double").alias("tm"))]
        for s in stats:
            entries.append(F.struct(F.lit(s).alias("stat"),
                                    F.when(~is_time, F.col(src[s])).alias("num"),
                                    F.when(is_time & F.lit(s != "std"), F.col(src[s])).alias("tm")))
        exploded = st.select("column_name", F.explode(F.array(*entries)).alias("e"))
        exploded = exploded.where(~(is_time & (F.col("e.stat") == "std")))
        parts.append(exploded.select(
            "column_name", F.col("e.stat").alias("stat"), F.col("e.num").alias("num_value"),
            F.timestamp_add("MICROSECOND", F.round(F.col("e.tm")).cast("long"), _epoch()).alias("time_value"),
            F.lit(None).cast("string").alias("text_value")))
    if txt:
        def text(c):
            return bool_text(q(c)) if isinstance(df.schema[c].dataType, T.BooleanType) else q(c)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in txt]))
        long = df.select(cells.alias("__c")).select("__c.column_name", "__c.value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
        present = counts.where(F.col("value").isNotNull())
        best = present.groupBy("column_name").agg(
            F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
            F.min(F.struct((-F.col("c")).alias("nc"), F.col("value").alias("v"))).alias("b"))
        allc = spark.createDataFrame([(c,) for c in txt], "column_name string")
        best = allc.join(best, "column_name", "left")
        entries = F.array(
            F.struct(F.lit("count").alias("stat"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("num"),
                     F.lit(None).cast("string").alias("txt")),
            F.struct(F.lit("unique").alias("stat"), F.col("unique").cast("double").alias("num"),
                     F.lit(None).cast("string").alias("txt")),
            F.struct(F.lit("top").alias("stat"), F.lit(None).cast("double").alias("num"), F.col("b.v").alias("txt")),
            F.struct(F.lit("freq").alias("stat"), (-F.col("b.nc")).cast("double").alias("num"),
                     F.lit(None).cast("string").alias("txt")))
        parts.append(best.select("column_name", F.explode(entries).alias("e")).select(
            "column_name", F.col("e.stat").alias("stat"), F.col("e.num").alias("num_value"),
            F.lit(None).cast("timestamp_ntz").alias("time_value"), F.col("e.txt").alias("text_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


def _ntz_micros(df: DataFrame, c: str):
    """Microseconds since the epoch of a date or timestamp read as wall-clock time."""
    dtype = df.schema[c].dataType
    v = q(c)
    if isinstance(dtype, T.DateType):
        v = v.cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(v)
    return F.timestamp_diff("MICROSECOND", _epoch(), v)


__all__ = ["kpi_summary", "missing_summary", "column_completeness", "duplicate_summary", "quality_figures",
           "quality_score", "type_distribution", "numeric_profile", "categorical_profile", "category_samples",
           "value_counts", "describe_all", "null_safe_join"]
