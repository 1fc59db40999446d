"""Outlier detection on one numeric column. Missing values are never outliers.

Statistics come from one small aggregate that is broadcast back onto the rows, so
no method needs a window over the whole table or a collect of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.values import q, value_of
from tablewright.operators.quantiles import exact_quantiles, null_safe_join


def iqr_fences(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., n, q1, q3, low, high): fences q1 - 1.5 IQR and q3 + 1.5 IQR of
    linearly interpolated quartiles of the present values."""
    base = df.select(*[q(k) for k in keys], value_of(df, column).cast("double").alias("__v"))
    qs = exact_quantiles(base, keys, "__v", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return qs.withColumn("low", F.col("q1") - 1.5 * iqr).withColumn("high", F.col("q3") + 1.5 * iqr)


def _iqr_predicate(df: DataFrame, column: str) -> Column:
    v = value_of(df, column)
    return (v < F.col("__low")) | (v > F.col("__high"))


def _with_iqr_bounds(df: DataFrame, column: str) -> DataFrame:
    fences = iqr_fences(df, column).select(F.col("low").alias("__low"), F.col("high").alias("__high"))
    # At most one row: the fences of the whole column.
    return df.join(F.broadcast(fences), how="left")


def outliers_iqr(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value lies strictly outside the 1.5 IQR fences."""
    out = _with_iqr_bounds(df, column)
    return out.where(_iqr_predicate(df, column)).select(*[q(c) for c in df.columns])


def outlier_flags(df: DataFrame, column: str, flag: str = "is_outlier") -> DataFrame:
    """Every row with a boolean ``flag``: true exactly for the IQR outliers."""
    out = _with_iqr_bounds(df, column)
    return out.select(*[q(c) for c in df.columns],
                      F.coalesce(_iqr_predicate(df, column), F.lit(False)).alias(flag))


def outliers_zscore(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Rows with |v - mean| / population std > threshold; none when the std is 0."""
    v = value_of(df, column).cast("double")
    st = df.agg(F.avg(v).alias("__mean"), F.stddev_pop(v).alias("__sd"))
    out = df.crossJoin(F.broadcast(st))
    cond = (F.col("__sd") > 0) & (F.abs(v - F.col("__mean")) / F.col("__sd") > F.lit(threshold))
    return out.where(cond).select(*[q(c) for c in df.columns])


def outlier_rates(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Per group (NULL a group of its own): n, q1, q3, fences, outliers and their percentage.

    A group without values gets n 0, NULL figures and 0 outliers."""
    keys = list(keys)
    fences = iqr_fences(df, column, keys)
    v = value_of(df, column)
    groups = df.select(*[q(k) for k in keys]).distinct()
    withf = null_safe_join(df.select(*[q(k) for k in keys], v.cast("double").alias("__v")),
                           fences.select(*[q(k) for k in keys], "low", "high"), keys, "left")
    counts = withf.groupBy(*[q(k) for k in keys]).agg(
        F.count_if((F.col("__v") < F.col("low")) | (F.col("__v") > F.col("high"))).alias("outliers"))
    out = null_safe_join(null_safe_join(groups, fences, keys, "left"), counts, keys, "left")
    return out.select(*[q(k) for k in keys], F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      "q1", "q3", "low", "high",
                      F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
                      F.try_divide(F.col("outliers") * F.lit(100.0), F.col("n").cast("double")).alias("outlier_pct"))
