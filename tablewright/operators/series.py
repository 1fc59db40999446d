"""Regular time series from raw rows: resampling with empty periods as zero,
readiness checks, future calendars, sampling frequency and trend summaries.

Series are long tables ``(keys..., ds, y)`` holding many series at once; every
step is a grouped aggregate or a window partitioned by the series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.periods import end_of, period_start, period_starts, shift_start
from tablewright.functions.values import is_missing, q, value_of
from tablewright.operators.quantiles import exact_quantiles, null_safe_join

STATUS_OK = "ok"


def resample_sum(df: DataFrame, keys: Sequence[str], time: str, value: str, freq: str = "M") -> DataFrame:
    """Sums of ``value`` per series and period, labelled by the period's last day.

    Rows without a time are dropped. Every period from a series' first to its last
    appears; periods without rows, or with no present value, give 0."""
    keys = list(keys)
    v = value_of(df, value)
    rows = df.where(q(time).isNotNull()).select(*[q(k) for k in keys], period_start(q(time), freq).alias("__p"),
                                               v.alias("__v"))
    zero = F.lit(0).cast(df.schema[value].dataType)
    sums = rows.groupBy(*[q(k) for k in keys], "__p").agg(F.coalesce(F.sum("__v"), zero).alias("y"))
    span = sums.groupBy(*[q(k) for k in keys]).agg(F.min("__p").alias("__a"), F.max("__p").alias("__b"))
    grid = span.select(*[q(k) for k in keys], F.explode(period_starts(F.col("__a"), F.col("__b"), freq)).alias("__p"))
    out = null_safe_join(grid, sums, keys + ["__p"], "left")
    return out.select(*[q(k) for k in keys], end_of(F.col("__p"), freq).alias("ds"),
                      F.coalesce(F.col("y"), zero).alias("y"))


def prepare_series(df: DataFrame, key: str, time: str, value: str, freq: str = "M",
                   min_points: int = 3) -> DataFrame:
    """One regular series per key with a status.

    Rows missing the key, the time or the value are dropped; a key needs
    ``min_points`` rows left and ``min_points`` periods after resampling, else it
    gets one row with NULL ds and y and status "too few points"."""
    clean = df.where(q(key).isNotNull() & q(time).isNotNull() & ~is_missing(df, value)) \
        .select(q(key), q(time), value_of(df, value).cast("double").alias(value))
    series = resample_sum(clean, [key], time, value, freq).withColumnRenamed(value, "y")
    points = clean.groupBy(q(key)).agg(F.count(F.lit(1)).alias("__rows"))
    periods = series.groupBy(q(key)).agg(F.count(F.lit(1)).alias("__periods"))
    ready = points.join(periods, key, "left") \
        .withColumn("__ok", (F.col("__rows") >= min_points) & (F.coalesce(F.col("__periods"), F.lit(0)) >= min_points))
    good = series.join(ready.where("__ok").select(key), key).select(q(key), "ds", F.col("y").cast("double"),
                                                                     F.lit(STATUS_OK).alias("status"))
    bad = ready.where(~F.col("__ok")).select(q(key), F.lit(None).cast("date").alias("ds"),
                                             F.lit(None).cast("double").alias("y"),
                                             F.lit("too few points").alias("status"))
    return good.unionByName(bad)


def future_calendar(series: DataFrame, keys: Sequence[str], freq: str = "M", horizon: int = 6) -> DataFrame:
    """(keys..., step, ds): the ``horizon`` period ends after each series' last ds."""
    if not 3 <= horizon <= 24:
        raise ValueError("horizon must be between 3 and 24 periods")
    last = series.where(F.col("ds").isNotNull()).groupBy(*[q(k) for k in keys]).agg(F.max("ds").alias("__last"))
    steps = last.select(*[q(k) for k in keys], "__last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    start = period_start(F.col("__last"), freq)
    return steps.select(*[q(k) for k in keys], F.col("step").cast("int"),
                        end_of(shift_start(start, freq, F.col("step")), freq).alias("ds"))


def frequency_of(median_gap_days: Column) -> Column:
    """D up to 1 day, W up to 7, M up to 31, else Q; M when unknown."""
    g = median_gap_days
    return (F.when(g.isNull(), F.lit("M")).when(g <= 1, F.lit("D")).when(g <= 7, F.lit("W"))
            .when(g <= 31, F.lit("M")).otherwise(F.lit("Q")))


def infer_frequency(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """(keys..., days, median_gap_days, freq) from the median gap between successive
    distinct dates of each series. The window is partitioned by the series keys."""
    keys = list(keys)
    dates = df.where(q(time).isNotNull()).select(*[q(k) for k in keys], F.to_date(q(time)).alias("__d")).distinct()
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy("__d")
    gaps = dates.withColumn("gap", F.datediff(F.col("__d"), F.lag("__d").over(w)).cast("double"))
    counts = dates.groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias("days"))
    med = exact_quantiles(gaps.where(F.col("gap").isNotNull()), keys, "gap", [0.5], ["median_gap_days"]).drop("n")
    out = null_safe_join(counts, med, keys, "left")
    return out.select(*[q(k) for k in keys], "days", "median_gap_days",
                      frequency_of(F.col("median_gap_days")).alias("freq"))


def trend_summary(df: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[Column]) -> DataFrame:
    """Per series with at least 3 present values and positive sample variance:
    count, mean, std, min, max and whether the last present value (in ``order_by``
    order) is above, below or equal to the first."""
    keys = list(keys)
    v = value_of(df, value)
    present = df.where(v.isNotNull())
    order = F.struct(*order_by)
    stats = present.groupBy(*[q(k) for k in keys]).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.var_samp(v).alias("__var"),
        F.min_by(v, order).alias("__first"), F.max_by(v, order).alias("__last"))
    trend = (F.when(F.col("__last") > F.col("__first"), F.lit("increasing"))
             .when(F.col("__last") < F.col("__first"), F.lit("decreasing")).otherwise(F.lit("stable")))
    return stats.where((F.col("count") >= 3) & (F.col("__var") > 0)) \
        .select(*[q(k) for k in keys], "count", "mean", "std", "min", "max", trend.alias("trend"))


def holt_fixed(series: DataFrame, keys: Sequence[str], alpha: float, beta: float, horizon: int = 6) -> DataFrame:
    """Holt's linear trend with given smoothing parameters, run JVM-side.

    Each series (its periods, not its raw rows) is gathered in ds order and folded
    with ``aggregate``: l1 = y1, b1 = y2 - y1, then the usual level and trend
    updates. Returns (keys..., step, yhat) for series of at least two points."""
    keys = list(keys)
    pts = series.where(F.col("ds").isNotNull()).groupBy(*[q(k) for k in keys]).agg(
        F.array_sort(F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y")))).alias("__s"))
    pts = pts.where(F.size("__s") >= 2)
    ys = F.transform(F.col("__s"), lambda s: s["y"])
    init = F.struct(ys[0].alias("l"), (ys[1] - ys[0]).alias("b"))
    a, b = F.lit(float(alpha)), F.lit(float(beta))

    def step(acc, y):
        level = a * y + (F.lit(1.0) - a) * (acc["l"] + acc["b"])
        trend = b * (level - acc["l"]) + (F.lit(1.0) - b) * acc["b"]
        return F.struct(level.alias("l"), trend.alias("b"))

    state = F.aggregate(F.slice(ys, 2, F.size(ys)), init, step)
    out = pts.select(*[q(k) for k in keys], state.alias("__st"),
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return out.select(*[q(k) for k in keys], F.col("step").cast("int"),
                      (F.col("__st.l") + F.col("step") * F.col("__st.b")).alias("yhat"))
