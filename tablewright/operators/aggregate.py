"""Aggregates behind charts: grouped sums, means and counts, pivots, correlations,
histograms, box-plot figures and kernel densities.

Every aggregate is a hash aggregation with a partial (map-side) phase, so a hot
group key is combined before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.values import kind_of, nan_to_null, numeric_columns, q, value_of
from tablewright.operators.convert import promote_timestamps
from tablewright.operators.quantiles import exact_quantiles, null_safe_join

AGGREGATES = ("sum", "mean", "count", "none")
CHART_TYPES = ("bar", "line", "scatter", "histogram", "box", "violin", "heatmap", "pie", "area")


def group_aggregate(df: DataFrame, keys: Sequence[str], y: str | None, how: str) -> DataFrame:
    """Sum, mean or count of ``y`` per distinct key tuple, NULL keys kept as groups.

    sum: sum of present values, 0 when none; mean: mean of present values;
    count: rows in the group, whatever ``y`` holds. NaN counts as missing.
    """
    keys = list(dict.fromkeys(keys))
    if how == "count":
        agg = F.count(F.lit(1)).alias("count")
    elif how == "sum":
        agg = F.coalesce(F.sum(value_of(df, y)), F.lit(0).cast(df.schema[y].dataType)).alias(y)
    elif how == "mean":
        agg = F.avg(value_of(df, y)).alias(y)
    else:
        raise ValueError(f"unknown aggregate {how!r}; use sum, mean or count")
    if not keys:
        return df.agg(agg)
    return df.groupBy(*[q(k) for k in keys]).agg(agg)


def global_aggregate(df: DataFrame, y: str) -> DataFrame:
    """One row: row count, sum of present ``y`` (0 when none) and their mean."""
    v = value_of(df, y)
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(v), F.lit(0.0)).cast("double").alias(f"{y}_sum"),
                  F.avg(v).alias(f"{y}_mean"))


def validate_chart(df: DataFrame, chart_type: str, x: str | None, y: str | None,
                   aggregate: str, group_by: Sequence[str] = ()) -> dict:
    """Normalise a chart request: unknown type becomes bar, unknown columns are
    dropped, an unknown aggregate becomes none, group_by keeps existing distinct names."""
    chart_type = chart_type if chart_type in CHART_TYPES else "bar"
    x = x if x in df.columns else None
    y = y if y in df.columns else None
    aggregate = aggregate if aggregate in AGGREGATES else "none"
    keep = [g for g in dict.fromkeys(group_by) if g in df.columns]
    return {"chart_type": chart_type, "x": x, "y": y, "aggregate": aggregate, "group_by": keep}


def chart_table(df: DataFrame, x: str | None, y: str | None = None, aggregate: str = "none",
                group_by: Sequence[str] = (), chart_type: str = "bar") -> DataFrame:
    """The table behind a chart.

    A text ``x`` becomes timestamps only if every present value parses. With
    aggregate ``none``, or a histogram without ``y``, rows pass through. Otherwise
    the rows are grouped by ``x`` then ``group_by`` (repeats removed) and ``y``
    (default: the first numeric column) is summed, averaged or counted.
    """
    if x is not None and isinstance(df.schema[x].dataType, T.StringType):
        df = promote_timestamps(df, x)
    if aggregate == "none" or (chart_type == "histogram" and y is None):
        return df
    if y is None:
        nums = numeric_columns(df)
        y = nums[0] if nums else None
    keys = [k for k in dict.fromkeys(([x] if x else []) + list(group_by)) if k is not None]
    if aggregate == "count":
        return group_aggregate(df, keys, None, "count")
    if y is None:
        raise ValueError("a sum or mean needs a numeric column")
    return group_aggregate(df, keys, y, aggregate)


def pivot_mean(df: DataFrame, x: str, y: str, value: str, columns: Sequence | None = None) -> DataFrame:
    """Mean of ``value`` for each (y, x) pair, one column per ``x`` value in code-point
    order; pairs without rows give 0. Rows missing x, y or value are dropped first.

    ``columns`` names the ``x`` values wanted. Without it all distinct ones are read
    first, as they become column names; values that differ only in case are apart.
    """
    v = value_of(df, value)
    base = df.select(q(x).alias("__x"), q(y).alias(y), v.alias("__v")).dropna()
    xs = sorted(r[0] for r in base.select("__x").distinct().collect()) if columns is None else list(columns)
    if not xs:
        return base.select(q(y)).distinct()
    place = F.array_position(F.array(*map(F.lit, xs)), F.col("__x"))
    wide = base.select(q(y).alias("__y"), place.alias("__place"), "__v").groupBy("__y").pivot("__place", list(range(1, len(xs) + 1))).agg(F.avg("__v"))
    return wide.fillna(0.0, subset=wide.columns[1:]).toDF(y, *map(str, xs))


#: What is summed up for each pair (a, b) of columns over the rows that have both: see ``_joint_sums``.
PAIR_SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(row_col, col_col, n, r) for every two of ``columns``, in their order, and each with itself: Pearson's r on
    the ``n`` rows where both have a value. NULL under two such rows, or if a column is constant on them.

    Tasks add up products of matrices, values by values and values by presence, so hundreds of columns take one
    pass. Values are taken relative to the mean of some rows, which keeps the sums small."""
    columns, k = list(columns), len(columns)
    values = df.select([value_of(df, c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    near = values.limit(1000).agg(*[F.avg(c).alias(c) for c in values.columns]).first()
    centre = np.array([v or 0.0 for v in near])
    upper = np.triu_indices(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, lowest, highest = np.zeros((len(PAIR_SUMS), k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            found, low, high = _joint_sums(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - centre)
            sums, lowest, highest = sums + found, np.minimum(lowest, low), np.maximum(highest, high)
        parts = [*upper, *(s[upper] for s in sums), lowest[upper], highest[upper], lowest.T[upper], highest.T[upper]]
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32() if i < 2 else pa.float64()) for i, p in enumerate(parts)], names)

    names = ["i", "j", *PAIR_SUMS, "low_a", "high_a", "low_b", "high_b"]
    sums = values.mapInArrow(run, "i int, j int, " + ", ".join(f"{c} double" for c in names[2:])).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in PAIR_SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in names[-4:]])
    pairs = df.sparkSession.range(k * k).select((F.col("id") / k).cast("int").alias("i"), (F.col("id") % k).cast("int").alias("j")).where("i <= j")
    spread = lambda x: F.col("n") * F.col(f"square_{x}") - F.col(f"sum_{x}") * F.col(f"sum_{x}")
    r = (F.col("n") * F.col("product") - F.col("sum_a") * F.col("sum_b")) / (F.sqrt(spread("a")) * F.sqrt(spread("b")))
    varied = (F.col("high_a") > F.col("low_a")) & (F.col("high_b") > F.col("low_b")) & (spread("a") > 0) & (spread("b") > 0)
    r = F.when(varied, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
    named = lambda place: F.get(F.array(*map(F.lit, columns)), F.col(place))
    return pairs.join(sums, ["i", "j"], "left").select(
        named("i").alias("row_col"), named("j").alias("col_col"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), r.alias("r"))


def _joint_sums(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a batch of rows, NaN where missing: ``PAIR_SUMS`` for every pair of columns, and the least and
    greatest value of a column (first axis) among the rows where another (second axis) has one."""
    there = ~np.isnan(v)
    filled, mask = np.where(there, v, 0.0), there.astype("float64")
    totals, squares = filled.T @ mask, (filled ** 2).T @ mask
    low, high = np.empty(totals.shape), np.empty(totals.shape)
    small, large = np.where(there, v, np.inf), np.where(there, v, -np.inf)
    done = {}   # columns with gaps in the same rows share their result
    for n, column in enumerate(np.ascontiguousarray(there.T)):
        same = done.setdefault(column.tobytes(), n)
        if same == n:
            rows = slice(None) if column.all() else column
            low[:, n], high[:, n] = small[rows].min(0, initial=np.inf), large[rows].max(0, initial=-np.inf)
        else:
            low[:, n], high[:, n] = low[:, same], high[:, same]
    return np.stack([mask.T @ mask, totals, totals.T, squares, squares.T, filled.T @ filled]), low, high


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(row_col, col_col, r) for every ordered pair of numeric columns, diagonal included, as by ``pair_correlations``."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if len(cols) < 2:
        raise ValueError("a correlation matrix needs at least two numeric columns")
    both = F.array(F.struct("row_col", "col_col", "r"), F.struct(F.col("col_col").alias("row_col"), F.col("row_col").alias("col_col"), "r"))
    return pair_correlations(df, cols).select(F.explode(F.array_distinct(both)).alias("e")).select("e.*")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts of present values in ``bins`` equal-width bins between min and max.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    Empty bins appear with count 0; one bin when min = max; no rows without values.
    """
    v = value_of(df, column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"))
    stats = stats.where(F.col("n") > 0).select(
        "lo", "hi", F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1)).alias("nb"))
    w = (F.col("hi") - F.col("lo")) / F.col("nb")
    b0 = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1, F.lit(1)), F.col("nb"))
    edge_lo = F.col("lo") + (b0 - 1) * w
    edge_hi = F.col("lo") + b0 * w
    b = (F.when(F.col("nb") == 1, F.lit(1))
         .when((F.col("v") < edge_lo) & (b0 > 1), b0 - 1)
         .when((F.col("v") >= edge_hi) & (b0 < F.col("nb")), b0 + 1)
         .otherwise(b0))
    counts = vals.crossJoin(F.broadcast(stats)).groupBy(b.alias("bin")).count()
    grid = stats.select("lo", "hi", "nb", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("nb")
    out = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("nb"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out


def box_stats(df: DataFrame, group: str | Sequence[str], value: str) -> DataFrame:
    """Per group with values: n, q1, median, q3, whiskers at the last values inside
    the 1.5 IQR fences, and the count of values strictly beyond them."""
    keys = [group] if isinstance(group, str) else list(group)
    base = df.select(*[q(k) for k in keys], value_of(df, value).cast("double").alias("__v"))
    qs = exact_quantiles(base, keys, "__v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = qs.withColumn("__iqr", F.col("q3") - F.col("q1")) \
        .withColumn("__lo", F.col("q1") - 1.5 * F.col("__iqr")) \
        .withColumn("__hi", F.col("q3") + 1.5 * F.col("__iqr"))
    joined = null_safe_join(base.where(F.col("__v").isNotNull()),
                            fenced.select(*[q(k) for k in keys], "__lo", "__hi"), keys)
    reach = joined.groupBy(*[q(k) for k in keys]).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("whisker_high"),
        F.count_if((F.col("__v") < F.col("__lo")) | (F.col("__v") > F.col("__hi"))).alias("outliers"))
    out = null_safe_join(fenced, reach, keys)
    return out.select(*[q(k) for k in keys], "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("long").alias("outliers"))


GRID_POINTS = 100
# Beyond this many bandwidths the standard normal density underflows to 0.0 in
# double precision, so a value adds nothing to grid points farther away.
KERNEL_REACH = 39.0


def violin_density(df: DataFrame, group: str, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` evenly spaced
    grid points from min - 2h to max + 2h, with Silverman's bandwidth
    h = 1.059 min(sd, iqr / 1.349) n^-0.2 (sd alone when iqr is 0).

    Equal values are merged with a weight first, and each value only visits the
    grid points within the kernel's numeric reach, so the work stays near the
    number of distinct values instead of values times grid points.
    """
    base = df.select(q(group), value_of(df, value).cast("double").alias("__v"))
    qs = exact_quantiles(base, [group], "__v", [0.25, 0.75], ["q1", "q3"])
    mom = base.groupBy(q(group)).agg(F.stddev_samp("__v").alias("sd"), F.min("__v").alias("mn"),
                                     F.max("__v").alias("mx"))
    st = null_safe_join(qs, mom, [group])
    iqr = (F.col("q3") - F.col("q1")) / 1.349
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr)).otherwise(F.col("sd"))
    st = st.withColumn("h", 1.059 * spread * F.pow(F.col("n").cast("double"), -0.2)) \
        .where((F.col("n") >= 2) & (F.col("h") > 0)) \
        .withColumn("g0", F.col("mn") - 2 * F.col("h")) \
        .withColumn("step", (F.col("mx") - F.col("mn") + 4 * F.col("h")) / (points - 1))
    weighted = base.where(F.col("__v").isNotNull()).groupBy(q(group), "__v").agg(F.count(F.lit(1)).alias("w"))
    j = null_safe_join(weighted, st.select(q(group), "n", "h", "g0", "step"), [group])
    first = F.greatest(F.lit(0), F.ceil((F.col("__v") - KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("__v") + KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")).cast("int"))
    spread_pts = j.where(first <= last).select(q(group), "__v", "w", "n", "h", "g0", "step",
                                               F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("g0") + F.col("point") * F.col("step")
    z = (x - F.col("__v")) / F.col("h")
    contrib = F.col("w") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    sums = spread_pts.groupBy(q(group), "point").agg(F.sum(contrib).alias("__s"))
    grid = st.select(q(group), "n", "h", "g0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = null_safe_join(grid, sums, [group, "point"], "left")
    return out.select(q(group), F.col("point").cast("int").alias("point"),
                      (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
                      (F.coalesce(F.col("__s"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"))


def approx_numeric_profile(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Per numeric column with values: exact n and mean, and quartiles from a
    ``percentile_approx`` sketch whose rank error is at most n / accuracy."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = value_of(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias(f"p{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                     F.col(f"p{i}")[0].alias("q1"), F.col(f"p{i}")[1].alias("median"), F.col(f"p{i}")[2].alias("q3"))
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("n") > 0)


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per text column: exact count of present cells and a HyperLogLog++ distinct
    count with relative standard deviation ``rsd``."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                      if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(q(c)).alias(f"n{i}"), F.approx_count_distinct(q(c), rsd).alias(f"d{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("present"), F.col(f"d{i}").alias("distinct"))
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


__all__ = ["group_aggregate", "global_aggregate", "validate_chart", "chart_table", "pivot_mean",
           "correlation_matrix", "histogram", "box_stats", "violin_density", "approx_numeric_profile",
           "approx_distinct_profile", "kind_of", "nan_to_null"]
