"""Exact order statistics that never gather a whole group into one task.

Equal values are counted first, so repeats cost nothing more. The different values of a group
are then cut into parts of about equal size, and the parts' counts tell which part holds a wanted
rank. Only that part is sorted. Where the cuts lie changes the work, never the result.

Quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted values,
the rule of numpy, pandas and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.values import q


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the key columns are kept once, from the left."""
    if not keys:
        return left.crossJoin(right)
    r = right.select([q(k).alias(f"__r_{i}") for i, k in enumerate(keys)]
                     + [q(c) for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        part = left[k].eqNullSafe(r[f"__r_{i}"])
        cond = part if cond is None else cond & part
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{i}" for i in range(len(keys))])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Per group of ``keys``: ``n`` (present values) and one column per probability.

    ``df`` must have the key columns and a numeric ``value`` column; NULL values
    are skipped (turn NaN into NULL first). Groups without values are absent.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    by = [q(k) for k in keys]
    parts = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = (df.select(*by, q(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
              .groupBy(*by, "__v").agg(F.count("*").alias("__c")))
    groups = counts.groupBy(*by).agg(
        F.sum("__c").alias("__n"), F.percentile_approx("__v", [n / parts for n in range(1, parts)]).alias("__cuts"))
    dealt = null_safe_join(counts, groups, keys).select(
        *by, "__v", "__c", "__n", F.size(F.filter("__cuts", lambda cut: cut < F.col("__v"))).alias("__part"))

    positions = [F.lit(float(p)) * (F.col("__n") - 1) for p in probs]
    ranks = [F.floor(p) + above for p in positions for above in (0, 1)]
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    holding = (dealt.groupBy(*by, "__n", "__part").agg(F.sum("__c").alias("__size"))
               .withColumn("__before", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
               .where(F.exists(F.array(*ranks), lambda r: (r >= F.col("__before")) & (r < F.col("__before") + F.col("__size"))))
               .select(*by, "__part", "__before"))
    upward = Window.partitionBy(*by, "__part").orderBy("__v")
    ranked = null_safe_join(dealt, holding, [*keys, "__part"]).withColumn("__end", F.col("__before") + F.sum("__c").over(upward))
    at = [F.max(F.when((r < F.col("__end")) & (r >= F.col("__end") - F.col("__c")), F.col("__v"))).alias(f"__r{i}")
          for i, r in enumerate(ranks)]
    found = ranked.groupBy(*by, "__n").agg(*at)
    between = []
    for i, (position, name) in enumerate(zip(positions, names)):
        low, high, share = F.col(f"__r{2 * i}"), F.col(f"__r{2 * i + 1}"), position - F.floor(position)
        between.append(F.when(share == 0, low).otherwise(low + (high - low) * share).alias(name))
    return found.select(*by, F.col("__n").alias("n"), *between)


#: Size of the KLL sketches that tell where to cut. The rank of a cut is off by about 0.05% of the values (standard deviation).
SKETCH_SIZE = 4000
#: How far on either side of a quantile the table is cut, as a share of its values: so far that the quantile lies between the cuts.
MARGIN = 0.003


def column_quantiles(df: DataFrame, values: Mapping[str, Column], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of whole columns: for each name in ``values`` one number per probability, None without values.

    The table is read three times instead of being shuffled: once to cut each column closely around the wanted
    ranks, once to count the values below and at each cut, and once for the values between the two cuts that hold
    a rank. NULL values are skipped (turn NaN into NULL first)."""
    df = df.select(*[v.cast("double").alias(f"v{i}") for i, v in enumerate(values.values())])
    columns = [F.col(c) for c in df.columns]
    around = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-MARGIN, MARGIN)})
    sketches = df.agg(*[F.kll_sketch_agg_double(v, SKETCH_SIZE).alias(c) for c, v in zip(df.columns, columns)])
    found = sketches.select(*[F.when(F.kll_sketch_get_n_double(v) > 0, F.kll_sketch_get_quantile_double(v, F.array(*map(F.lit, around)))).alias(c)
                              for c, v in zip(df.columns, columns)]).first()
    cuts = [sorted(set(c or [])) for c in found]
    counted = df.agg(*[F.array(F.count(v), *[F.count(F.when(test, 1)) for cut in own for test in (v < cut, v <= cut)]).alias(f"n{i}")
                       for i, (v, own) in enumerate(zip(columns, cuts))]).first()

    positions = [[p * (n - 1) for p in probs] if n else [] for n, *_ in counted]
    at, between = {}, {}
    for i, (n, *edges) in enumerate(counted):
        for r in {min(floor(p) + above, n - 1) for p in positions[i] for above in (0, 1)}:
            part = bisect_right(edges, r)
            if part % 2:
                at[i, r] = cuts[i][part // 2]
            else:
                between.setdefault((i, part), []).append(r)
    if between:
        at |= _values_between(df, columns, cuts, counted, between)

    def interpolated(i: int, position: float) -> float:
        low, share = at[i, floor(position)], position - floor(position)
        return low + (at[i, floor(position) + 1] - low) * share if share else low

    return {name: [interpolated(i, p) for p in positions[i]] or [None] * len(probs) for i, name in enumerate(values)}


def _values_between(df: DataFrame, columns: Sequence[Column], cuts: Sequence[Sequence[float]], counted: Sequence[Sequence[int]],
                    between: Mapping[tuple[int, int], Sequence[int]]) -> dict[tuple[int, int], float]:
    """The values at ranks that lie between two cuts, by column and rank."""
    inside, cells = [], []
    for k, (i, part) in enumerate(between):
        v, above, below = columns[i], part // 2 - 1, part // 2
        held = v.isNotNull() if above < 0 else v > cuts[i][above]
        inside.append(held & (v < cuts[i][below]) if below < len(cuts[i]) else held)
        cells.append(F.when(inside[-1], F.struct(F.lit(k).alias("k"), v.alias("v"))))
    counts = (df.where(reduce(Column.__or__, inside)).select(F.inline(F.array_compact(F.array(*cells))))
              .groupBy("k", "v").agg(F.count("*").alias("c")))
    before = F.array(*[F.lit(counted[i][part] if part else 0).cast("long") for i, part in between])
    wanted = F.array(*[F.array(*[F.lit(r).cast("long") for r in ranks]) for ranks in between.values()])
    ended = counts.withColumn("end", before[F.col("k")] + F.sum("c").over(Window.partitionBy("k").orderBy("v")))
    held = F.filter(wanted[F.col("k")], lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("c")))
    columns_of = [i for i, _ in between]
    return {(columns_of[row["k"]], row["r"]): row["v"] for row in ended.select("k", "v", F.explode(held).alias("r")).collect()}
