"""One-feature isolation forest (Liu, Ting and Zhou, 2008) as a Spark job.

1. A seeded hash keeps a pool of about ``4 * trees * sample_size`` values, the same
   whatever the partitioning.
2. Each tree draws its ``sample_size`` values from the pool by a per-tree hash
   order (a top-k per group, limited inside each partition before the shuffle).
3. ``applyInPandas`` grows the trees, one task per tree.
4. With one feature a tree is a set of intervals with a path length each, so the
   forest is a step function with at most ``trees * sample_size`` steps. That
   bounded table is read on the driver and every value is scored with a binary
   search in an Arrow-batched pandas UDF.
5. Rows scoring above the exact 90th percentile of all scores are returned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.values import q, value_of
from tablewright.operators.quantiles import exact_quantiles

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): the average unsuccessful-search path length in a binary search tree of n keys."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(values: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple[float, float]]:
    """Leaves of one isolation tree as (lower bound, path length), sorted by bound."""
    leaves: list[tuple[float, float]] = []
    stack = [(np.sort(values), -math.inf, 0)]
    while stack:
        vals, lo, depth = stack.pop()
        if depth >= max_depth or len(vals) <= 1 or vals[0] == vals[-1]:
            leaves.append((lo, depth + average_path(len(vals))))
            continue
        split = rng.uniform(vals[0], vals[-1])
        cut = int(np.searchsorted(vals, split, side="left"))
        stack.append((vals[cut:], split, depth + 1))
        stack.append((vals[:cut], lo, depth + 1))
    return sorted(leaves)


def _tree_builder(seed: int, max_depth: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        leaves = grow_tree(pdf["v"].to_numpy(dtype="float64"), rng, max_depth)
        return pd.DataFrame({"tree": tree, "lo": [l for l, _ in leaves], "path": [p for _, p in leaves]})
    return build


def compile_forest(leaves: pd.DataFrame, sample_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The forest as a step function: sorted lower bounds and the score on each step."""
    bounds = np.unique(np.concatenate([[-math.inf], leaves["lo"].to_numpy()]))
    total = np.zeros(len(bounds))
    trees = 0
    for _, t in leaves.groupby("tree"):
        t = t.sort_values("lo")
        idx = np.searchsorted(t["lo"].to_numpy(), bounds, side="right") - 1
        total += t["path"].to_numpy()[idx]
        trees += 1
    mean_path = total / max(trees, 1)
    return bounds, np.power(2.0, -mean_path / average_path(sample_size))


def isolation_scores(df: DataFrame, column: str, keep: Sequence[str], seed: int = 42, trees: int = 100,
                     sample_size: int = 256, max_depth: int = 8) -> DataFrame:
    """(keep..., column, score) for every row with a present value."""
    v = value_of(df, column).cast("double")
    base = df.select(*[q(k) for k in keep], v.alias(column)).where(F.col(column).isNotNull())
    n = base.count()
    if n == 0:
        return base.withColumn("score", F.lit(None).cast("double"))
    psi = min(sample_size, n)
    rate = min(1.0, 4.0 * trees * sample_size / n)
    row_hash = F.xxhash64(F.lit(seed), *[q(k) for k in keep], F.col(column))
    unit = (F.pmod(row_hash, F.lit(1 << 52)).cast("double") / float(1 << 52))
    pool = base.select(F.col(column).alias("v"), row_hash.alias("h")).where(unit < F.lit(rate))
    drawn = pool.select("v", "h", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")) \
        .withColumn("k", F.xxhash64(F.lit(seed), F.col("tree"), F.col("h")))
    w = Window.partitionBy("tree").orderBy("k", "v")
    samples = drawn.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= psi).select("tree", "v")
    leaves = samples.groupBy("tree").applyInPandas(_tree_builder(seed, max_depth),
                                                   "tree int, lo double, path double").toPandas()
    bounds, scores = compile_forest(leaves, psi)

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        idx = np.searchsorted(bounds, values.to_numpy(dtype="float64"), side="right") - 1
        return pd.Series(scores[np.clip(idx, 0, len(scores) - 1)])

    return base.withColumn("score", score(F.col(column)))


def isolation_outliers(df: DataFrame, column: str, keep: Sequence[str], seed: int = 42, trees: int = 100,
                       sample_size: int = 256, max_depth: int = 8, share: float = 0.1) -> DataFrame:
    """Rows whose isolation score exceeds the (1 - share) quantile of all scores."""
    scored = isolation_scores(df, column, keep, seed, trees, sample_size, max_depth)
    cut = exact_quantiles(scored, [], "score", [1.0 - share], ["cut"]).select("cut")
    return scored.crossJoin(F.broadcast(cut)).where(F.col("score") > F.col("cut")).drop("cut")
