"""Best-two-fit packing of token pieces into sequences of a fixed size.

A sequence is filled greedily, largest piece first. Then its smallest piece is replaced by
two unpacked ones if they fill the widened gap better. Pieces of one length are
interchangeable, so the plan is drawn up over the count of each length: a filling that works
once is used as often as the counts allow. The plan's size depends on the capacity alone,
and pieces take their places by their rank among those of the same length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Ranks per length in the lookup key of a plan.
RANKS = 1 << 48


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Place every row in a sequence of at most ``capacity`` tokens.

    Returns the rows with ``sequence_id`` (from 0) and ``offset``, its first position there;
    sequences have no gaps. Other columns are carried along, so leave out what is large.
    Lengths must lie between 1 and ``capacity``. ``pieces`` is read three times and must be
    the same each time: materialise it first.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.select(*names, F.pmod(F.xxhash64(*names), F.lit(shares)).alias("share_"), F.col(length_col).alias("length_"))
    counts = rows.groupBy("length_", "share_").agg(F.count("*").alias("n_"))
    totals = {n: c for n, c in counts.groupBy("length_").agg(F.sum("n_")).collect()}  # at most one row per length
    if any(n is None or not 1 <= n <= capacity for n in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    before = Window.partitionBy("length_").orderBy("share_").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length_", "share_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("first_"))
    within = Window.partitionBy("length_", "share_").orderBy(*names)
    plan = plan_sequences(totals, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), places(plan, length.to_numpy(), rank.to_numpy()))))

    return (rows.join(firsts, ["length_", "share_"])
            .withColumn("place_", place("length_", F.col("first_") + F.row_number().over(within) - 1))
            .select(*names, "place_.sequence_id", "place_.offset"))


def places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks (from 0) within them."""
    key, sequence, each, offset = plan
    row = np.searchsorted(key, length * RANKS + rank, side="right") - 1
    nth = length * RANKS + rank - key[row]
    return sequence[row] + nth // each[row], offset[row] + nth % each[row] * length


def plan_sequences(totals: dict[int, int], capacity: int) -> np.ndarray:
    """Fill sequences with pieces given as counts by length.

    Returns columns of runs: the first length and rank as a key, the first sequence, pieces
    per sequence, and the offset of the first of them.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in totals.items():
        left[length] = n
    taken, runs, sequence = np.zeros_like(left), [], 0
    while left.any():
        filling = _fill(left, capacity)
        lengths, each = np.unique(filling, return_counts=True)
        times = 1 + int((left[lengths] // each).min())
        left[lengths] -= each * (times - 1)
        offset = 0
        for length, n in zip(lengths[::-1].tolist(), each[::-1].tolist()):
            runs.append((length * RANKS + int(taken[length]), sequence, n, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Take one sequence's pieces out of ``left``."""
    sizes, filling, free = np.arange(capacity + 1), [], capacity
    largest = lambda: np.maximum.accumulate(np.where(left > 0, sizes, 0))  # that fits into each gap
    while size := int(largest()[free]):
        left[size] -= 1
        filling.append(size)
        free -= size
    smallest = filling[-1]
    gap = free + smallest
    if free and gap > 1:
        fits, first = largest(), np.flatnonzero(left[:gap])
        second = fits[gap - first]
        alone = (second == first) & (left[first] < 2)
        second = np.where(alone, fits[np.maximum(first - 1, 0)], second)
        both = np.where(second > 0, first + second, 0)
        if len(both) and both.max() > smallest:
            best = int(both.argmax())
            left[smallest] += 1
            left[first[best]] -= 1
            left[second[best]] -= 1
            filling[-1:] = [int(first[best]), int(second[best])]
    return filling
