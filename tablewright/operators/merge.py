"""Equi-joins on one shared column where missing keys match each other.

The key appears once. A right-hand name that clashes with a name already in the
result gets ``_dup`` (then ``_dup_1``, ``_dup_2``, ... as names are made unique).
Spark chooses the join strategy: a small side under the broadcast threshold is
broadcast, large sides shuffle on the key, and adaptive execution splits skewed keys. For
that, rows that only the right side has are found by a join of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.names import unique_names
from tablewright.functions.values import q

HOW = {"outer": "full", "full": "full", "left": "left", "right": "right", "inner": "inner"}


def _key_type(left: DataFrame, right: DataFrame, key: str) -> T.DataType | None:
    lt, rt = left.schema[key].dataType, right.schema[key].dataType
    if lt == rt:
        return None
    if isinstance(lt, T.NumericType) and isinstance(rt, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def merge(left: DataFrame, right: DataFrame, key: str, how: str = "outer") -> DataFrame:
    """Join on ``key`` with NULL matching NULL. The key is the left value, the right
    one for rows only the right side has. Numeric keys of different types compare
    by value, other mixed keys as text."""
    join_type = HOW[how]
    common = _key_type(left, right, key)
    lk = q(key) if common is None else q(key).cast(common)
    rk = q(key) if common is None else q(key).cast(common)
    taken = {c.lower() for c in left.columns}
    renames = []
    for c in right.columns:
        if c == key:
            continue
        name = c
        if name.lower() in taken:
            name = f"{c}_dup"
            k = 0
            while name.lower() in taken:
                k += 1
                name = f"{c}_dup_{k}"
        taken.add(name.lower())
        renames.append((c, name))
    l2 = left.select(*[q(c).alias(f"__l{i}") for i, c in enumerate(left.columns)], lk.alias("__lk"))
    r2 = right.select(*[q(c).alias(f"__r{i}") for i, (c, _) in enumerate(renames)], rk.alias("__rk"))
    same = F.col("__lk").eqNullSafe(F.col("__rk"))
    if join_type in ("right", "full"):
        # Spark can broadcast the right side of a left or inner join, or split a frequent key on
        # the left. It can do neither for an outer right side, so unmatched rows come separately.
        matched = l2.join(r2, same, "inner" if join_type == "right" else "left")
        joined = matched.unionByName(r2.join(l2.select("__lk").distinct(), same, "left_anti"), allowMissingColumns=True)
    else:
        joined = l2.join(r2, same, join_type)
    if join_type == "right":
        key_col = F.col("__rk")
    elif join_type == "full":
        # A matched pair has equal keys; a right-only row has no left side at all.
        key_col = F.when(F.col("__lk").isNull() & F.col("__rk").isNotNull(), F.col("__rk")).otherwise(F.col("__lk"))
    else:
        key_col = F.col("__lk")
    key_type = common if common is not None else left.schema[key].dataType
    out = []
    for i, c in enumerate(left.columns):
        out.append(key_col.cast(key_type).alias(c) if c == key else F.col(f"__l{i}").alias(c))
    out += [F.col(f"__r{i}").alias(name) for i, (_, name) in enumerate(renames)]
    return joined.select(out)


def common_key(frames: Sequence[DataFrame]) -> str | None:
    """The first name, in code-point order, present in every table; None if there is none."""
    shared = set(frames[0].columns)
    for f in frames[1:]:
        shared &= set(f.columns)
    return sorted(shared)[0] if shared else None


def merge_many(frames: Sequence[DataFrame], how: str = "outer", key: str | None = None) -> DataFrame:
    """Join tables left to right on their first common column, then make names
    unique; with no common column, the first table alone."""
    key = key or common_key(frames)
    if key is None or len(frames) == 1:
        return frames[0]
    merged = reduce(lambda a, b: merge(a, b, key, how), frames[1:], frames[0])
    return merged.toDF(*unique_names(merged.columns))
