"""Percentiles from small summaries that can be stored, and combined later without the rows.

A summary is one row: how many values there were, the least and the greatest, and a KLL sketch
(Karnin, Lang and Liberty, 2016) of the rest. Its size has a bound that doesn't depend on how many
values it covers. With ``SKETCH_SIZE`` the rank of a percentile is off by about 0.2% of the values,
and by less than 1% for all practical purposes; up to that many values it is exact. Combining
summaries adds nothing to the error, so days add up to months, and months to years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.values import q, value_of

SKETCH_SIZE = 800


def summarise(df: DataFrame, keys: dict[str, Column], value: str) -> DataFrame:
    """(keys..., n, lowest, highest, sketch) of the present values of each group that has any.

    ``keys`` gives each key's name and expression. NULL is a key like any other, NaN a missing value."""
    rows = df.select(*[c.alias(name) for name, c in keys.items()], value_of(df, value).cast("double").alias("__v")).where("__v is not null")
    return rows.groupBy(*map(q, keys)).agg(F.count("*").alias("n"), F.min("__v").alias("lowest"), F.max("__v").alias("highest"),
                                           F.kll_sketch_agg_double("__v", SKETCH_SIZE).alias("sketch"))


def combine(summaries: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The summaries of coarser groups, from those of finer ones; ``keys`` as in ``summarise``."""
    return summaries.groupBy(*[c.alias(name) for name, c in keys.items()]).agg(
        F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def percentiles(summaries: DataFrame, wanted: dict[str, float]) -> DataFrame:
    """``summaries`` with a column per wanted percentile (name: share from 0 to 1) in place of the sketch.
    Each is a value that occurs, and a higher share never gives a lower value."""
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(p)) for p in wanted.values()]))
    rest = [q(c) for c in summaries.columns if c != "sketch"]
    return summaries.select(*rest, found.alias("__p")).select(*rest, *[F.get("__p", F.lit(i)).alias(name) for i, name in enumerate(wanted)])

