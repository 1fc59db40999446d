"""Work along an order that spans a whole table, spread over many tasks.

A window without a partition key runs in one task, and so does the share of a very frequent key.
Here the order is cut into ranges of about equal size, and a window runs inside each of them. What
crosses from one range into the next (a running count, the last value seen) is worked out from one
row per range and handed to the ranges as a small table. Where the cuts lie changes the work, never
the result.

Orders are ascending with NULLs first, as in a plain sort. Rows that equal each other in the whole
order stay in one range, so name columns that tell rows apart. The input is read several times:
materialize it first when it is costly to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.values import q, value_of

#: Rows sampled for each range when the cuts are chosen.
SAMPLE_PER_RANGE = 64


def in_ranges(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``__key`` (its partition), ``__at`` (its place in the order) and ``__range``,
    a number that never falls along (``partition_by``, ``order_by``)."""
    key = F.struct(*[q(p).alias(f"p{i}") for i, p in enumerate(partition_by)]) if partition_by else F.lit(0)
    at = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_by)])
    placed = df.withColumns({"__key": key, "__at": at})
    whole = F.struct(F.col("__key").alias("k"), F.col("__at").alias("a"))
    return placed.withColumn("__range", _range_of(whole, _cuts(placed.select("__key", "__at"))))


def _cuts(places: DataFrame) -> list[Column]:
    """Places that part the rows into about as many equal ranges as there are shuffle partitions."""
    ranges = max(2, int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, ranges * SAMPLE_PER_RANGE / max(places.count(), 1))
    leaves = [(part, f.name, f.dataType) for part in ("__key", "__at")
              for f in getattr(places.schema[part].dataType, "fields", [places.schema[part]])]
    names = [F.col(part) if part == name else F.col(part)[name] for part, name, _ in leaves]
    place = F.struct("__key", "__at", F.struct(*[c.cast("string").alias(f"t{i}") for i, c in enumerate(names)]).alias("text"))
    ordered = F.sort_array(F.collect_list(place))
    step = F.greatest(F.size("all") / F.lit(ranges), F.lit(1.0))
    every = F.transform(F.sequence(F.lit(1), F.least(F.lit(ranges), F.size("all")) - 1),
                        lambda n: F.get(F.col("all"), F.floor(n * step).cast("int"))["text"])
    found = (places.sample(share, seed=1).agg(ordered.alias("all")).where(F.size("all") > 1)
             .select(F.array_distinct(every).alias("cuts")).collect())

    def literal(cut) -> Column:
        values = [F.lit(text).cast(dtype).alias(name) for text, (_, name, dtype) in zip(cut, leaves)]
        in_key = sum(part == "__key" for part, _, _ in leaves)
        key = values[0] if leaves[0][1] == "__key" else F.struct(*values[:in_key])
        return F.struct(key.alias("k"), F.struct(*values[in_key:]).alias("a"))

    return [literal(cut) for cut in found[0]["cuts"]] if found else []


def _range_of(place: Column, cuts: list[Column]) -> Column:
    """How many cuts lie below ``place``: whole blocks of cuts are counted first, then those inside one."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[n:n + width] for n in range(0, len(cuts), width)]

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < place))

    block = below(F.array(*[b[-1] for b in blocks]))
    inside = F.get(F.array(*[F.array(*b) for b in blocks]), block)
    return block * width + F.when(inside.isNull(), 0).otherwise(below(inside))


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` with the column ``name``: each row's number along ``order_by``, from 1.

    With ``partition_by`` every key is numbered by itself, NULL being a key like any other."""
    rows = in_ranges(df, order_by, partition_by)
    last = (rows.groupBy("__range", "__key").agg(F.count("*").alias("n"))
            .groupBy("__range").agg(F.max(F.struct("__key", "n")).alias("last")))
    # One row per range from here on.
    running = F.sum("last.n").over(Window.partitionBy("last.__key").orderBy("__range"))
    before = F.lag(F.struct(F.col("last.__key").alias("k"), F.col("running").alias("n"))).over(Window.orderBy("__range"))
    carried = last.withColumn("running", running).select(F.col("__range").alias("__r"), before.alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__range", "__key").orderBy("__at"))
    earlier = F.when(F.col("__before.k").eqNullSafe(F.col("__key")), F.col("__before.n")).otherwise(0)
    return (rows.withColumn("__inside", inside).join(F.broadcast(carried), F.col("__range") == F.col("__r"), "left")
            .select(*[q(c) for c in df.columns if c != name], (F.col("__inside") + earlier).alias(name)))


def fill_along(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column], partition_by: Sequence[str] = (),
               forward: bool = True) -> DataFrame:
    """``df`` with each missing cell of ``columns`` taking the nearest earlier present value along
    ``order_by`` (the nearest later one if not ``forward``), never from another key of ``partition_by``.
    Cells without such a value stay missing."""
    rows = in_ranges(df, order_by, partition_by)
    along = Window.partitionBy("__range", "__key").orderBy("__at")
    ranges = Window.orderBy("__range")
    if forward:
        nearest, edge, along = F.last, F.max, along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranges = ranges.rowsBetween(Window.unboundedPreceding, -1)
    else:
        nearest, edge, along = F.first, F.min, along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        ranges = ranges.rowsBetween(1, Window.unboundedFollowing)
    edges, carried, filled = [], [], {}
    for i, name in enumerate(columns):
        value = value_of(df, name)
        # At a range's edge stands one key. Its present values outrank its gaps, the nearest to the edge first.
        present = value.isNotNull() if forward else value.isNull()
        edges.append(edge(F.struct("__key", present.alias("p"), "__at", value.alias("v"))).alias(f"__e{i}"))
        known = F.when(F.col(f"__e{i}.v").isNotNull(), F.struct(F.col(f"__e{i}.__key").alias("k"), F.col(f"__e{i}.v").alias("v")))
        carried.append(nearest(known, ignorenulls=True).over(ranges).alias(f"__c{i}"))
        from_outside = F.when(F.col(f"__c{i}.k").eqNullSafe(F.col("__key")), F.col(f"__c{i}.v"))
        filled[name] = F.coalesce(F.col(f"__f{i}"), from_outside).alias(name)
    across = rows.groupBy("__range").agg(*edges).select(F.col("__range").alias("__r"), *carried)
    inside = rows.withColumns({f"__f{i}": nearest(value_of(df, c), ignorenulls=True).over(along) for i, c in enumerate(columns)})
    return (inside.join(F.broadcast(across), F.col("__range") == F.col("__r"), "left")
            .select(*[filled.get(c, q(c)) for c in df.columns]))
