"""Near-identical embeddings, found with p-stable hashing and verified exactly.

Random projections of the normalised vectors are cut into steps of equal width. Vectors that
share all steps of one table meet in a bucket, and the more alike two are, the likelier they
meet in one of the tables. Within a bucket all cosines are computed in double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablewright.llm.components import connected_components
from tablewright.runtime import materialize

#: Width of a step, for vectors of length 1.
WIDTH = 2.0

#: Vectors compared at a time. Fuller buckets are cut into parts, and each pair of parts is compared.
PART = 1000


def meeting_chance(cosine: float, width: float = WIDTH) -> float:
    """Chance that two unit vectors with this cosine share a step of one random projection."""
    r = width / math.sqrt(2 - 2 * cosine)
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, so that unrelated vectors rarely meet, and tables for the recall."""
    projections = max(8, math.ceil(math.log(max(vectors, 2)) / -math.log(meeting_chance(0.0))))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - meeting_chance(min_cosine) ** projections))


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.97, seed: int = 11,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``min_cosine``, and their groups.

    Returns per input row the id, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest id reachable. ``recall`` is the chance to find a pair right
    at ``min_cosine``; closer pairs are found more surely. Vectors that are null, empty or zero
    or hold a null or non-finite component link with nothing, nor do vectors of different sizes.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(sound).groupBy("v").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    n = distinct.count()
    links = materialize(_links(distinct, min_cosine, *table_sizes(n, min_cosine, recall), seed))
    component = connected_components(links.select("id", "group"))
    known = (distinct.join(links.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
             .join(component, F.col("first_id") == F.col("node"), "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")))
    return (rows.withColumn("v", F.when(sound, F.col("v"))).join(known, "v", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


@lru_cache(maxsize=4)
def hashing(size: int, projections: int, tables: int, seed: int) -> tuple[np.ndarray, ...]:
    """Axes and shifts, in steps, of all tables, and factors that mix a table's steps into one key."""
    random, n = np.random.default_rng([seed, size]), tables * projections
    return (random.standard_normal((size, n)) / WIDTH, random.uniform(0, 1, n),
            random.integers(1 << 35, 1 << 36, projections).astype(float))


def _links(distinct: DataFrame, min_cosine: float, projections: int, tables: int, seed: int) -> DataFrame:
    """``id``, the copies it is linked to, and a linked vector that stands for its group, from each comparison."""
    def steps(unit, first=tables):
        """Keys of the vectors' buckets in the first tables."""
        axes, shift, mix = hashing(unit.shape[1], projections, tables, seed)
        cut = unit @ axes[:, :first * projections]
        cut += shift[:first * projections]
        keys = np.floor(cut, out=cut).reshape(len(unit), first, projections) @ mix  # whole numbers below 2 ** 44
        return keys.astype(np.int64) + (unit.shape[1] << 44)

    def units(column):
        """Normalised vectors by size: the rows and a matrix."""
        values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *column.value_lengths().to_pylist()])
        for size in np.unique(np.diff(ends)):
            rows = np.flatnonzero(np.diff(ends) == size)
            v = values[ends[rows][:, None] + np.arange(size)]
            v = v / np.abs(v).max(1, keepdims=True)
            yield rows, v / np.linalg.norm(v, axis=1, keepdims=True)

    def hashed(batches):
        for batch in batches:
            for rows, unit in units(batch.column(1)):
                for at in range(0, len(rows), 2000):
                    keys = steps(unit[at:at + 2000])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[at:at + 2000])), pa.array(list(keys), pa.list_(pa.int64()))], ["id", "keys"])

    def keys_of(cells, first):
        """The keys of each cell's vectors in the first tables, many cells hashed at a time."""
        at = 0
        while at < len(cells):
            end, n = at + 1, len(cells[at])
            while end < len(cells) and n + len(cells[end]) <= 2000 and cells[end].shape[1] == cells[at].shape[1]:
                n, end = n + len(cells[end]), end + 1
            yield from np.split(steps(np.vstack(cells[at:end]), first), np.cumsum([len(c) for c in cells[at:end - 1]]))
            at = end

    def first_meetings(linked, before):
        """Without the pairs that met in an earlier table, so that each counts once."""
        a, b = np.nonzero(linked)
        if len(a) * before.shape[1] <= 1 << 16:
            linked[a, b] = (before[a] != before[b]).all(1)
        else:
            for keys in before.T:
                linked &= keys[:, None] != keys[None, :]
        return linked

    def compared(batches):
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            cell = np.stack([table[c].to_numpy() for c in ("key", "row", "col")])
            ends = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(0)) + 1
            last = int(ends[-1]) if len(ends) else 0
            kept = table.slice(last)
            yield from cells(table.slice(0, last), np.r_[0, ends] if last else [])
        if kept is not None:
            yield from cells(kept, [0, len(kept)])

    def cells(table, ends):
        """Links among the rows from each end to the next: all of them, or between two parts."""
        if not len(table):
            return
        ids, copies, part, row, col, place = (table[c].to_numpy() for c in ("id", "copies", "part", "row", "col", "table"))
        unit = np.vstack([m for _, m in units(table["v"].combine_chunks())]) if len(set(table["v"].combine_chunks().value_lengths().to_pylist())) == 1 else None
        found, out = [], []
        for a, b in zip(ends, ends[1:]):
            if unit is None:
                sized = list(units(table["v"].slice(a, b - a).combine_chunks()))
                if len(sized) > 1:
                    continue  # a chance meeting of sizes
                v = sized[0][1]
            else:
                v = unit[a:b]
            linked = v @ v.T >= min_cosine
            np.fill_diagonal(linked, False)
            if row[a] != col[a]:
                linked &= part[a:b, None] != part[None, a:b]
            some = np.flatnonzero(linked.any(1))
            if len(some):
                found.append((a + some, v[some], linked[np.ix_(some, some)]))
        for (at, _, linked), keys in zip(found, keys_of([v for _, v, _ in found], int(place.max()))):
            linked = first_meetings(linked, keys[:, :place[at[0]]])
            if not linked.any():
                continue
            group, before = np.arange(len(at)), None
            while not np.array_equal(group, before):
                before = group
                group = np.minimum(group, np.where(linked, group[None, :], len(at)).min(1))
            n_links = linked @ copies[at]
            has = n_links > 0
            out.append((ids[at][has], ids[at][group][has], n_links[has]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "group", "links"])

    kind = distinct.schema["first_id"].dataType.simpleString()
    keys = materialize(distinct.select("first_id", "v").mapInArrow(hashed, f"id {kind}, keys array<bigint>"))
    keys = keys.select("id", F.posexplode("keys").alias("table", "key"))
    shared = keys.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    met = (keys.join(shared, ["table", "key"]).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("id", "table", "key", "part", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("col")))
    cell = ["table", "key", "row", "col"]
    return (met.join(distinct.withColumnRenamed("first_id", "id"), "id").select("id", "copies", "part", "v", *cell)
            .repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compared, f"id {kind}, group {kind}, links bigint"))
