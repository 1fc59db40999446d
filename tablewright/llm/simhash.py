"""Near-identical texts by SimHash, found through an index of fingerprint bytes.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` of their eight
bytes, so at least ``8 - d`` bytes agree in place. The index therefore lists fingerprints
under the bytes they hold at given places. Pairs that meet in a list are tallied for shared
bytes; those reaching the guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablewright.llm.components import connected_components
from tablewright.runtime import materialize

#: Words hashed at a time, so that a very long text needs no more memory for its hashes.
WORDS_AT_ONCE = 1 << 16


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (64 bits as a signed long) and
    ``component_id``, the smallest id in the group, the row's own included. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Repeated rows come back
    repeated. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    component = connected_components(close_pairs(distinct, max_bits))
    groups = (distinct.join(component, F.col("first_id") == F.col("node"), "left")
              .select(F.col("fingerprint").alias("print_"), F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(groups, F.col("fingerprint") == F.col("print_"), "left")
            .select(id_col, "fingerprint", "component_id"))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ``first_id`` whose different ``fingerprint`` values are within ``max_bits`` bits."""
    lists = [F.struct(F.lit(n).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(_mask(group))).alias("bytes"))
             for n, group in enumerate(byte_groups(max_bits))]
    index = distinct.select("first_id", "fingerprint", F.inline(F.array(*lists)))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    shared = sum((F.shiftrightunsigned(differing, 8 * n).bitwiseAND(F.lit(255)) == 0).cast("int") for n in range(8))
    return (a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.bytes") == F.col("b.bytes"))
                   & (F.col("a.first_id") < F.col("b.first_id"))
                   & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
            .select(F.col("a.first_id").alias("id_a"), F.col("b.first_id").alias("id_b")).distinct())


def byte_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte places such that fingerprints within ``max_bits`` agree on one whole set.

    Up to three bits, the 14 sets of four places whose numbers cancel out under XOR do:
    any three places lie outside one of them. Beyond that, every set of the guaranteed size.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    if max_bits <= 3:
        return [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]
    return list(combinations(range(8), 8 - max_bits))


def _mask(places: tuple[int, ...]) -> int:
    return int(np.uint64(sum(255 << 8 * p for p in places)).astype(np.int64))


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the 64-bit SimHash ``fingerprint`` of every text, read whole.

    Words stand between ASCII white space, with A-Z in lower case. A text with fewer words
    than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    def run(batches):
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if over half the shingles' XXH64 values have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, WORDS_AT_ONCE):
        part = words[at:min(at + WORDS_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[n:] for n in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id in each group of near copies.

    Of rows that repeat an id one stays. Rows without an id can't be named as a copy and stay.
    """
    groups = materialize(near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col))
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy_id")).distinct()
    kept = docs.join(copies, F.col(id_col) == F.col("copy_id"), "left_anti")
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).union(kept.where(F.col(id_col).isNull()))
