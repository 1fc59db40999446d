"""Passages that an earlier document holds already, by level-wise doubling.

A window of words can repeat only if its parts do. So runs of half a window's length come
first, and only those that more than one place shares are extended to the full length. Half
windows needn't all be compared: in every window the one with the smallest hash is its anchor,
and equal windows have equal anchors. Neighbouring windows mostly share their anchor, and such
a group is compared as one passage first. Single windows are looked at only where passages
around the same anchor differ, which is where a repeat begins or ends. Longer windows can
remove nothing that these don't, so the doubling ends at the length asked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablewright.runtime import scratch_path

BASE = 0x9E3779B97F4A7C15


class Passages:
    """Hashes of any run of a text's words, from running sums of word hashes times powers."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, words: list[bytes]):
        n = len(words) + 1
        if len(Passages.powers) < n:
            size = 1 << n.bit_length()
            Passages.powers, Passages.inverse = (np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)], dtype=np.uint64)
                                                 for b in (BASE, pow(BASE, -1, 1 << 64)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * self.powers[:n - 1], dtype=np.uint64)]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def anchored(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows with one anchor.

    Returns the anchor's hash, the hash of all words of the group with the anchor's place in it,
    and the group's first and last window.
    """
    half, n = window // 2, len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    passages, starts = Passages(words), np.arange(len(words) - half + 1)
    halves = passages.hashes(starts, starts + half)
    within = np.lib.stride_tricks.sliding_window_view(halves, window - half + 1)
    anchor = np.concatenate([at + np.arange(len(part := within[at:at + 4096])) + part.argmin(1) for at in range(0, n, 4096)])
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], n] - 1
    place = (anchor[first] - first).astype(np.uint64) * np.uint64(BASE)
    return halves[anchor[first]], passages.hashes(first, last + window) ^ place, first, last


def repeated_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of words that windows cover whose words also stand in a document of smaller id.

    Returns ``id`` and ``spans``, an array of ``first`` and ``end`` (words from 0, end
    exclusive, overlaps possible), for documents that have any.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def groups(batches):
        for batch in batches:
            found = [anchored((t.as_py() or "").encode().split() if i.is_valid else [], window) for i, t in zip(*batch.columns[:2])]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, passage, first, last = (np.concatenate(c) for c in zip(*found)) if found else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(np.asarray(c, np.uint64).view(np.int64)) for c in (anchor, passage)),
                 *(pa.array(c, pa.int32()) for c in (first, last))], ["id", "anchor", "passage", "first", "last"])

    def windows(batches):
        for batch in batches:
            ids, out = batch.column(0), []
            for row, (text, found) in enumerate(zip(batch.column(1), batch.column(2))):
                if not found.is_valid:
                    continue
                passages = Passages(text.as_py().encode().split())
                for group in found.as_py():
                    at = np.arange(group["first"], group["last"] + 1)
                    middle = at + window // 2
                    out.append((np.full(len(at), row), passages.hashes(at, middle), passages.hashes(middle, at + window), at))
            if out:
                rows, left, right, at = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(left.view(np.int64)), pa.array(right.view(np.int64)),
                                                  pa.array(at, pa.int32())], ["id", "left", "right", "first"])

    rows = stored(texts.mapInArrow(groups, f"id {kind}, anchor bigint, passage bigint, first int, last int"), "anchors")
    # What is joined to many rows is stored first: Spark can then split a frequent anchor's share.
    common = stored(rows.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor"), "common-anchors")
    rows = stored(rows.join(common, "anchor"), "shared-anchors")
    passages = rows.groupBy("anchor", "passage").agg(F.min("id").alias("first_id"))
    passages = stored(passages, "first-places")
    differ = stored(passages.groupBy("anchor").agg((F.count("*") > 1).alias("differ")), "differing-anchors")
    passages = stored(passages.join(differ, "anchor"), "passages-to-judge")
    judged = stored(rows.join(passages, ["anchor", "passage"]).where("differ or id > first_id")
                    .select("id", "first", "last", (F.col("id") > F.col("first_id")).alias("repeated")), "judged-passages")
    open_ = judged.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    # A left join, so that the texts are shuffled as for the final cut, and only once.
    single = (texts.join(open_.withColumnRenamed("id", "open_id"), F.col("id") == F.col("open_id"), "left").select("id", "text", "found")
              .mapInArrow(windows, f"id {kind}, left bigint, right bigint, first int"))
    earliest = single.groupBy("left", "right").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    single = single.join(earliest, ["left", "right"]).where("id > first_id").select("id", "first", (F.col("first") + window).alias("end"))
    return (judged.where("repeated").select("id", "first", (F.col("last") + window).alias("end")).union(single)
            .groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("spans")))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back: smaller there than a checkpoint."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the words that ``repeated_spans`` covers.

    Returns per input row the id, ``n_words``, ``n_removed`` and ``kept_text``, the other words
    joined by single spaces. Words stand between ASCII white space and compare as they are.
    Null texts have no words. Rows without an id keep all theirs. Rows that repeat an id must
    repeat the text; they are one document.
    """
    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or ():
                    change[span["first"]] += 1
                    change[span["end"]] -= 1
                kept = np.cumsum(change[:-1]) == 0
                out.append((len(words), int(len(words) - kept.sum()), b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode()))
            n, removed, left = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                                             [id_col, "n_words", "n_removed", "kept_text"])

    spans = repeated_spans(docs, window, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text")).join(spans, F.col("row_id") == F.col("id"), "left")
            .select("row_id", "text", "spans").mapInArrow(cut, f"`{id_col}` {kind}, n_words bigint, n_removed bigint, kept_text string"))
