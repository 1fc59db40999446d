"""Documents that hold benchmark texts, found by greedy string tiling.

Runs of words that a document shares with a benchmark text seed the comparison. The longest
run is marked as a tile, then the longest among what is left, until none of the least length
remains. Tiles may lie in any order, so a passage with its sentences swapped is caught too.
The share of the benchmark text under tiles decides.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablewright.runtime import materialize

#: Benchmark text that a task holds at a time. Larger benchmarks are compared in several passes.
BLOCK_BYTES = 16 << 20

WORD = re.compile(r"\w+")

#: Base of the rolling hashes, any large odd number.
BASE = 0x9E3779B97F4A7C15


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark text that it holds to at least ``min_coverage``.

    Returns the document's id, ``item_id``, ``coverage`` (0 to 1) and ``tiles``, each with its
    first word in the document and in the benchmark text and its length. Words compare without
    case or punctuation. A benchmark text of fewer than ``min_match`` words must occur whole, so leave
    out those too common to prove anything. Texts without a word match nothing; repeated rows give
    repeated pairs.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    schema = (f"`{id_col}` {kind}, item_id {item_kind}, coverage double, "
              "tiles array<struct<doc_start:int,item_start:int,length:int>>")
    arrow = pa.list_(pa.struct([("doc_start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())]))

    def find(block):
        def run(batches):
            index = _index(block, min_match, min_coverage)
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in index.matches(text.as_py())]
                rows, items, coverage, tiles = zip(*found) if found else ((), (), (), ())
                names = ("doc_start", "item_start", "length")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, index.item_type or pa.null()),
                     pa.array(coverage, pa.float64()), pa.array([[dict(zip(names, t)) for t in ts] for ts in tiles], arrow)],
                    [id_col, "item_id", "coverage", "tiles"])
        return docs.select(id_col, text_col).mapInArrow(run, schema)

    found = None
    for block, several in _blocks(benchmark, item_col, item_text_col):
        part = materialize(find(block)) if several else find(block)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8,
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``find_benchmark_texts`` would report, all columns kept."""
    at = docs.columns.index(text_col)

    def keep(block):
        def run(batches):
            index = _index(block, min_match, min_coverage)
            for batch in batches:
                yield batch.filter(pa.array([next(index.matches(t.as_py()), None) is None for t in batch.column(at)], pa.bool_()))
        return run

    for block, several in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(keep(block), docs.schema)
        docs = materialize(docs) if several else docs
    return docs


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The benchmark as Arrow streams of about ``BLOCK_BYTES`` at most, and whether there are several."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for n in range(blocks):
        block, stream = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n).toArrow(), pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, block.schema) as writer:
            writer.write_table(block)
        yield stream.getvalue().to_pybytes(), blocks > 1


@lru_cache(maxsize=1)
def _index(block: bytes, min_match: int, min_coverage: float) -> BenchmarkIndex:
    """The index of a block, built once per Python worker."""
    return BenchmarkIndex(pa.ipc.open_stream(block).read_all(), min_match, min_coverage)


class BenchmarkIndex:
    """Benchmark texts as word numbers, with the places of every run of ``min_match`` words.

    A text with fewer words has one run, the whole text."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        self.min_coverage, self.item_type = min_coverage, items.schema.field("item").type
        self.items, self.vocabulary = [], defaultdict(lambda: len(self.vocabulary) + 1)
        by_size = defaultdict(list)
        for item, text in zip(items["item"].to_pylist(), items["text"].to_pylist()):
            if words := WORD.findall((text or "").lower()):
                by_size[min(min_match, len(words))].append(len(self.items))
                self.items.append((item, np.array([self.vocabulary[w] for w in words], np.uint64)))
        self.vocabulary = dict(self.vocabulary)
        self.runs = {size: self._runs(numbers, size) for size, numbers in by_size.items()}

    def _runs(self, numbers: list[int], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and place of all runs of ``size`` words, in order of the hash."""
        hashes = [rolling_hashes(hash_sums(self.items[n][1]), size) for n in numbers]
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        return joined[order], np.repeat(numbers, [len(h) for h in hashes])[order], np.concatenate([np.arange(len(h)) for h in hashes])[order]

    def matches(self, text: str | None):
        """Yield item, coverage and tiles for each benchmark text that this text holds."""
        words = WORD.findall((text or "").lower())
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        if not numbers.any():
            return
        sums = hash_sums(numbers)
        for size, (hashes, texts, places) in self.runs.items():
            rolling = rolling_hashes(sums, size)
            hits = np.flatnonzero(free_runs(numbers != 0, size))
            shared = np.unique(rolling[hits])
            first, last = (np.searchsorted(hashes, shared, side) for side in ("left", "right"))
            count = last - first
            rows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            rows = rows[np.argsort(texts[rows], kind="stable")]
            for same in np.split(rows, np.flatnonzero(np.diff(texts[rows])) + 1) if len(rows) else ():
                item, item_numbers = self.items[texts[same[0]]]
                enough = self.min_coverage * len(item_numbers)
                if np.count_nonzero(_covered(places[same], size, len(item_numbers))) < enough:
                    continue
                covered = _covered(hits[np.isin(rolling[hits], hashes[same])], size, len(numbers))
                near = np.flatnonzero(covered | np.r_[False, covered[:-1]])  # one word more keeps runs apart
                tiles = greedy_tiles(np.where(covered, numbers, 0)[near], item_numbers, size)
                matched = sum(length for _, _, length in tiles)
                if matched and matched >= enough:
                    yield item, matched / len(item_numbers), [(int(near[a]), b, length) for a, b, length in tiles]


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``size`` from one of ``starts``."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(starts + size, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def hash_sums(numbers: np.ndarray) -> np.ndarray:
    """Sums from which the Karp-Rabin hash of any run of these word numbers follows."""
    return np.r_[np.uint64(0), np.cumsum(numbers * _powers(BASE, len(numbers)), dtype=np.uint64)]


def rolling_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, modulo 2**64."""
    runs = max(len(sums) - size, 0)
    return (sums[size:] - sums[:runs]) * _powers(pow(BASE, -1, 1 << 64), runs)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, np.uint64)], dtype=np.uint64)[:n]


def free_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Whether each run of ``size`` places is free throughout."""
    taken = np.r_[0, np.cumsum(~free)]
    return taken[size:] == taken[:max(len(taken) - size, 0)]


def greedy_tiles(a: np.ndarray, b: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Common runs of at least ``size`` words as (place in a, place in b, length), none overlapping.

    The longest is taken first, of equal ones that with the smallest places. ``a`` and ``b`` are
    word numbers; 0 equals nothing. The longest length at which both share a free run is found by
    halving, and all runs of that length are marked in one pass, so that repeated words cost no more.
    """
    sums, free, tiles = (hash_sums(a), hash_sums(b)), (a != 0, b != 0), []

    def runs(length):
        for s, f in zip(sums, free):
            at = np.flatnonzero(free_runs(f, length))
            yield at, rolling_hashes(s, length)[at]

    def shared(length):
        (_, one), (_, other) = runs(length)
        return np.isin(other, one).any()

    longest = min(len(a), len(b))
    while longest >= size and shared(size):
        low, high = size, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        tiles += _mark(a, b, low, *runs(low), *free)
        longest = low - 1
    return sorted(tiles)


def _mark(a, b, length, runs_a, runs_b, free_a, free_b) -> list[tuple[int, int, int]]:
    """Take all common runs of one length, where no longer ones are left."""
    (at_a, hash_a), (at_b, hash_b) = runs_a, runs_b
    places, tiles, end = defaultdict(deque), [], 0
    for place, value in zip(at_b.tolist(), hash_b.tolist()):
        places[value].append(place)
    common = np.isin(hash_a, hash_b)
    for at, value in zip(at_a[common].tolist(), hash_a[common].tolist()):
        left = places[value]
        while left and not (free_b[left[0]] and free_b[left[0] + length - 1]):
            left.popleft()
        if at >= end and left and np.array_equal(a[at:at + length], b[left[0]:left[0] + length]):
            tiles.append((at, left[0], length))
            free_a[at:at + length] = free_b[left[0]:left[0] + length] = False
            end = at + length
    return tiles
