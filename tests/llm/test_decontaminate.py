import time

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import decontaminate
from tests.llm.cases import documents, empty_documents, odd_documents

ITEM = "Which of the seven bridges did the ferryman cross before noon, and who paid his toll at the gate?"


def benchmark(spark):
    rows = [(1, ITEM), (2, "too short an item"), (3, None), (4, "red blue " * 10)]
    return spark.createDataFrame(rows, "item_id int, text string")


def test_exact_reordered_and_partial_passages(spark):
    words = ITEM.split()
    halves = " ".join(words[10:] + ["meanwhile,"] + words[:10]).upper()
    docs = documents(spark, [f"Before. {ITEM} After.", f"Text {halves} more text", " ".join(words[:12]), "nothing of the kind at all here", "x " + " ".join(words[::-1])])
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_benchmark_texts(docs, benchmark(spark)).collect()}
    assert set(got) == {(0, 1), (1, 1)}
    assert got[0, 1].coverage == 1.0 and [tuple(t) for t in got[0, 1].tiles] == [(1, 0, len(words))]
    assert len(got[1, 1].tiles) == 2
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark(spark)).orderBy("doc_id").collect()] == [2, 3, 4]


def plain_tiles(a, b, size):
    """The longest free match by trying all pairs of places, again and again."""
    a, b, tiles = list(a), list(b), []
    while True:
        best = (size - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] and a[i + n] == b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < size:
            return sorted(tiles)
        tiles.append((i, j, n))
        a[i:i + n] = b[j:j + n] = [0] * n


@pytest.mark.parametrize("words", [1, 2, 3, 6])
def test_tiles_equal_a_plain_search(words):
    rng = np.random.default_rng(words)
    for _ in range(60):
        a, b = (rng.integers(0, words + 1, rng.integers(0, 40)).astype(np.uint64) for _ in "ab")
        size = int(rng.integers(1, 5))
        assert decontaminate.greedy_tiles(a, b, size) == plain_tiles(a.tolist(), b.tolist(), size)


def test_repeated_words_take_no_longer():
    index = decontaminate.BenchmarkIndex(pa.table({"item": [1, 2], "text": ["na " * 400, "na na hey " * 130]}), 5, 0.8)
    start = time.perf_counter()
    assert [(item, tiles) for item, _, tiles in index.matches("na " * 20_000)] == [(1, [(0, 0, 400)])]
    assert {item for item, _, _ in index.matches("hey na " * 10_000)} == set()
    assert [(item, tiles) for item, _, tiles in index.matches("na na hey " * 7_000)] == [(2, [(0, 0, 390)])]
    assert time.perf_counter() - start < 3


def test_short_benchmark_texts_must_occur_whole(spark):
    docs = documents(spark, ["It was TOO short, an item said", "too short an", "an item too short"])
    assert [tuple(r)[:3] for r in decontaminate.find_benchmark_texts(docs, benchmark(spark)).collect()] == [(0, 2, 1.0)]


def test_blocks_give_the_same_result(spark, monkeypatch, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    pairs = lambda: sorted((r.doc_id, r.item_id) for r in decontaminate.find_benchmark_texts(docs, items).collect())
    left = lambda: decontaminate.drop_contaminated(docs, items).count()
    once = pairs(), left()
    assert once[0] and once[1] == docs.count() - len({d for d, _ in once[0]})
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20_000)
    assert (pairs(), left()) == once


def test_odd_rows(spark):
    odd, items = odd_documents(spark), benchmark(spark)
    assert decontaminate.find_benchmark_texts(odd, items).count() == 0
    assert sorted(map(str, decontaminate.drop_contaminated(odd, items).collect())) == sorted(map(str, odd.collect()))
    assert decontaminate.drop_contaminated(empty_documents(spark), items).count() == 0
    assert decontaminate.drop_contaminated(odd, items.limit(0)).count() == odd.count()
    assert decontaminate.find_benchmark_texts(odd, items.limit(0)).count() == 0
