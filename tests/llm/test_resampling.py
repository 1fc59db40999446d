import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tablewright.llm import jobs, resampling
from tests.llm.cases import documents, empty_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, max_words):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def plainly_drawn(docs, target, percent, min_words, buckets, max_words):
    """The draw as its definition reads, with everything in memory."""
    found = {i: features(text, max_words) for i, text in docs}
    s = Counter(h % buckets for _, f in found.values() for h in f)
    t = Counter(h % buckets for text in target for h in features(text, max_words)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    rows = {}
    for i, (n_words, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[x % buckets] for x in f)
        rows[i] = [n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    ranks = {i: n for n, i in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*row[1:], ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 50)])
def test_equals_the_definition(spark, small_dir, max_words, buckets):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(documents(spark, ["ÀB c1-D_e \x7f f", "", None, "x " * 50_000]).selectExpr("doc_id + 1000000", "text"))
    target = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    got = resampling.resample(docs, target, 30, 5, buckets, max_words)
    want = plainly_drawn([tuple(r) for r in docs.collect()], [r.text for r in target.collect()], 30, 5, buckets, max_words)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_documents_like_the_target_are_drawn_first(spark):
    docs = documents(spark, [f"{'zebra lion' if n % 10 == 0 else 'train ticket'} number {n} " * 10 for n in range(200)])
    rows = resampling.resample(docs, documents(spark, ["the zebra and the lion"] * 20), 10, 20).where("rank is not null").collect()
    assert len(rows) == 20 and sum(r.doc_id % 10 == 0 for r in rows) >= 18


def test_job_draws_a_tenth(spark, small_dir):
    rows = jobs.documents_like_benchmark(spark, small_dir).collect()
    able = sum(r.n_features >= 20 for r in rows)
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, able // 10 + 1))


def test_odd_rows(spark):
    target = odd_documents(spark)
    rows = resampling.resample(odd_documents(spark).withColumnRenamed("word", "rank"), target, 100, 1).collect()
    assert len(rows) == 10 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 8))
    assert all(r.weight == 0 for r in rows if r.doc_id in (3, 4, 5))
    assert resampling.resample(empty_documents(spark), target, 10).count() == 0
    assert resampling.resample(target, empty_documents(spark), 10).count() == 10
