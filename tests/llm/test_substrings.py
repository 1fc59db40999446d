import hashlib
import random

import pytest

from tablewright.llm import jobs, substrings
from tests.llm.cases import documents, empty_documents, odd_documents


def plain_cut(texts, window):
    """Number of words and the kept ones per document, from a table of all windows."""
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for n in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][n:n + window]), i)
    result = {}
    for i, w in words.items():
        gone = set()
        for n in range(len(w) - window + 1):
            if first[tuple(w[n:n + window])] < i:
                gone.update(range(n, n + window))
        result[i] = len(w), b" ".join(x for n, x in enumerate(w) if n not in gone).decode()
    return result


def test_equals_a_table_of_all_windows(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    expected = plain_cut(texts, 50)
    got = jobs.documents_without_repeats(spark, small_dir).collect()
    assert {r.doc_id: (r.n_words, r.kept_sha256) for r in got} == {
        i: (n, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, kept) in expected.items()}
    assert all(r.n_removed == r.n_words - len(expected[r.doc_id][1].split()) for r in got)


@pytest.mark.parametrize("window", [2, 5, 8])
def test_many_overlapping_repeats(spark, window):
    pick = random.Random(window)
    passages = [[pick.choice("abcd") + str(pick.randrange(9)) for _ in range(pick.randrange(1, 40))] for _ in range(12)]
    texts = [" ".join(w for _ in range(pick.randrange(6)) for w in pick.choice(passages)[pick.randrange(3):]) for _ in range(60)]
    got = substrings.drop_repeated_passages(documents(spark, texts + ["x " * 50] * 2), window).collect()
    assert {r.doc_id: (r.n_words, r.kept_text) for r in got} == plain_cut(dict(enumerate(texts + ["x " * 50] * 2)), window)


def test_odd_rows(spark):
    got = [(r.doc_id, r.n_words, r.n_removed) for r in substrings.drop_repeated_passages(odd_documents(spark), 5).collect()]
    assert len(got) == 10 and got.count((2, 27, 27)) == 2
    assert {(1, 27, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0), (6, 1, 0), (7, 27000, 0)} <= set(got)
    assert substrings.drop_repeated_passages(empty_documents(spark)).count() == 0
