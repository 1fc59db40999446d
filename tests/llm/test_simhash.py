import re

import pytest
import xxhash

from tablewright.llm import components, jobs, simhash
from tests.llm.cases import documents, empty_documents, odd_documents


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n:n + size]) for n in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def test_equals_comparison_of_all_pairs(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    groups = plain_groups(prints)
    got = jobs.near_duplicate_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4])
def test_pairs_at_the_edge_of_the_distance_are_found(spark, bits):
    base = 0x0123456789ABCDEF
    near = [base ^ sum(1 << (8 * ((n + k) % 8) + n % 7) for k in range(bits + 1)) for n in range(8)]
    near += [base ^ sum(1 << (8 * ((n + 3 * k) % 8) + k) for k in range(bits)) for n in range(8)] if bits else []
    values = sorted({base, *near})
    expected = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values)) if (values[a] ^ values[b]).bit_count() <= bits}
    signed = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)]
    got = simhash.close_pairs(spark.createDataFrame(signed, "first_id bigint, fingerprint bigint"), bits)
    assert {tuple(r) for r in got.collect()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(99, n) for n in range(1, 30)] + [(7, 7), (None, 3), (500, None)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {n: 100 for n in range(101, 141)} | {n: 1 for n in [*range(2, 30), 99]}


def test_odd_rows(spark):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(odd_documents(spark)).collect()}
    assert {(i, c) for i, _, c in rows} >= {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6)}
    kept = simhash.keep_one_of_each_group(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8]
    assert simhash.near_duplicate_groups(empty_documents(spark)).count() == 0
    assert simhash.keep_one_of_each_group(empty_documents(spark)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, ["a b c d e f", "g h i j k l"])
    assert simhash.keep_one_of_each_group(docs.union(docs)).count() == 2


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{n % 37}" for n in range(1000))
    whole = simhash.text_fingerprint(text, 3)
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    assert simhash.text_fingerprint(text, 3) == whole == plain_fingerprint(text)
