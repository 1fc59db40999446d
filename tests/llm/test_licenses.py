import re
from pathlib import Path

import pytest

from tablewright.llm import jobs, licenses
from tests.llm.cases import documents, empty_documents, odd_documents


def test_phrases_equal_a_plain_search(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    some = 0
    for r in jobs.license_notices(spark, data).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts.pop(r.doc_id) or ""))
        at = sorted((n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(words))
                    if words[n:n + len(phrase.split())] == phrase.split())
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        some += len(at)
    assert some and not texts


def test_notices_with_small_changes(spark):
    notice = next(iter(licenses.NOTICES))
    words = notice.split()
    texts = [notice.upper(), " ".join(words[:8] + ["hereby"] + words[8:]), " ".join(words[:9]), " ".join(words[::-1]),
             f"{notice}. {notice}", "MIT License, mit licensed; the mit-license"]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [len(got[n].notices) for n in range(6)] == [1, 1, 0, 0, 2, 0]
    assert [(s.first, s.last) for s in got[4].notices] == [(0, len(words) - 1), (len(words), 2 * len(words) - 1)]
    assert [(s.label, s.first, s.last) for s in got[5].phrases] == [("mit", 0, 1), ("mit", 5, 6)]


def test_every_licence_text_gets_its_own_version(spark):
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    rows = licenses.scan_licenses(documents(spark, [f.read_text() for f in files])).collect()
    first = {files[r.doc_id].stem: min((n.first, n.label) for n in r.notices)[1] for r in rows}
    assert len(first) == 7 and all(label == name for name, label in first.items())  # others may be mentioned further on


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the GNU General Public License version 2.", {"gpl-2.0"}),
    ("Licensed under the GNU General Public License, version 1", set()),
    ("GNU Lesser General Public License v2.1 or later", {"lgpl-2.1"}),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", {"agpl-3.0"}),
    ("Licensed under the Apache License, Version 2.0 (the License). All rights reserved.", {"apache-2.0", "all-rights-reserved"}),
    ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY', {"mit-notice"})])
def test_short_notices(spark, text, labels):
    assert {n.label for n in licenses.scan_licenses(documents(spark, [text])).head().notices} == labels


def test_odd_rows(spark):
    rows = licenses.scan_licenses(odd_documents(spark)).collect()
    assert len(rows) == 10 and not any(r.phrases or r.notices for r in rows)
    assert {(r.doc_id, r.n_words) for r in rows} >= {(3, 0), (4, 0), (6, 1)}
    docs = documents(spark, ["The MIT License"])
    assert [len(r.phrases) for r in licenses.scan_licenses(docs.union(docs)).collect()] == [1, 1]
    assert licenses.scan_licenses(empty_documents(spark)).count() == 0
