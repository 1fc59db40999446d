import gzip
import hashlib
import io
import re

import pytest

from tablewright.llm import archives, jobs

LONG = "<p>same</p>" * 20
# Made-up pages: copies, short and missing texts, odd addresses, repeated and missing ids.
PAGES = [(5, "http://a/", LONG), (3, "http://b/?x=1#y", LONG), (9, None, LONG), (1, "http://c/\r\nWARC-Type: x", "short"), (2, "http://d/é", "short"),
         (4, "http://e/", None), (6, "http://f/", ""), (7, "http://g/", "WARC/1.1\r\n\r\n\r\n\r\n" * 9), (8, "http://h/", "é" * 50), (None, "http://i/", LONG),
         (3, "http://b/?x=1#y", LONG), (10, "http://j/", "x\n" * 3_000_000)]
SCHEMA = "page_id bigint, url string, html string"


def expected(pages, min_bytes=100):
    first, out = {}, []
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= min_bytes:
            first[html] = min(first.get(html, i), i)
    for i, _, html in pages:
        payload = (html or "").encode()
        refers = first.get(html) if first.get(html) != i else None
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path):
    written = archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), str(tmp_path / "w"))
    rows = archives.read_archives(written).collect()
    page = lambda uri: None if uri in (None, "urn:page:null") else int(archives.page_of(uri))
    got = [(page(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, page(r.refers_to)) for r in rows]
    assert sorted(got, key=str) == expected(PAGES) and not any(r.problem for r in rows)
    assert sum(r.records for r in written.collect()) == len(PAGES)
    assert not list((tmp_path / "w").glob("*.partial"))


def test_each_record_is_a_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", LONG), (2, "http://b/", LONG)], SCHEMA).coalesce(1)
    path = archives.write_archives(pages, f"file:{tmp_path}/w").head().archive
    data = open(path.removeprefix("file:"), "rb").read()
    second = data.index(b"\x1f\x8b", 1)
    texts = [gzip.decompress(part).decode() for part in (data[:second], data[second:])]
    assert texts[0].startswith("WARC/1.1\r\nWARC-Type: response\r\n") and texts[0].endswith(f"\r\n\r\n{LONG}\r\n\r\n")
    assert "WARC-Type: revisit" in texts[1] and "WARC-Refers-To: <urn:page:1>" in texts[1] and LONG not in texts[1]
    for text in texts:
        head, block = text.split("\r\n\r\n", 1)
        assert int(re.search("Content-Length: (\\d+)", head)[1]) == len(block) - 4


def record(page_id, payload, digest=None):
    return archives.packed_record("2024-01-01T00:00:00Z", page_id, "http://a/", digest or hashlib.sha256(payload).hexdigest(), None, payload)


@pytest.mark.parametrize("damage, read, problem", [
    (lambda a, b: a + b, 2, None), (lambda a, b: a + b[:-20], 1, "unreadable"), (lambda a, b: a + b[9:], 1, "unreadable"),
    (lambda a, b: record("1", b"text", "0" * 64) + b, 1, "differs"), (lambda a, b: gzip.compress(gzip.decompress(a) + gzip.decompress(b)), 2, None),
    (lambda a, b: gzip.compress(gzip.decompress(a).replace(b"text", b"longer text")) + b, 0, "unreadable"), (lambda a, b: b"", 0, None)])
def test_damaged_archives(damage, read, problem):
    rows = list(archives.read_records(io.BytesIO(damage(record("1", b"text"), record("2", b"more text " * 99_999)))))
    faults = [r[-1] for r in rows if r[-1]]
    assert len([r for r in rows if not r[-1]]) >= read
    assert any(problem in fault for fault in faults) if problem else not faults


def test_records_of_other_kinds():
    info = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n")
    (row,) = archives.read_records(io.BytesIO(info))
    assert row == ("warcinfo", None, None, None, 5, hashlib.sha256(b"a: b\n").hexdigest(), None)


def test_job_covers_all_pages(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        pages = [tuple(r) for r in spark.read.parquet(f"{data}/pages.parquet").select("page_id", "url", "html").collect()]
        rows = jobs.archived_pages(spark, data).collect()
        assert sorted((tuple(r)[:5] for r in rows), key=str) == expected(pages)


def test_no_pages_and_clashing_names(spark, tmp_path):
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "e"))).count() == 0
    pages = spark.createDataFrame([(1, "u", "x", 5, "d")], "id int, first string, payload string, long int, digest string")
    written = archives.write_archives(pages, str(tmp_path / "c"), id_col="id", url_col="first", payload_col="payload")
    assert archives.read_archives(written).head().payload_bytes == 1
