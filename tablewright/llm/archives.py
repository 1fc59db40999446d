"""Web pages in WARC archives, written and read back.

An archive is a file of records, each a gzip member of its own. Pages whose payload an earlier page
has already are written as ``revisit`` records: they name the record that holds the payload instead
of repeating it. The reader goes through an archive once, unpacks it piece by piece, takes each
block's length from the record's head, and checks payloads against the digests written with them.

Tasks open the files through ``pyarrow.fs``, which knows local paths, HDFS and the common object stores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tablewright.runtime import materialize, written

GZIP = 31   # zlib's window size for data with a gzip head
PIECE = 1 << 16
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("archive string, record_type string, record_id string, refers_to string, url string, payload_bytes bigint, "
           "payload_digest string, problem string")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write every page as a record, one archive per task, and return ``archive`` (its path) and ``records``.

    Of pages with equal payloads of ``min_bytes`` or more, that with the smallest id becomes a response
    and the others revisit it. Shorter payloads are always written out. Null payloads are empty, null
    addresses too. Rows without an id get the id ``null``, and revisit a page that has one. Rows that
    repeat an id are written each time. Text payloads are written in UTF-8. An empty table gives no
    archive. A task that is run again writes its archive again, under the same name.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "long": F.octet_length("payload") >= min_bytes})
    # Written out, so that Spark knows the size: where few payloads are shared, the pages needn't be shuffled.
    shared = written(rows.where("long").groupBy(F.col("digest").alias("shared")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "shared-payloads")
    first = F.when(F.col("long") & (F.col("id").isNull() | (F.col("id") != F.col("first"))), F.col("first"))
    rows = rows.join(shared, F.col("digest") == F.col("shared"), "left").select(
        F.col("id").cast("string").alias("id"), "url", "digest", first.cast("string").alias("first"), "payload")
    now = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = _store(folder)
    store.create_dir(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, path = 0, f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
        store, place = _store(path)
        partial = f"{place}.{TaskContext.get().taskAttemptId()}.partial"
        out = None
        for batch in batches:
            for row in zip(*batch.columns):
                out = out or store.open_output_stream(partial, compression=None)
                out.write(packed_record(now, *(v.as_py() for v in row)))
                n += 1
        if out:
            out.close()
            store.move(partial, place)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["archive", "records"])

    return materialize(rows.mapInArrow(run, "archive string, records bigint"))


def packed_record(written: str, page_id: str | None, url: str | None, digest: str, first: str | None, payload: bytes) -> bytes:
    """One page as a gzip member: a response, or a revisit of the page ``first`` without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{record_uri(page_id)}>", "WARC-Date": written,
            "WARC-Target-URI": quote(url or "", safe="%:/?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is None:
        block += payload
    else:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{record_uri(first)}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(wbits=GZIP)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode()) + packer.compress(block) + packer.compress(END) + packer.flush()


def record_uri(page_id: str | None) -> str:
    return f"urn:page:{quote('null' if page_id is None else page_id, safe='')}"


def page_of(uri: str) -> str:
    """The page id in a record's URI."""
    return unquote(uri.removeprefix("urn:page:"))


class Unpacked:
    """The content of consecutive gzip members, unpacked no further than it is asked for."""

    def __init__(self, packed):
        self.packed, self.ready, self.rest, self.member = packed, b"", b"", None

    def more(self) -> bytes:
        """The next piece, or nothing at the end."""
        while piece := self.rest or self.packed.read(PIECE):
            self.member = self.member or zlib.decompressobj(GZIP)
            out = self.member.decompress(piece)
            self.rest = self.member.unused_data
            if self.member.eof:
                self.member = None
            if out:
                return out
        if self.member:
            raise EOFError("cut off")
        return b""

    def until(self, mark: bytes) -> bytes:
        """Everything before ``mark``, which is skipped. Nothing at the end."""
        while mark not in self.ready:
            if not (piece := self.more()):
                if self.ready:
                    raise EOFError("cut off")
                return b""
            self.ready += piece
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            piece = self.ready or self.more()
            if not piece:
                raise EOFError("cut off")
            yield piece[:length]
            self.ready = piece[length:]
            length -= len(piece[:length])


def head_fields(head: bytes) -> dict[str, str]:
    """The named lines of a record's or a response's head, names in lower case."""
    lines = (line.split(":", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in lines}


def read_records(packed) -> Iterator[tuple]:
    """(record_type, record_id, refers_to, url, payload_bytes, payload_digest, problem) per record of an open archive."""
    content = Unpacked(packed)
    try:
        while head := content.until(END):
            if not re.match(rb"WARC/\d", head):
                raise ValueError("no record head")
            fields = head_fields(head)
            yield _record(fields, content)
            if b"".join(content.take(len(END))) != END:
                raise ValueError("block longer than stated")
    except (EOFError, ValueError, KeyError, zlib.error) as fault:
        yield (None,) * 6 + (f"unreadable from here: {fault}",)


def _record(fields: dict[str, str], content: Unpacked) -> tuple:
    kind, declared = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    block = content.take(int(fields["content-length"]))
    http, size, found = b"", 0, hashlib.sha256()
    reply = None if fields.get("content-type", "").startswith("application/http") else {}
    for piece in block:
        if reply is None:
            http += piece
            if END not in http:
                continue
            top, piece = http.split(END, 1)
            reply = head_fields(top)
        size += len(piece)
        found.update(piece)
    digest, problem = found.hexdigest(), None
    if kind == "revisit":   # the payload is elsewhere, so its size and digest are those noted here
        size, digest = int((reply or {}).get("content-length", 0)), declared
    elif re.fullmatch("[0-9a-f]{64}", declared or "") and declared != digest:
        problem = "digest differs"
    uris = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    return kind, *uris, fields.get("warc-target-uri"), size, digest, problem


def read_archives(archives: DataFrame, path_col: str = "archive") -> DataFrame:
    """One row per record of the archives whose paths are given, one task reading an archive from front to end.

    ``payload_bytes`` and ``payload_digest`` (SHA-256, hexadecimal) belong to the whole payload; a revisit
    has those noted in it. ``problem`` is null, or says that a payload doesn't match its digest, or that an
    archive can't be read any further; its other records still come, and so do all other archives.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                store, place = _store(path)
                with store.open_input_stream(place, compression=None) as packed:
                    for record in read_records(packed):
                        rows.append((path, *record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select(path_col).mapInArrow(run, RECORDS)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it. Spark writes local ones as ``file:/...``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
