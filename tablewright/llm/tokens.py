"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Different words whose ids a task remembers at most; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text whole, add ``end_id``, and cut what is longer than ``max_tokens``.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A null text is
    empty: one piece that holds ``end_id`` alone. The tokenizer must drop white space, so that
    no token spans two words. Its file is read by each task, from a path or Spark's files.
    """
    definition = open(tokenizer_file, encoding="utf-8").read()
    end = np.uint32(end_id).tobytes()

    def run(batches):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = WordEncoder(definition)
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(data), 4 * max_tokens)):
                    part = data[at:at + 4 * max_tokens]
                    rows.append(row), pieces.append(piece), starts.append(at // 4)
                    lengths.append(len(part) // 4), ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], [id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


class WordEncoder(dict):
    """Ids by word, as bytes. Corpora repeat their words, so most are looked up, not encoded."""

    #: Printable characters that normalisation to composed form leaves alone.
    PLAIN = regex.compile("[!-~¡-¬®-ɏ]+")

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = self._word_pattern(json.loads(definition))
        byte_level = getattr(self.tokenizer, "pre_tokenizer")
        self.letters = {c: "".join(p for p, _ in byte_level.pre_tokenize_str(chr(c)))
                        for c in range(0xa1, 0x250) if c != 0xad} if self.split else {}

    @staticmethod
    def _word_pattern(definition: dict):
        """The pattern that splits words, if the tokenizer lower-cases, splits and maps bytes."""
        steps = lambda part, inner: (part or {}).get(inner) or []
        normal = [s["type"] for s in steps(definition["normalizer"], "normalizers")]
        split = steps(definition["pre_tokenizer"], "pretokenizers")
        if normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split] == ["Split", "ByteLevel"]:
            return regex.compile(split[0]["pattern"]["Regex"])
        return None

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if self.split and b"<|" not in data:  # special tokens are told from text by their case
            data = data.lower()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, data.split()))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        if self.split and "<|" not in text and self.PLAIN.fullmatch(low):
            model = self.tokenizer.model
            ids = [t.id for part in self.split.findall(low)
                   for t in model.tokenize(part if part.isascii() else part.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found
