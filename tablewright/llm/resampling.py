"""Draw the documents that look most like a target collection.

Importance resampling after hashed n-grams: words and runs of words are hashed into buckets, and
a bucket's gain says how much more common it is in the target than in the corpus. A document's
weight is the sum over its features. Random noise added to the weights (the Gumbel trick) turns
"take the highest" into drawing without replacement, in proportion to the weights.

Texts are read as UTF-8 bytes. A 256-byte table writes A-Z in lower case and blanks everything else
below 0x80 but letters and digits, so that splitting at white space gives the words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablewright.operators.ranges import number_rows
from tablewright.runtime import materialize

WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def text_features(words: Sequence[bytes], max_words: int = 1) -> Counter:
    """How often each run of 1 to ``max_words`` words occurs, by the CRC-32 of the run joined by spaces.

    A longer run's checksum goes on from that of the run one word shorter."""
    sums = list(map(zlib.crc32, words))
    counts = Counter(sums)
    for n in range(1, max_words):
        sums = [zlib.crc32(word, zlib.crc32(b" ", start)) for start, word in zip(sums, islice(words, n, None))]
        counts.update(sums)
    return counts


def bucket_counts(texts: DataFrame, buckets: int, max_words: int = 1, text_col: str = "text") -> DataFrame:
    """(bucket, n) of all features in ``texts``, for buckets that have any. Tasks add up their texts first."""
    def run(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                for feature, n in text_features(text_words(text.as_py()), max_words).items():
                    total[feature % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    return texts.select(text_col).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, max_words: int = 1, text_col: str = "text") -> list[int]:
    """Per bucket, 1000 times the log of its share in ``target`` over its share in ``docs``, rounded down.

    Every bucket counts one feature more than it has on both sides. The list is as long as ``buckets``
    says, whatever the size of the tables."""
    sides = [bucket_counts(t, buckets, max_words, text_col).withColumn("side", F.lit(n)) for n, t in enumerate((docs, target))]
    corpus, wanted = [0] * buckets, [0] * buckets
    for row in sides[0].union(sides[1]).collect():
        (corpus, wanted)[row.side][row.bucket] = row.n
    in_corpus, in_target = sum(corpus) + buckets, sum(wanted) + buckets
    return [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus, wanted)]


def noise(seed: int, id_col: str) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the id alone."""
    start = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(start, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, buckets: int = 10_000, max_words: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, by likeness to ``target``.

    Returns one row per input row: the id, ``n_features``, ``weight``, ``score`` and ``rank``, from 1
    for the first one drawn, NULL for the rest. Equal scores go to the smaller id. Null and empty texts
    have no features and weight 0. Repeated rows are drawn one by one. An empty target is as likely to
    hold any feature. Other columns are ignored.
    """
    gains = bucket_gains(docs, target, buckets, max_words, text_col)

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = text_words(text.as_py())
                features = text_features(words, max_words)
                rows.append((len(words), features.total(), sum(gains[f % buckets] * n for f, n in features.items())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 3))],
                                             [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise(seed, id_col)))
    able = F.col("n_words") >= min_words
    drawn = percent * scored.where(able).count() // 100
    # Documents too short to be drawn come after all others.
    ranked = number_rows(scored, [~able, -F.col("score"), F.col(id_col)], "rank")
    return ranked.select(id_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
