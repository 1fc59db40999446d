"""The operators of this package applied to a folder of tables.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablewright.llm import (
    archives, decontaminate, language, licenses, packing, privacy, quality, resampling, simhash, substrings, tokens, toxicity, vectors,
)
from tablewright.runtime import materialize, read_table, scratch_path, written


def held_out() -> Column:
    """A third of the documents, told by their id alone, from which no classifier learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``packed_sequences`` of the given documents."""
    pieces = tokens.token_pieces(docs, word_tokenizer(), max_tokens=2048, end_id=0)
    return packing.pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity=2048)


def pack_tokens(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the token ``ids`` of each piece, as little-endian unsigned 32-bit numbers.

    Only lengths take part in the packing; the ids are joined to their places at the end."""
    pieces = tokens.token_pieces(docs, word_tokenizer(), max_tokens=2048, end_id=0).withColumn("piece_id", F.monotonically_increasing_id())
    pieces = written(pieces, "token-pieces")
    placed = packing.pack(pieces.select("piece_id", "length"), capacity=2048).drop("length")
    return pieces.join(placed, "piece_id").select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark texts, and which."""
    return decontaminate.find_benchmark_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data and of the words that would disclose it."""
    found = privacy.find_personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.concat_ws(",", *(written(F.col(k)) for k in privacy.PATTERNS))
    return found.select("row_.doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in privacy.PATTERNS),
                        F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", *(written(F.col(k)) for k in privacy.PATTERNS), written(F.col("terms"))).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learnt from labels outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    stats = materialize(docs.select("doc_id", F.inline(quality.text_statistics(F.col("text")))))
    model = quality.fit_rules(stats.join(quality_labels(labels), "doc_id"))
    return (stats.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document, and how sure the best match is."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))
    starts = F.transform("phrases", lambda s: s["first"].cast("long"))
    both = F.concat("phrases", "notices")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), listed(F.col("phrases")).alias("base_labels"),
        listed(both).alias("labels"), F.coalesce(F.array_max(F.transform(both, lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to others with a cosine of 0.9 or more, and the one kept of its group."""
    found = vectors.similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from texts outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs, docs.where(~held_out()).select("doc_id", F.col("lang").alias("label")))
    return language.identify_languages(docs, model).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    cut = substrings.drop_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected severity of toxic language; from one half on it counts as toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_severity_model(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(docs, model)
    return scored.withColumn("toxic", (F.col("expected_severity") >= 0.5).cast("int"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, min_words=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, as read back: payload sizes, digests and revisits."""
    written = archives.write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"), min_bytes=100)
    page = lambda uri: F.url_decode(F.regexp_extract(uri, "^urn:page:(.*)$", 1)).try_cast("bigint")
    return archives.read_archives(written).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")
