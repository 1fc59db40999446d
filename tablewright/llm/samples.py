"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablewright.runtime import materialize


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str, even: bool = False) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents, chosen by a hash of the id.

    ``labels`` has the id and ``label``; rows with a null in either are left out. Of an id with
    several labels or texts the least counts. With ``even``, frequent labels give way to rare ones
    until each has an equal share or all of its rows. Only the chosen ids travel to the documents, so
    the texts of the others aren't shuffled.
    """
    named = labels.select(F.col(id_col).alias("id_"), "label").dropna().groupBy("id_").agg(F.min("label").alias("label"))
    if even:
        counts = [r["count"] for r in named.groupBy("label").count().collect()]  # a row per class
        rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id_"), "id_"))
        named = named.withColumn("rank_", rank).where(F.col("rank_") <= equal_share(counts, rows))
    chosen = named.select("id_", "label").orderBy(F.xxhash64("id_"), "id_").limit(rows)
    texts = docs.select(F.col(id_col).alias("id_"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(chosen), "id_").groupBy("id_", "label").agg(F.min("text").alias("text")).select("text", "label"))


def equal_share(counts: list[int], rows: int) -> int:
    """The most rows a label may have so that all together have at most ``rows``."""
    for n, count in enumerate(sorted(counts)):
        share = rows // (len(counts) - n)
        if count > share:
            return share
        rows -= count
    return max(counts, default=0)
