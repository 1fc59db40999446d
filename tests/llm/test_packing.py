import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm import jobs, packing, tokens
from tests.llm.cases import empty_documents, odd_documents


def check_layout(rows, capacity):
    rows = rows.sort_values(["sequence_id", "offset"])
    end = (rows["offset"] + rows["length"]).to_numpy()
    same = rows["sequence_id"].to_numpy()[1:] == rows["sequence_id"].to_numpy()[:-1]
    assert np.array_equal(rows["offset"].to_numpy(), np.r_[0, np.where(same, end[:-1], 0)])
    assert (end <= capacity).all()


def test_pieces_hold_the_ids_of_the_whole_tokenizer(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    extra = ["It's ½ x² ªº ΣΑΣ İ <|endoftext|> <|ENDOFTEXT|> 你好 🙂", "á b\x1cc d \x0b\x0c", "soft­hyphen ǅ ŉ don't l'été", None, ""]
    docs = docs.union(spark.createDataFrame([(10**6 + n, t) for n, t in enumerate(extra)], docs.schema))
    got = tokens.token_pieces(docs, jobs.word_tokenizer(), max_tokens=700).toPandas().groupby("doc_id")
    whole = Tokenizer.from_file(jobs.word_tokenizer())
    rows = docs.collect()
    assert len(got) == len(rows)
    for row in rows:
        pieces = got.get_group(row.doc_id).sort_values("piece")
        ids = np.array(whole.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert b"".join(pieces["ids"]) == ids.tobytes()
        assert pieces["start"].tolist() == list(range(0, len(ids), 700))
        assert (pieces["length"].to_numpy()[:-1] == 700).all()


def test_all_pieces_packed_tightly(spark, small_dir):
    rows = jobs.packed_sequences(spark, small_dir).toPandas()
    check_layout(rows, 2048)
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 2
    assert not rows.duplicated(["doc_id", "piece"]).any()


@pytest.mark.parametrize("lengths, best", [
    ([6, 5, 3, 2, 2, 2], 2), ([10] * 7, 7), ([1] * 95, 10), ([4, 4, 4, 3, 3, 3, 3, 3, 3], 3), ([7, 7, 3, 3], 2), ([], 0)])
def test_known_optima(lengths, best):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_sequences(counts, 10)
    if lengths:
        length = np.array(sorted(lengths))
        rank = np.arange(len(length)) - np.searchsorted(length, length)
        sequence, offset = packing.places(plan, length, rank)
        assert len(set(sequence)) == best and len(set(zip(sequence, offset))) == len(lengths)


def test_smallest_piece_gives_way_to_two_that_fit_better():
    left = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(packing._fill(left, 10)) == [2, 2, 6] and left.nonzero()[0].tolist() == [3]


def test_odd_rows(spark):
    rows = jobs.pack_documents(odd_documents(spark)).toPandas()
    check_layout(rows, 2048)
    assert (rows["doc_id"] == 2).sum() == 2 and rows.loc[rows["doc_id"] == 3, "length"].tolist() == [1]
    assert rows.loc[rows["doc_id"] == 4, "ids_crc32"].tolist() == [zlib.crc32(bytes(4))]
    assert jobs.pack_documents(empty_documents(spark)).count() == 0
    assert packing.pack(odd_documents(spark).selectExpr("doc_id", "2 as length", "1 as offset")).columns == ["doc_id", "length", "sequence_id", "offset"]


def test_lengths_beyond_capacity_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 11)], "doc_id int, length int"), capacity=10)
