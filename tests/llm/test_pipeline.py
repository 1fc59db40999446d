import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.runtime import read_table
from tests.llm.test_packing import check_layout


def test_sequences_hold_the_texts_that_the_stages_keep(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema == docs.schema and 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(set(texts.values())) == len(texts)

    rows = corpus_pipeline.run(spark, small_dir).toPandas().sort_values(["doc_id", "piece"])
    check_layout(rows, 2048)
    assert [zlib.crc32(ids) for ids in rows["ids"]] == rows["ids_crc32"].tolist()
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    packed = {i: b"".join(ids) for i, ids in rows.groupby("doc_id")["ids"]}
    assert packed == {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes() for i, t in texts.items()}
