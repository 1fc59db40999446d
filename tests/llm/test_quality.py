import numpy as np

from tablewright.llm import jobs, quality
from tests.llm.cases import documents, empty_documents, odd_documents


def test_held_out_accuracy(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.01")
    got = jobs.document_quality(spark, data).toPandas()
    assert len(got) == spark.read.parquet(f"{data}/documents.parquet").count() and got["score"].between(0, 1).all()
    rows = got.merge(spark.read.parquet(f"{data}/labels.parquet").toPandas(), on="doc_id")
    rows = rows[rows["held_out"]]
    right = (rows["predicted"] == rows["quality"]).groupby(rows["quality"]).mean()
    assert len(rows) > 50 and right.min() > 0.9


def test_paths_of_a_printed_tree():
    printed = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 1 <= 0.5)
      Predict: 0.0
     Else (feature 1 > 0.5)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 1.0
"""
    low, high = ("chars", True, 5.0), ("chars", False, 5.0)
    assert set(quality.tree_paths(printed)) == {(low,), (low, ("words", True, 0.5)), (low, ("words", False, 0.5)), (high,)}


def test_odd_rows_and_missing_labels(spark):
    odd = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (6, None)], "doc_id bigint, label int")
    for rows, expected in ((labels, 1.0), (labels.limit(0), 0.5)):
        scored = quality.score_quality(odd, quality.train_quality_model(odd, rows))
        assert scored.columns == [*odd.columns, "score"]
        assert np.allclose([r.score for r in scored.collect()], expected) and scored.count() == odd.count()
    model = quality.RuleModel(0.0, (((("words", True, 2.0),), -1.0),))
    assert {r.doc_id for r in quality.score_quality(odd, model).where("score < 0.5").collect()} == {3, 4, 5, 6}
    assert quality.score_quality(empty_documents(spark), model).count() == 0


def test_statistics(spark):
    row = documents(spark, ["Ab ab 12!\nAb"]).select(quality.F.inline(quality.text_statistics(quality.F.col("text")))).first()
    assert (row.chars, row.words, row.distinct_words, row.line_words) == (12, 4, 0.75, 2)
    assert (row.upper, row.symbols, row.digits) == (2 / 12, 1 / 12, 2 / 12)
