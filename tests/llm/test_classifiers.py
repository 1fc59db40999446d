import zlib

import numpy as np
import pytest

from tablewright.llm import jobs, language, toxicity
from tests.llm.cases import documents, empty_documents, odd_documents


@pytest.fixture(scope="module")
def larger_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def test_languages_of_held_out_documents(spark, larger_dir):
    got = jobs.document_languages(spark, larger_dir).toPandas()
    rows = got[got["held_out"]].merge(spark.read.parquet(f"{larger_dir}/documents.parquet").toPandas(), on="doc_id")
    assert len(got) == 1000 and got["score"].between(0, 1).all()
    assert (rows["lang_pred"] == rows["lang"]).mean() > 0.97


def test_toxicity_of_held_out_documents(spark, small_dir):
    data = small_dir.replace("sf0.001", "sf0.1")  # smaller tables hold too few toxic texts to measure by
    got = jobs.document_toxicity(spark, data).toPandas()
    rows = got.merge(spark.read.parquet(f"{data}/labels.parquet").toPandas(), on="doc_id")
    rows = rows[(rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode())) % 3) == 1]
    right = (rows["toxic_x"] == rows["toxic_y"]).groupby(rows["toxic_y"]).mean()
    assert len(got) == 10000 and right[0] > 0.98 and right[1] > 0.8


def test_codewords_stay_apart():
    for n in (2, 3, 4, 5, 9, 40):
        code = language.codewords(n)
        apart = min((code[a] != code[b]).sum() for a in range(n) for b in range(a))
        assert code.shape[0] == n and apart >= (1 if n < 3 else max(2, code.shape[1] // 4))
    assert len(set(map(tuple, language.codewords(4).T))) == 7


def test_one_wrong_classifier_is_outvoted():
    code = language.codewords(4)
    weights = np.zeros((language.FEATURES + 1, 7))
    weights[-1] = 3 * code[2]
    weights[-1, 0] *= -1
    assert language.LanguageModel(list("abcd"), code, weights, np.ones(7)).predict("text")[0] == "c"


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "Où est-ce que la forêt s'arrête? " * 50
    whole = language.ngram_profile(text)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 97)
    assert np.array_equal(language.ngram_profile(text), whole)


def test_higher_grades_score_higher():
    random = np.random.default_rng(3)
    x = random.integers(0, 2, (900, 6)).astype(np.float32)
    grade = np.clip(x[:, :3].sum(1).astype(int), 0, 3)
    weights, thresholds = toxicity.fit_ordinal(x, grade, 3)
    assert (np.diff(thresholds) > 0).all() and weights[:3].min() > 5 * abs(weights[3:]).max()
    assert (np.searchsorted(thresholds, x @ weights) == grade).mean() > 0.99


def test_odd_rows(spark):
    odd = odd_documents(spark)
    labels = odd.where("doc_id is not null").selectExpr("doc_id", "lang as label")
    model = language.train_language_model(odd, labels)
    got = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert model.languages == ["en", "fr"] and {got[n].lang_pred for n in (3, 4, 5)} == {"und"} and got[8].lang_pred == "fr"
    nothing = language.train_language_model(odd, labels.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd, nothing).collect()} == {"und"}
    assert language.identify_languages(empty_documents(spark), model).count() == 0

    # Made-up insults and labels.
    docs = documents(spark, ["you grobnik fool", "such a grobnik", "fine words", "more fine words", None, "", "no, grobnik", *["plain words"] * 9])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, None), (6, 1), *((n, 0) for n in range(7, 16))], "doc_id bigint, label int")
    severity = toxicity.train_severity_model(docs, labels)
    got = {r.doc_id: r.expected_severity for r in toxicity.score_toxicity(docs, severity).collect()}
    assert min(got[0], got[1]) > 0.5 > max(got[2], got[3], got[4], got[5])
    assert toxicity.score_toxicity(odd, toxicity.train_severity_model(odd, labels.where("label = 0"))).where("expected_severity > 0.01").count() == 0
    assert toxicity.score_toxicity(empty_documents(spark), severity).count() == 0
