"""Severity of toxic language by cumulative-link ordinal regression.

One weighted sum over the words of a text is compared with ordered thresholds, one between
each grade and the next. All grades share the weights, so mild and severe examples teach the
same words. The features are words and word beginnings, which cover inflected forms.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablewright.llm.samples import labelled_sample

WORD = re.compile(r"[^\W\d_]+")

#: Characters of a word's beginning.
STEM = 5

#: Grades above 0, for texts with few, more and many telling words.
GRADES = 3


def features(text: str | None) -> set[str]:
    """The words of a text in lower case and, marked by a dash, the beginnings of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        """Expected grade: the sum over thresholds of the chance to lie above them."""
        total = sum(self.weights[f] for f in features(text) & self.weights.keys())
        return float((1 / (1 + np.exp(np.clip(self.thresholds - total, -60, 60)))).sum())


def train_severity_model(docs: DataFrame, labels: DataFrame, rows: int = 8000, max_features: int = 1000,
                         id_col: str = "doc_id", text_col: str = "text") -> SeverityModel:
    """Fit to at most ``rows`` documents whose id and 0/1 ``label`` are in ``labels``.

    The features are those that toxic texts hold most often compared with the others; fewer than
    three toxic texts prove nothing. Toxic
    texts are graded by how many of them they hold, in equal parts. Without toxic examples
    every text has severity 0.
    """
    sample = labelled_sample(docs, labels, rows, id_col, text_col)

    def seen(batches):
        for batch in batches:
            found = [(f, label) for text, label in zip(*(c.to_pylist() for c in batch.columns[:2])) for f in features(text)]
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.string()), pa.array([x for _, x in found], pa.int32())],
                                             ["feature", "label"])

    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return SeverityModel({}, np.full(GRADES, 60.0))
    counts = (sample.select("text", F.col("label").cast("int")).mapInArrow(seen, "feature string, label int")
              .groupBy("feature").agg(F.sum("label").alias("n"), (F.count("*") - F.sum("label")).alias("others")))
    ratio = F.log((F.col("n") + 0.1) / (toxic + 0.1) * (clean + 1) / (F.col("others") + 1))
    telling = counts.where((F.col("n") >= 3) & (ratio > 2)).orderBy((ratio * F.sqrt("n")).desc(), "feature").limit(max_features)
    names = [r.feature for r in telling.select("feature").collect()]
    number = {f: n for n, f in enumerate(names)}

    def held(batches):
        for batch in batches:
            rows = [[number[f] for f in features(t.as_py()) & number.keys()] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], ["held", "label"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(held, "held array<int>, label int").toArrow()
    label = rows["label"].to_numpy()
    x = np.zeros((len(label), len(names)), np.float32)
    for n, places in enumerate(rows["held"].to_pylist()):
        x[n, places] = 1
    amount = x.sum(1)
    bounds = np.quantile(amount[label == 1], np.arange(1, GRADES) / GRADES)
    grade = np.where(label == 1, 1 + np.searchsorted(bounds, amount), 0)
    weights, thresholds = fit_ordinal(x, grade, GRADES)
    return SeverityModel({f: float(w) for f, w in zip(names, weights) if w}, thresholds)


def fit_ordinal(x: np.ndarray, grade: np.ndarray, top: int, decay: float = 1e-3, steps: int = 400, rate: float = 0.1):
    """Weights and ``top`` ascending thresholds that make the grades most likely."""
    weights, first, gaps = np.zeros(x.shape[1]), 0.0, np.zeros(top - 1)
    state = np.zeros((2, x.shape[1] + top))
    for n in range(1, steps + 1):
        thresholds = first + np.r_[0, np.cumsum(np.exp(gaps))]
        edges = np.r_[-np.inf, thresholds, np.inf]
        total = (x @ weights.astype(x.dtype)).astype(float)
        upper, lower = (1 / (1 + np.exp(np.clip(total - edges[grade + k], -60, 60))) for k in (1, 0))
        inside = np.maximum(upper - lower, 1e-12)
        by_edge = (np.bincount(grade + 1, upper * (1 - upper) / inside, top + 2) - np.bincount(grade, lower * (1 - lower) / inside, top + 2))[1:-1]
        tail = np.cumsum(by_edge[::-1])[::-1]
        slope = np.r_[(upper + lower - 1).astype(x.dtype) @ x / len(x) - decay * weights, tail[0] / len(x), tail[1:] * np.exp(gaps) / len(x)]
        state = np.array([0.9, 0.99])[:, None] * state + np.array([0.1, 0.01])[:, None] * np.array([slope, slope ** 2])
        move = rate * state[0] / (1 - 0.9 ** n) / (np.sqrt(state[1] / (1 - 0.99 ** n)) + 1e-8)
        weights, first, gaps = weights + move[:x.shape[1]], first + move[x.shape[1]], gaps + move[x.shape[1] + 1:]
    return weights, first + np.r_[0, np.cumsum(np.exp(gaps))]


def score_toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``expected_severity`` (0 to ``GRADES``) of every text, read whole.

    Null and empty texts score like any text without telling words. One row per input row.
    """
    def run(batches):
        for batch in batches:
            scores = [model.severity(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "expected_severity"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, expected_severity double")
