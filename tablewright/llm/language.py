"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit one binary classifier over byte n-grams
says which side a text is on, and the language whose codeword loses least against all the
answers wins. One wrong classifier therefore doesn't change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablewright.llm.samples import labelled_sample

#: Hashed n-gram features.
FEATURES = 2048

#: Bytes of a text counted at a time.
BYTES_AT_ONCE = 1 << 20


def ngram_profile(text: str) -> np.ndarray:
    """Roots of the shares of a text's 1-, 2- and 3-byte sequences, hashed into ``FEATURES`` places."""
    data, counts = np.frombuffer(text.lower().encode(), np.uint8), np.zeros(FEATURES, np.int64)
    for at in range(0, len(data), BYTES_AT_ONCE):
        part = data[at:at + BYTES_AT_ONCE + 2].astype(np.uint32)
        for size in (1, 2, 3):
            code = np.full(max(min(len(part) - size + 1, BYTES_AT_ONCE), 0), size, np.uint32)
            for n in range(size):
                code = code * np.uint32(0x01000193) ^ part[n:n + len(code)]
            counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of -1 and 1 per language, rows as far apart as a search over random codes finds.

    Up to five languages every way to split them in two is a bit.
    """
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random, bits, best = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages))), (-1, None)
    for _ in range(200):
        code = random.choice([-1, 1], (languages, bits))
        apart = (bits - (code @ code.T - 2 * bits * np.eye(languages)).max()) / 2
        if apart > best[0] and (abs(code.sum(0)) < languages).all():
            best = (apart, code)
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # features + 1 x bits; the last row is the intercept
    trust: np.ndarray     # per bit, how well its classifier tells the two sides apart

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence (0 to 1), and whether another one is nearly as likely."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return "und", 0.0, True
        margins = ngram_profile(text) @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -self.code * margins) @ self.trust
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(loss.argmin())
        return self.languages[best], float(chance[best]), bool((chance > chance[best] / 2).sum() > 1)


def train_language_model(docs: DataFrame, labels: DataFrame, rows: int = 6000,
                         id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Fit to at most ``rows`` documents; ``labels`` has their id and the language as ``label``.

    Without a label nothing is learnt, and every text comes out as "und".
    """
    def run(batches):
        for batch in batches:
            profiles = [ngram_profile(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(profiles, pa.binary()), batch.column(1)], ["profile", "label"])

    sample = labelled_sample(docs, labels, rows, id_col, text_col, even=True).mapInArrow(run, "profile binary, label string").toArrow()
    languages, truth = np.unique(np.array(sample["label"].to_pylist(), str), return_inverse=True)
    code = codewords(len(languages))
    x = np.frombuffer(b"".join(sample["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    sides = code[truth].astype(np.float32)
    weights = fit_logistic(x, sides)
    right = ((x @ weights[:-1] + weights[-1]) * sides > 0).mean(0) if len(x) else np.zeros(code.shape[1])
    return LanguageModel(languages.tolist(), code, weights, right)


def fit_logistic(x: np.ndarray, sides: np.ndarray, decay: float = 1e-5, steps: int = 150) -> np.ndarray:
    """Weights of one logistic classifier per column of ``sides`` (-1 or 1), by accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = ahead = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    for n in range(steps if len(x) else 0):
        slope = -sides / (1 + np.exp(np.clip(sides * (x @ ahead), -60, 60)))
        new = ahead - 2.0 * (x.T @ slope / len(x) + decay * ahead)
        ahead, weights = new + n / (n + 3) * (new - weights), new
    return weights


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``ambiguous`` of every text, read whole.

    A null text or one without a letter is "und" with score 0. One row per input row.
    """
    def run(batches):
        for batch in batches:
            found = list(zip(*(model.predict(t.as_py()) for t in batch.column(1)))) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], pa.bool_())],
                [id_col, "lang_pred", "score", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")
