"""Quality classifier: a few weighted rules over text statistics, run as column expressions.

A forest of shallow trees proposes conditions that tell good texts from bad ones. Every path
from a root is a rule such as "distinct words below 40 % and more than 80 words". A lasso
logistic regression then keeps the rules that matter, and the kept rules become one Spark
expression, which scores any number of documents without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from tablewright.runtime import materialize

STATISTICS = ("chars", "words", "word_chars", "distinct_words", "upper", "symbols", "digits", "line_words")


def text_statistics(text: Column) -> Column:
    """An array holding one struct of the ``STATISTICS`` of a text, null counting as empty.

    Shares lie between 0 and 1. Give the array to ``inline``: each statistic is then
    computed once per row, however many rules read it.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    chars, n_words = F.length(text), F.size(words)
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    without = lambda pattern: share(chars - F.length(F.regexp_replace(text, pattern, "")), chars)
    values = (chars, n_words, share(chars, n_words), share(F.size(F.array_distinct(words)), n_words),
              without(r"\p{Lu}+"), without(r"[^\p{L}\p{N}\s.,]+"), without(r"[0-9]+"),
              share(n_words, F.size(F.split(text, "\n"))))
    return F.array(F.struct(*(v.cast("double").alias(n) for n, v in zip(STATISTICS, values))))


@dataclass(frozen=True)
class RuleModel:
    """Rules as ((statistic, below or not, bound), ...), each with a weight, and a base score."""

    base: float
    rules: tuple[tuple[tuple[tuple[str, bool, float], ...], float], ...]

    def score(self) -> Column:
        """Probability of good quality from the statistics columns: 0 to 1."""
        total = reduce(lambda a, b: a + b, (F.when(condition(r), w).otherwise(0.0) for r, w in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def condition(rule) -> Column:
    return reduce(lambda a, b: a & b, ((F.col(n) <= x) if below else (F.col(n) > x) for n, below, x in rule))


def fit_rules(rows: DataFrame, trees: int = 20, depth: int = 3, lasso: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit the ensemble to rows of the ``STATISTICS`` and ``label`` (0 or 1; others are ignored).

    Without rows of both labels there is nothing to tell apart: every text then scores the
    share of label 1, or 0.5 without any row.
    """
    rows = materialize(rows.where("label in (0, 1)").select(*STATISTICS, F.col("label").cast("double"))
                       .coalesce(rows.sparkSession.sparkContext.defaultParallelism))
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleModel(30.0 * (2 * good / n - 1) if n else 0.0, ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5).fit(
        rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleModel(0.0, ())
    kept = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(F.array(*(condition(r).cast("double") for r in rules))).alias("features")))
    return RuleModel(float(kept.intercept), tuple((r, float(w)) for r, w in zip(rules, kept.coefficients) if w))


def tree_paths(printed: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root to a node below it, from a forest as Spark prints it."""
    found, path = {}, []
    for indent, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", printed, re.M):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (STATISTICS[int(feature)], sign == "<=", float(bound)))]
        found[tuple(sorted({c for _, c in path}))] = None
    return list(found)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> RuleModel:
    """Fit the rules to the documents that ``labels`` (the id and ``label``) covers."""
    stats = docs.select(F.col(id_col).alias("id_"), F.inline(text_statistics(F.col(text_col))))
    return fit_rules(stats.join(labels.select(F.col(id_col).alias("id_"), "label"), "id_"))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score between 0 and 1 in place of, or after, their own columns.

    Null and empty texts are scored as texts without words. Rows are neither lost nor merged.
    """
    whole = docs.select(F.struct("*").alias("row_"), F.inline(text_statistics(F.col(text_col))))
    kept = [c for c in docs.columns if c != score_col]
    return whole.select(*(F.col("row_")[c].alias(c) for c in kept), model.score().alias(score_col))
