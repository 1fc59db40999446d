"""Correlations, combined percentiles and unified labels against plain calculations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import clean, sketches
from tablewright.operators.aggregate import correlation_matrix, pair_correlations
from tablewright.plans import sales


def test_correlations_of_two_hundred_columns(spark):
    rng = np.random.default_rng(0)
    table = pd.DataFrame(rng.normal(size=(2000, 200)) @ rng.normal(size=(200, 200)) * 0.01 + 1e6, columns=[f"x{i}" for i in range(200)])
    table = table.mask(rng.random(table.shape) < 0.1)
    df = spark.createDataFrame(table).repartition(5)
    got = correlation_matrix(df).toPandas().pivot(index="row_col", columns="col_col", values="r").loc[table.columns, table.columns]
    assert np.allclose(got, table.corr(), atol=1e-6)


def test_columns_without_variation_or_common_rows(spark):
    rows = [(0.1, 1.0, None, 5.0, 7), (0.1, 2.0, None, 6.0, 7), (0.1, 4.0, None, None, 7), (0.7, None, 1.0, None, 7), (0.7, None, 3.0, None, 7)]
    got = {(r.row_col, r.col_col): (r.n, r.r) for r in pair_correlations(spark.createDataFrame(rows, "a double, b double, c double, d double, e int"), list("abcde")).collect()}
    assert got["a", "a"] == (5, 1.0) and got["a", "b"] == (3, None) and got["b", "c"] == (0, None) and got["e", "e"] == (5, None)
    assert got["b", "d"] == (2, pytest.approx(1.0)) and len(got) == 15
    empty = correlation_matrix(spark.createDataFrame([], "a double, b double"))
    assert [r.r for r in empty.collect()] == [None] * 4


def rank_error(values, p, found):
    """How far, in shares of all values, the ranks that ``found`` holds lie from ``p``."""
    values = np.asarray(values)
    return max(np.mean(values < found) - p, p - np.mean(values <= found), 0)


@pytest.mark.parametrize("parts", [1, 40])
def test_percentiles_of_combined_summaries(spark, parts):
    rng = np.random.default_rng(1)
    values = {"a": rng.lognormal(3, 2, 60_000), "b": np.sort(rng.normal(size=30_000)), "c": np.r_[np.full(9_000, 2.0), rng.normal(size=1_000)], None: [4.0]}
    table = pd.concat([pd.DataFrame({"g": g, "day": np.arange(len(v)) * parts // len(v), "v": v}) for g, v in values.items()])
    df = spark.createDataFrame(table, "g string, day int, v double").union(spark.createDataFrame([("a", 0, None), ("z", 0, float("nan"))], "g string, day int, v double"))
    days = sketches.summarise(df, {"g": F.col("g"), "day": F.col("day")}, "v")
    wanted = {"low": 0.01, "mid": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r.g: r for r in sketches.percentiles(sketches.combine(days, {"g": F.col("g")}), wanted).collect()}
    assert set(got) == set(values)
    for g, v in values.items():
        assert (got[g].n, got[g].lowest, got[g].highest) == (len(v), min(v), max(v))
        found = [got[g][name] for name in wanted]
        assert found == sorted(found) and set(found) <= set(v)
        assert all(rank_error(v, p, x) <= 0.01 for p, x in zip(wanted.values(), found))
    assert days.agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_monthly_percentiles_of_the_till_records(spark, small_dir, odd_dir):
    for data in (small_dir, odd_dir):
        shop = spark.read.parquet(f"{data}/shop_txn.parquet").select("store_id", "sold_at", "sales_amount").toPandas().dropna(subset=["sold_at", "sales_amount"])
        shop["store_id"] = shop["store_id"].fillna(-1).astype(int)
        groups = {k: v["sales_amount"] for k, v in shop.groupby(["store_id", (shop["sold_at"] + pd.offsets.MonthEnd(0)).dt.date])}
        got = sales.monthly_amount_percentiles(spark, data).collect()
        assert {(-1 if r.store_id is None else r.store_id, r.month) for r in got} == set(groups)
        for r in got:
            v = groups[-1 if r.store_id is None else r.store_id, r.month]
            assert r.n == len(v) and all(rank_error(v, p, x) <= 0.01 for p, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)))


def test_labels_take_their_usual_spelling(spark):
    # Made-up labels: case, inner, outer and no-break spaces, ties, blanks and a missing one.
    texts = ["Home & Garden"] * 3 + ["home &  garden ", "HOME & GARDEN ", "b", "B", " ", "", "", None, "Äpfel", "äPFEL", "äPFEL"]
    df = spark.createDataFrame([(n, t, t) for n, t in enumerate(texts)], "n int, a string, `b.c` string")
    once = clean.unify_labels(df, ["a", "b.c"])
    want = ["Home & Garden"] * 5 + ["B", "B", "", "", "", None, "äPFEL", "äPFEL", "äPFEL"]
    assert once.columns == df.columns and [tuple(r) for r in once.orderBy("n").collect()] == [(n, t, t) for n, t in enumerate(want)]
    assert sorted(clean.unify_labels(once, ["a"]).collect(), key=str) == sorted(once.collect(), key=str)
