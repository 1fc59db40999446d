"""Empty tables, skipped clock hours, clashing names and unmatched keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablewright.functions.values import quality_score
from tablewright.operators import aggregate, clean, merge, profile
from tablewright.streaming.ingest import ingest_distinct

SKIPPED = dt.datetime(2024, 3, 10, 2, 30)  # New York's clocks go from 2:00 to 3:00 that day


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_scores_and_statistics_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "n double, at timestamp_ntz, t string")
    none = F.lit(None).cast("double")
    assert spark.range(1).select(quality_score(none, none)).first()[0] is None
    assert spark.range(1).select(quality_score(F.lit(100.0), F.lit(400.0))).first()[0] == 0.0
    rows = {(r.column_name, r.stat): (r.num_value, r.time_value, r.text_value) for r in profile.describe_all(empty).collect()}
    assert {c for c, _ in rows} == {"n", "at", "t"} and all(rows[c, "count"] == (0.0, None, None) for c in ("n", "at", "t"))
    assert all(v == (None, None, None) for (_, s), v in rows.items() if s != "count")
    assert profile.value_counts(empty).count() == 0


def test_pivot_columns_that_differ_in_case(spark):
    df = spark.createDataFrame([("Books", "a", 1.0), ("BOOKS", "a", 3.0), ("Books", "b", 5.0)], "x string, y string, v double")
    got = aggregate.pivot_mean(df, "x", "y", "v")
    assert got.columns == ["y", "BOOKS", "Books"] and sorted(map(tuple, got.collect())) == [("a", 3.0, 1.0), ("b", 0.0, 5.0)]
    assert aggregate.pivot_mean(df, "x", "y", "v", columns=["Books"]).columns == ["y", "Books"]


def test_histogram_without_y_passes_rows_through(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "x string, v double")
    assert aggregate.chart_table(df, "x", None, "sum", chart_type="histogram").count() == 2
    assert [tuple(r) for r in aggregate.chart_table(df, None, "v", "sum").collect()] == [(3.0,)]


def test_filling_orders_all_columns_by_the_original_values(spark):
    df = spark.createDataFrame([(1, 2, None), (1, None, 5), (1, 3, 7)], "k int, a int, b int")
    got = clean.fill_forward(df, ["a", "b"], [F.col("a").isNull(), F.col("a")], ["k"])
    assert sorted(map(str, ((r.a, r.b) for r in got.collect()))) == ["(2, None)", "(3, 5)", "(3, 7)"]


@pytest.mark.parametrize("how, expected", [
    ("right", {(1, "a", "x"), (1, "b", "x"), (None, "c", "n"), (9, None, "z")}),
    ("outer", {(1, "a", "x"), (1, "b", "x"), (None, "c", "n"), (9, None, "z"), (2, "d", None)})])
def test_rows_that_only_one_side_has(spark, how, expected):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "n"), (9, "z")], "k int, r string")
    got = merge.merge(left, right, "k", how)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert "FullOuter" not in got._jdf.queryExecution().toString()


def test_stream_without_any_row(spark, tmp_path):
    df = spark.createDataFrame([], "n int, t string")
    df.write.parquet(f"{tmp_path}/in")
    got = ingest_distinct(spark, f"{tmp_path}/in", "*.parquet", df.schema, f"{tmp_path}/out", f"{tmp_path}/state")
    assert got.columns == ["n", "t"] and got.count() == 0
