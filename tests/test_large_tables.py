"""Work on long or wide tables is cut so that a task holds little of it."""

import os

import numpy as np
import pytest

from tablewright.operators import profile
from tablewright.operators.quantiles import column_quantiles
from tablewright.runtime import shared_root
from tablewright.streaming.merge import latest_wins_order, upsert


def test_quantiles_of_whole_columns_equal_numpys(spark):
    random = np.random.default_rng(3)
    table = {"wide": random.normal(size=20_001), "few": random.integers(0, 4, 20_001) * 1.0, "same": np.full(20_001, 0.1)}
    rows = spark.createDataFrame(list(zip(*[v.tolist() for v in table.values()])) + [(None, 1.0, None)], "wide double, few double, same double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    found = column_quantiles(rows, {c: rows[c] for c in rows.columns}, probs)
    table["few"] = np.append(table["few"], 1.0)
    for c, values in table.items():
        assert np.allclose(found[c], np.quantile(values, probs))
    assert column_quantiles(rows.limit(0), {"few": rows["few"]}, [0.5]) == {"few": [None]}


def test_long_columns_are_cut_by_small_sketches(spark, monkeypatch):
    monkeypatch.delattr("pyspark.sql.functions.percentile_approx")  # about four times as slow as a KLL sketch
    rows = spark.range(300_000, numPartitions=5).selectExpr("id * 7919 % 300000 * 1.0D as v", "cast(null as double) as none")
    assert column_quantiles(rows, {c: rows[c] for c in rows.columns}, [0.25, 0.75]) == {"v": [74999.75, 224999.25], "none": [None, None]}


def test_columns_are_counted_one_by_one(spark, capsys):
    rows = spark.createDataFrame([(1, "a", float("nan")), (1, None, 2.0), (2, "A", 2.0)], "a int, b string, c double")
    found = profile.column_completeness(rows)
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    assert [tuple(r)[:3] + (r.distinct,) for r in found.collect()] == [("a", 3, 0, 2), ("b", 2, 1, 2), ("c", 2, 1, 1)]


def test_numeric_profiles_shuffle_no_values(spark, capsys):
    rows = spark.createDataFrame([(float(n), 0.1, None) for n in range(99)] + [(1e6, 0.1, None)], "v double, same double, none double")
    found = profile.numeric_profile(rows)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    v, same = sorted(found.collect(), key=lambda r: r.column_name, reverse=True)
    assert (v.column_name, v.outliers_iqr, v.outliers_zscore) == ("v", 1, 1) and v.skewness == pytest.approx(10, abs=0.1)
    assert tuple(same)[2:] == (0.0, 0.0, 0.0, 0, 0)


def test_descriptions_sort_no_numbers(spark, capsys):
    rows = spark.createDataFrame([(n % 10, float(n)) for n in range(101)], "a int, b double")
    found = profile.describe_all(rows)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert {r.stat: r.num_value for r in found.where("column_name = 'b'").collect()} == {
        "count": 101, "mean": 50, "std": pytest.approx(np.std(range(101), ddof=1)), "min": 0, "25%": 25, "50%": 50, "75%": 75, "max": 100}


def test_upserts_keep_no_uncompressed_copy(spark, tmp_path):
    def copies():
        return {f for d, _, files in os.walk(shared_root(spark).removeprefix("file:")) for f in files if "/rdd-" in d}

    before, order = copies(), latest_wins_order("t", "v", [])
    for batch in ([(1, 1, 1.0), (2, 1, 1.0)], [(2, 2, 5.0), (3, 2, 1.0)]):
        upsert(spark.createDataFrame(batch, "id int, t int, v double"), f"{tmp_path}/table", "id", order)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/table").select("id", "t", "v").collect()) == [(1, 1, 1.0), (2, 2, 5.0), (3, 2, 1.0)]
    assert copies() == before


def test_samples_come_from_the_first_rows(spark, capsys):
    rows = spark.createDataFrame([(5, 1, "e"), (None, 2, "n"), (1, 2, "b"), (1, 1, "c"), (1, 2, "a"), (7, 1, "n"), (2, 1, None)], "t int, i int, v string")
    found = profile.category_samples(rows, ["t", "i"], k=3)
    found.explain()
    assert "min(t" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("v", 5, ["n", "c", "a"])]


def test_repeated_rows_are_found_without_shuffling_cells(spark, capsys):
    rows = spark.createDataFrame([(1, None, "x"), (None, 1, "x"), (1, None, "x"), (None, None, "x"), (None, None, None)], "a int, b int, note string")
    found = profile.quality_figures(rows)
    found.explain()
    assert not any("hashpartitioning" in line and "note" in line for line in capsys.readouterr().out.splitlines())
    assert (found.first().rows, found.first().duplicate_rows, found.first().missing_cells) == (5, 1, 8)
    assert profile.duplicate_summary(rows).first().duplicate_rows == 1
