"""Exact quantiles equal numpy's, whatever the number of different values."""

import numpy as np
import pytest

from tablewright.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("different", [1, 3, 20_000])
def test_equals_numpy(spark, different):
    random = np.random.default_rng(different)
    values = random.normal(size=different)[random.integers(0, different, 60_001)]
    groups = [None if n % 3 == 0 else n % 3 for n in range(len(values))]
    rows = spark.createDataFrame(list(zip(groups, values.tolist())) + [(1, None), (9, None)], "g int, v double")
    found = {r["g"]: r for r in exact_quantiles(rows, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert set(found) == {None, 1, 2}
    for g, row in found.items():
        own = values[[x == g for x in groups]]
        assert row["n"] == len(own)
        assert np.allclose([row[f"q{n}"] for n in range(5)], np.quantile(own, [0.0, 0.25, 0.5, 0.9, 1.0]))


def test_without_keys_and_without_rows(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert [tuple(r) for r in exact_quantiles(rows, [], "v", [0.5]).collect()] == [(2, 1.5)]
    assert exact_quantiles(rows.where("v > 5"), ["v"], "v", [0.5]).collect() == []
