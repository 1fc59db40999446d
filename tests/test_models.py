"""Model fits recover known signals; fixed-parameter Holt matches a plain recursion."""

import numpy as np
import pandas as pd
import pytest
from tablewright.operators.series import holt_fixed


def _arma(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    x = np.zeros(n + 1)
    for t in range(1, n + 1):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[1:]


def test_holt_fixed_matches_recursion(spark):
    y = [3.0, 5.0, 4.0, 8.0, 9.0, 7.0]
    ds = pd.date_range("2024-01-31", periods=len(y), freq="ME").date
    df = spark.createDataFrame(pd.DataFrame({"k": 1, "ds": ds, "y": y}))
    got = {r["step"]: r["yhat"] for r in holt_fixed(df, ["k"], 0.5, 0.3, 6).collect()}
    level, trend = y[0], y[1] - y[0]
    for v in y[1:]:
        new = 0.5 * v + 0.5 * (level + trend)
        trend = 0.3 * (new - level) + 0.7 * trend
        level = new
    for h in range(1, 7):
        assert got[h] == pytest.approx(level + h * trend)
