"""Numbers and fills along a whole order equal plain loops over the sorted rows."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.ranges import fill_along, in_ranges, number_rows

SCHEMA = "g string, t timestamp_ntz, n int, v double, w string"


@pytest.fixture(scope="module")
def table(spark):
    """A key with half of all rows, one without a name, NULL times, and long gaps."""
    import datetime as dt
    rng = random.Random(5)
    rows = []
    for n in range(3000):
        g = rng.choice(["hot", "hot", "hot", None, "a", "b", f"rare{n % 40}"])
        t = None if rng.random() < 0.01 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(1000))
        v = rng.choice([None, None, None, float("nan"), float(n)]) if n % 900 > 500 else None
        rows.append((g, t, n, v, f"w{n}" if rng.random() < 0.01 else None))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(7).cache()


def sort_key(row):
    return (row[1] is not None, row[1], row[2]) if row[1] else (False, 0, row[2])


def groups(rows, by_key):
    out = {}
    for row in rows:
        out.setdefault(row[0] if by_key else 0, []).append(row)
    return {g: sorted(part, key=sort_key) for g, part in out.items()}.values()


@pytest.mark.parametrize("keys", [(), ("g",)])
def test_numbers_follow_the_order(table, keys):
    rows, df = table
    got = {r.n: r.place for r in number_rows(df, [F.col("t"), F.col("n")], "place", keys).collect()}
    assert got == {row[2]: i for part in groups(rows, bool(keys)) for i, row in enumerate(part, 1)}


@pytest.mark.parametrize("keys", [(), ("g",)])
@pytest.mark.parametrize("forward", [True, False])
def test_fills_equal_a_plain_loop(table, keys, forward):
    rows, df = table
    want = {}
    for part in groups(rows, bool(keys)):
        last = [None, None]
        for row in part if forward else reversed(part):
            last = [x if x is not None and x == x else old for x, old in zip(row[3:], last)]
            want[row[2]] = tuple(last)
    filled = fill_along(df, ["v", "w"], [F.col("t"), F.col("n")], keys, forward)
    assert filled.columns == df.columns
    assert {r.n: (r.v, r.w) for r in filled.collect()} == want


def test_no_range_holds_the_whole_table(table):
    rows, df = table
    sizes = [r["count"] for r in in_ranges(df, [F.col("t"), F.col("n")]).groupBy("__range").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < len(rows) / 4


def test_repeated_rows_single_rows_and_none(spark):
    same = spark.createDataFrame([("x", None, 1, 1.0, None)] * 50, SCHEMA)
    assert sorted(r.i for r in number_rows(same, [F.col("n")], "i").collect()) == list(range(1, 51))
    for n in (0, 1):
        few = same.limit(n)
        assert number_rows(few, [F.col("n")], "i", ["g"]).count() == n
        assert fill_along(few, ["w"], [F.col("n")]).count() == n
