"""Jobs over uploaded files, against the same uploads read in plain Python. Uploads are made up."""

import datetime as dt
from collections import Counter

import pytest

from tablewright.functions.parsing import TIME_WORDS
from tablewright.plans import uploads

FILES = {
    (1, 7, "sales.csv"): ["Sold Date,store,amount,flat,note", *(f"2024-{m:02}-{d:02},{d % 3},{m * d}.5,1,x" for m in (1, 2, 5) for d in range(1, 9)), "bad,9,99999,1,y", "2024-03-01,,NA,1,"],
    (2, 7, "stores.CSV"): ["store,amount,name", "0,1.0,a", "1.0,2,b", "5,x,c", ",,", "1,2,b"],
    (3, 8, "nodates.csv"): ["day,v", "soon,1", "later,2", "NA,3"],
    (4, 8, "empty.csv"): ["v,day"],
    (5, 8, "toolong.csv"): ["v", "1,2"],
    (6, 8, "other.json"): ["v"],
    (7, 9, "two months.csv"): ["Time,v,when", "01/05/2024,1,2", "02/05/2024,2,2", "02/06/2024,4,2"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("uploads"))
    files = [(i, session, name, ",") for i, session, name in FILES]
    spark.createDataFrame(files, "file_id long, session_id long, file_name string, delimiter string").write.parquet(f"{path}/upload_files.parquet")
    lines = [(key[0], n, line) for key, text in FILES.items() for n, line in enumerate(text, 1)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{path}/upload_lines.parquet")
    return path


def test_upload_forecasts(spark, folder):
    rows = uploads.upload_forecasts(spark, folder).collect()
    assert {r.file_id for r in rows if r.kind == "status"} == {2, 3, 4, 7} and {r.file_id for r in rows} == {1, 2, 3, 4, 7}
    series = {}
    for r in rows:
        if r.kind != "status":
            series.setdefault(r.column_name, {}).setdefault(r.kind, {})[r.ds] = r.value
    assert set(series) == {"store", "amount"}
    months = [dt.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30), (5, 31))]
    y = [36 + 4.0, 72 + 4.0, 0.0, 0.0, 180 + 4.0]
    assert series["amount"]["history"] == dict(zip(months, y))
    level, trend = y[0], y[1] - y[0]
    for v in y[1:]:
        new = 0.5 * v + 0.5 * (level + trend)
        level, trend = new, 0.3 * (new - level) + 0.7 * trend
    ends = [dt.date(2024, m, d) for m, d in ((6, 30), (7, 31), (8, 31), (9, 30), (10, 31), (11, 30))]
    assert series["amount"]["forecast"] == {e: pytest.approx(level + h * trend) for h, e in enumerate(ends, 1)}


def merged(left, right):
    a, b = Counter(left), Counter(right)
    rows = sum(a[v] * b[v] if v in a and v in b else a[v] + b[v] for v in {*a, *b})
    return tuple(len({*x} - {None}) for x in (a, b)) + (len({*a} & {*b} - {None}), rows)


def test_merge_key_report(spark, folder):
    got = {(r.left_file_id, r.right_file_id, r.column_name): tuple(r)[4:] for r in uploads.merge_key_report(spark, folder).collect()}
    cells = lambda key, n: [None if (v := line.split(",")[n]) in ("", "NA") else v for line in FILES[key][1:]]
    sales, stores = (1, 7, "sales.csv"), (2, 7, "stores.CSV")
    number = lambda values: [None if v is None else float(v) for v in values]
    assert got == {(1, 2, "store"): merged(number(cells(sales, 1)), number(cells(stores, 0))), (1, 2, "amount"): merged(cells(sales, 2), cells(stores, 1)),
                   (3, 4, "day"): (2, 0, 0, 3), (3, 4, "v"): (3, 0, 0, 3)}


def test_dates_numbers_and_time_columns(spark, folder):
    times = {(r.file_id, r.column_name): (r.present, r.parsed, r.is_time) for r in uploads.time_columns(spark, folder).collect()}
    assert times == {(1, "Sold Date"): (26, 25, True), (3, "day"): (2, 0, False), (7, "Time"): (3, 3, True)}
    assert all(any(word in name.lower() for word in TIME_WORDS) for _, name in times)
    parsed = {r.cell: r.ts for r in uploads.parse_timestamps(spark, folder).collect()}
    assert parsed["bad"] is None and parsed["2024-05-08"] == dt.datetime(2024, 5, 8)
    assert [tuple(r) for r in uploads.promote_timestamps(spark, folder).collect()] == [(1, 0, "Sold Date", "yyyy-MM-dd", 26, 25, False)]
    numbers = uploads.coerce_numeric(spark, folder).collect()
    assert {(r.file_id, r.col_pos) for r in numbers} == {(2, 1)} and sorted(r.number for r in numbers if r.number) == [1.0, 2.0, 2.0]


def test_ranking_of_files(spark, folder):
    rows = sorted(uploads.file_quality_ranking(spark, folder).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, 6)) and rows[-1].file_id == 4 and rows[-1].quality_score is None
    scores = [r.quality_score for r in rows[:-1]]
    assert scores == sorted(scores)
    figures = {r.file_id: (r.rows, r.missing_cells, r.duplicate_rows) for r in rows}
    assert figures[2] == (5, 3, 1) and figures[3] == (3, 1, 0)


@pytest.mark.parametrize("job", [uploads.parse_timestamps, uploads.promote_timestamps])
def test_layouts_and_timestamps_share_stored_cells(spark, small_dir, job):
    assert not [path for path in job(spark, small_dir).inputFiles() if "upload_lines" in path]
