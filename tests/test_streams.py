"""Streams that stop between batches and go on later give the result of one batch."""

import pytest

from tablewright.plans import streams
from tablewright.plans.schemas import DOOR_COUNTS, TILL_RECORDS


@pytest.mark.parametrize("job, table, schema, columns", [
    (streams.stream_txn_ingest, "shop_txn", TILL_RECORDS, TILL_RECORDS.names),
    (streams.stream_quality_monitor, "shop_txn", TILL_RECORDS, ["rows", "missing_cells", "duplicate_rows", "quality_score"]),
    (streams.stream_traffic_daily, "store_traffic", DOOR_COUNTS, ["store_id", "counted_on", "visitors", "sensors"])])
def test_stopped_and_started_again(spark, small_dir, tmp_path, job, table, schema, columns):
    df = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(3000).cache()
    assert df.schema == schema
    feed, whole = tmp_path / "feed", tmp_path / "whole"
    feed.mkdir(), whole.mkdir()

    def arrive(part, name, folder):
        part.coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*.parquet")).rename(folder / f"{name}_{table}.parquet")

    first, second, third = df.randomSplit([0.4, 0.3, 0.3], seed=1)
    arrive(df, "all", whole)
    arrive(first, "a", feed)
    job(spark, str(feed), str(tmp_path / "state"))
    arrive(second, "b", feed)
    arrive(third.union(first.limit(50)), "c", feed)
    resumed = job(spark, str(feed), str(tmp_path / "state"), files_at_once=1)
    again = job(spark, str(feed), str(tmp_path / "state"))
    arrive(first.limit(50), "repeats", whole)
    expected = sorted(map(str, job(spark, str(whole)).select(columns).collect()))
    assert sorted(map(str, resumed.select(columns).collect())) == expected == sorted(map(str, again.select(columns).collect()))


@pytest.mark.parametrize("job, table, schema", [
    (streams.stream_txn_ingest, "shop_txn", TILL_RECORDS), (streams.stream_quality_monitor, "shop_txn", TILL_RECORDS),
    (streams.stream_traffic_daily, "store_traffic", DOOR_COUNTS)])
def test_tables_in_folders(spark, small_dir, tmp_path, job, table, schema):
    df = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(500)
    df.repartition(3).write.parquet(str(tmp_path / f"folder/{table}.parquet"))
    df.coalesce(1).write.parquet(str(tmp_path / "one"))
    (tmp_path / "file").mkdir()
    next((tmp_path / "one").glob("part-*.parquet")).rename(tmp_path / f"file/{table}.parquet")
    found, expected = (sorted(map(str, job(spark, str(tmp_path / kind)).collect())) for kind in ("folder", "file"))
    assert found == expected and found
    (tmp_path / "none").mkdir()
    assert job(spark, str(tmp_path / "none")).columns == job(spark, str(tmp_path / "file")).columns


def test_before_any_row_arrives(spark, tmp_path):
    assert streams.stream_txn_ingest(spark, str(tmp_path)).count() == 0
    assert streams.stream_traffic_daily(spark, str(tmp_path)).count() == 0
    assert tuple(streams.stream_quality_monitor(spark, str(tmp_path)).first()) == (0, 0, 0, None, None, None)
