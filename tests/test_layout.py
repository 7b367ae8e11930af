"""File-layout jobs: file counts, partition counts, balance invariants, lake reports, republishing."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from batchlens.operators import layout, profile
from batchlens.plans import layout as layout_jobs
from batchlens.plans import tables
from batchlens.plans import trips as trip_jobs
from batchlens.sources.ledger import read_ledger_csv
from batchlens.sources.trips import PREPARED_COLUMNS
from tests.helpers import assert_same_rows, rows_of_spark


def data_files(path) -> list[Path]:
    return sorted(p for p in Path(path).rglob("*.parquet") if not p.name.startswith((".", "_")))


def test_small_files_rewrite_writes_200_files(spark, sf01, tmp_path):
    target, ledger = str(tmp_path / "small"), str(tmp_path / "ledger")
    out = layout_jobs.rewrite_prepared(tables.trips(spark, sf01), target, "repartition", 200, ledger, "small")
    assert len(data_files(target)) == 200
    assert_same_rows(rows_of_spark(out), rows_of_spark(tables.trips(spark, sf01).select(*PREPARED_COLUMNS)))
    record = read_ledger_csv(spark, ledger).collect()
    assert len(record) == 1 and record[0].variant == "small" and record[0].output_files == "200"


def test_compaction_merges_without_shuffle(spark, sf01, tmp_path):
    split = str(tmp_path / "split")
    layout_jobs.rewrite_prepared(tables.trips(spark, sf01), split, "repartition", 20)
    copy = spark.read.parquet(split)
    assert copy.rdd.getNumPartitions() > 1
    merged = layout.redistribute(copy, "coalesce", 8)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    target = str(tmp_path / "compact")
    layout_jobs.rewrite_prepared(copy, target, "coalesce", 8)
    assert 1 <= len(data_files(target)) <= 8


def test_single_partition_input_compacts_to_one_file(spark, sf01, tmp_path):
    target = str(tmp_path / "one")
    layout_jobs.rewrite_prepared(tables.trips(spark, sf01).coalesce(1), target, "coalesce", 8)
    assert len(data_files(target)) == 1


def test_rebalance_and_coalesce_counts(spark, sf01):
    total = tables.trips(spark, sf01).count()
    r = layout_jobs.prepared_trips_rebalanced(spark, sf01).first()
    assert (r.rows, r.partitions) == (total, 8)
    c = layout_jobs.prepared_trips_coalesced(spark, sf01).first()
    assert c.rows == total and 1 <= c.partitions <= 8


def test_rebalance_moves_whole_rows(spark, sf01):
    df = layout.redistribute(tables.trips(spark, sf01).select("PULocationID", "total_amount"), "repartition", 8)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning(8)" in plan
    assert "PULocationID" in plan and "total_amount" in plan
    assert layout.partition_totals(df, 8).first().rows == df.count()


def test_partition_balance_invariants(spark, sf01):
    df = tables.trips(spark, sf01).repartition(5)
    rows = profile.partition_balance(df).collect()
    ids = [r.partition_id for r in rows]
    assert len(ids) == len(set(ids)) and all(0 <= i < 5 for i in ids)
    assert all(r.rows >= 1 for r in rows) and sum(r.rows for r in rows) == df.count()
    s = profile.balance_summary(profile.partition_balance(df), 5).first()
    assert s.partitions == 5 and s.max_to_avg_ratio >= 1.0


def test_folder_layout_on_a_real_listing(spark, tmp_path):
    base = tmp_path / "lake"
    spark.range(100).repartition(3).write.parquet(str(base / "a" / "t1"))
    spark.range(10).coalesce(1).write.parquet(str(base / "b"))
    listing = layout.list_files(spark, str(base))
    report = {r.folder: r for r in layout.folder_layout(listing).collect()}
    prefix = "file:" + str(base)
    assert report[prefix].data_files == 4
    assert report[prefix + "/a"].data_files == 3 and report[prefix + "/a/t1"].data_files == 3
    assert report[prefix + "/b"].small_files == 1
    assert layout.list_files(spark, str(tmp_path / "missing")).count() == 0


def test_uncommitted_files_by_target(spark):
    # Made-up lake paths for the test.
    rows = [
        ("file:/lake/t/_temporary/0/part-1.parquet", 10),
        ("file:/lake/t/_temporary/0/_temporary/attempt/part-2.parquet", 5),
        ("file:/lake/t/part-0.parquet", 100),
        ("file:/lake/u/x=1/_temporary/0/part-3.parquet", 7),
    ]
    files = spark.createDataFrame(rows, "path string, length long").withColumn(
        "modification_time", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    )
    got = sorted((r.target_folder, r.files, r.total_bytes) for r in layout.uncommitted_files(files).collect())
    assert got == [("file:/lake/t", 2, 15), ("file:/lake/u/x=1", 1, 7)]


def test_republish_replaces_only_named_months(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    first = rows_of_spark(trip_jobs.publish_monthly_zone_performance(trips, zones, target))
    before = {p: os.stat(p).st_mtime_ns for p in map(str, data_files(target))}
    again = trip_jobs.republish_months(trips, zones, target, ["2025-06", "2009-01"])
    assert_same_rows(rows_of_spark(again), first, "republish")
    after = {p: os.stat(p).st_mtime_ns for p in map(str, data_files(target))}
    untouched = {p for p in before if "trip_month=2025-06" not in p and "trip_month=2009-01" not in p}
    assert all(after.get(p) == before[p] for p in untouched)
    assert all(p not in after for p in before if "trip_month=2025-06" in p)
    rerun = trip_jobs.republish_months(trips, zones, target, ["2025-06", "2009-01"])
    assert_same_rows(rows_of_spark(rerun), first, "rerun")


def test_republish_removes_a_month_left_without_trips(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    trip_jobs.publish_monthly_zone_performance(trips, zones, target)
    assert (Path(target) / "trip_month=2009-01").exists()
    without_2009 = trips.where(F.year("tpep_pickup_datetime") != 2009)
    out = trip_jobs.republish_months(without_2009, zones, target, ["2009-01", "2025-06"])
    assert not (Path(target) / "trip_month=2009-01").exists()
    assert out.where(F.col("trip_month") == "2009-01").count() == 0
    assert out.where(F.col("trip_month") == "2025-06").count() > 0
