"""Publishing: one file per month folder, total overwrite, pruned reads of absent months, ledger records."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from batchlens.operators import summarize
from batchlens.operators.enrich import MAX_BROADCAST_ROWS
from batchlens.plans import tables
from batchlens.plans import trips as trip_jobs


def month_folders(target):
    return sorted(p.name for p in Path(target).iterdir() if p.name.startswith("trip_month="))


def test_each_month_folder_is_written_by_one_task(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    out = trip_jobs.publish_monthly_zone_performance(tables.trips(spark, sf01), tables.zones(spark, sf01), target)
    folders = month_folders(target)
    assert folders and all(len(list((Path(target) / f).glob("*.parquet"))) == 1 for f in folders)
    months = {r.trip_month for r in out.select("trip_month").distinct().collect()}
    assert {f.split("=", 1)[1] for f in folders} == months
    per_folder = out.groupBy("trip_month").agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi")).collect()
    assert all(r.lo.strftime("%Y-%m") == r.trip_month == r.hi.strftime("%Y-%m") for r in per_folder)


def test_full_publish_drops_months_missing_from_new_input(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    trip_jobs.publish_monthly_zone_performance(trips, zones, target)
    assert "trip_month=2009-01" in month_folders(target)
    trip_jobs.publish_monthly_zone_performance(trips.where(F.year("tpep_pickup_datetime") == 2025), zones, target)
    assert all(f.startswith("trip_month=2025-") for f in month_folders(target))


def test_pruned_read_of_an_absent_month_is_empty(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    trip_jobs.publish_monthly_zone_performance(tables.trips(spark, sf01), tables.zones(spark, sf01), target)
    assert trip_jobs.read_months(spark, target, ["1999-01"]).count() == 0
    both = trip_jobs.read_months(spark, target, ["1999-01", "2025-03"])
    assert both.count() > 0 and {r.trip_month for r in both.select("trip_month").distinct().collect()} == {"2025-03"}


def test_publish_with_a_lookup_too_large_to_broadcast(spark, sf01, tmp_path):
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    more = spark.range(1000, 1000 + MAX_BROADCAST_ROWS).selectExpr("int(id) AS LocationID", "'x' AS Borough", "'x' AS Zone", "'x' AS service_zone")
    large = zones.unionByName(more)
    plan = summarize.monthly_zone_performance(trips, large, "broadcast_or_merge")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    published = [
        trip_jobs.publish_monthly_zone_performance(trips, dim, str(tmp_path / name), strategy=strategy)
        for name, dim, strategy in (("small", zones, "broadcast"), ("large", large, "broadcast_or_merge"), ("auto", large, "auto"))
    ]
    counts = [sorted(map(str, p.select("trip_date", "Borough", "Zone", "trip_count").collect())) for p in published]
    assert counts[0] == counts[1] == counts[2]
