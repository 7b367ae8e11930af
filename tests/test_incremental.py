"""Publishing new trip files: only the months they touch change, and a stopped run is repeated safely."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from batchlens.plans import tables
from batchlens.plans import trips as trip_jobs


def month_files(target):
    return {f"{p.parent.name}/{p.name}" for p in Path(target).glob("trip_month=*/*.parquet")}


def counts(table):
    return sorted(map(str, table.select("trip_month", "trip_date", "Borough", "Zone", "trip_count").collect()))


def test_new_files_change_only_their_months(spark, sf01, tmp_path, monkeypatch):
    landing, target, record = (str(tmp_path / name) for name in ("landing", "table", "published"))
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    month = F.month("tpep_pickup_datetime")

    def deliver(part):
        trips.where(part).write.mode("append").parquet(landing)

    def run():
        return {r.trip_month: r.trip_count for r in trip_jobs.publish_new_files(spark, landing, zones, target, record).collect()}

    def expected():
        whole = trip_jobs.publish_monthly_zone_performance(spark.read.parquet(landing), zones, str(tmp_path / "whole"))
        return counts(whole)

    def published():
        return counts(trip_jobs.read_back(spark, target, trip_jobs.MONTHLY_COLUMNS, trip_jobs.MONTHLY_SCHEMA))

    late = (month == 3) & (F.year("tpep_pickup_datetime") == 2025) & (F.col("payment_type") == 2)
    deliver(~late & (month < 7))
    first = run()
    assert "2025-03" in first and "2025-07" not in first and published() == expected()
    before = month_files(target)
    deliver(late)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        # The run stops after the months are replaced, before the files are recorded.
        patched.setattr(spark, "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert set(run()) == {"2025-03"} and published() == expected()
    assert {f for f in before ^ month_files(target)} == {f for f in before | month_files(target) if "2025-03" in f}
    assert run() == {} and published() == expected()
