"""Jobs that report facts beside their result keep them as a table, whatever the log level."""

from __future__ import annotations

import json

from batchlens.plans import layout, profiles, tables, trips
from batchlens.plans.reports import read_reports
from batchlens.sources.ledger import read_ledger_csv
from batchlens.sources.tables import path_exists
from batchlens.workspace import shared_ledger


def latest(spark, job):
    rows = read_reports(spark, job).collect()
    run = max(row.run for row in rows)
    return {row.fact: row.value for row in rows if row.run == run}


def test_dataset_profile(spark, sf01):
    profiles.trip_dataset_profile(spark, sf01)
    facts = latest(spark, "trip_dataset_profile")
    assert "PULocationID" in [field["name"] for field in json.loads(facts["schema"])["fields"]]
    assert facts["input_files"] == "1" and int(facts["input_partitions"]) >= 1
    assert len(json.loads(facts["hot_keys"])) == 25 and len(json.loads(facts["zone_sample"])) == 10


def test_partition_balance(spark, sf01):
    balance = profiles.partition_balance(spark, sf01).collect()
    facts = latest(spark, "partition_balance")
    assert int(facts["non_empty_partitions"]) == len(balance) and float(facts["max_to_avg_ratio"]) >= 1


def test_daily_pickup_revenue(spark, sf01):
    assert latest_rows(spark, sf01) == trips.daily_pickup_revenue(spark, sf01).count()


def latest_rows(spark, sf01):
    trips.daily_pickup_revenue(spark, sf01)
    return int(latest(spark, "daily_pickup_revenue")["result_rows"])


def test_readback(spark, sf01, tmp_path):
    layout.rewrite_prepared(tables.trips(spark, sf01), str(tmp_path / "copy"), "repartition", 20)
    row = layout.readback_totals(spark, str(tmp_path / "copy")).first()
    assert row.rows == tables.trips(spark, sf01).count()
    assert int(latest(spark, "layout_readback_totals")["input_partitions"]) >= 1


def test_runs_add_up_in_one_ledger(spark, sf01):
    before = read_ledger_csv(spark, shared_ledger(spark)).count() if path_exists(spark, shared_ledger(spark)) else 0
    layout.prepared_trips_small_files(spark, sf01, files=5)
    trips.daily_zone_performance(spark, sf01)
    records = read_ledger_csv(spark, shared_ledger(spark)).collect()
    assert len(records) == before + 2
    assert {("small_files", "small"), ("daily_zone", "baseline")} <= {(r.experiment, r.variant) for r in records}
