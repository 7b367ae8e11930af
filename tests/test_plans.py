"""Physical plans: join strategies, pushed and partition filters, exchanges, no Python evaluation."""

from __future__ import annotations

import pytest

from batchlens.operators import summarize
from batchlens.plans import eventlog, ledger, profiles, tables, trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_does_not_shuffle_trips(spark, sf01):
    plan = plan_text(trips.borough_revenue_broadcast_join(spark, sf01))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_merge_join_shuffles_both_sides(spark, sf01):
    plan = plan_text(trips.borough_revenue_merge_join(spark, sf01))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_daily_plan_pushes_cleaning_and_prunes_columns(spark, sf01):
    df = summarize.daily_zone_performance(tables.trips(spark, sf01), tables.zones(spark, sf01))
    plan = plan_text(df)
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThanOrEqual(total_amount,0.0)" in plan
    assert "IsNotNull(tpep_pickup_datetime)" in plan and "IsNotNull(PULocationID)" in plan
    assert "passenger_count" not in plan and "Airport_fee" not in plan


def test_month_pruned_read_touches_only_requested_folders(spark, sf01, tmp_path):
    target = str(tmp_path / "monthly")
    trips.publish_monthly_zone_performance(tables.trips(spark, sf01), tables.zones(spark, sf01), target)
    df = trips.read_months(spark, target, ["2025-03", "2009-01"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_month" in plan or "PartitionFilters: [trip_month" in plan
    assert {r.trip_month for r in df.select("trip_month").distinct().collect()} <= {"2025-03", "2009-01"}


def test_monthly_publish_broadcasts_zones(spark, sf01, tmp_path):
    df = summarize.monthly_zone_performance(tables.trips(spark, sf01), tables.zones(spark, sf01), "broadcast")
    assert "BroadcastHashJoin" in plan_text(df)


@pytest.mark.parametrize(
    "job",
    [
        profiles.pickup_zone_skew_report,
        profiles.pickup_zone_hot_keys,
        trips.repeated_trip_rows,
        eventlog.stage_metrics,
        eventlog.sql_plan_audit,
        eventlog.application_summary,
        ledger.benchmark_run_summary,
    ],
)
def test_no_python_evaluation(spark, sf01, job):
    plan = plan_text(job(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_not_a_full_sort(spark, sf01):
    plan = plan_text(profiles.pickup_zone_hot_keys(spark, sf01))
    assert "TakeOrderedAndProject" in plan


def test_event_lines_are_parsed_once(spark, sf01):
    plan = plan_text(eventlog.stage_metrics(spark, sf01))
    assert plan.count("from_json") == 1
    assert "SortAggregate" not in plan


def test_month_selection_is_pushed_to_the_scan(spark, sf01):
    from pyspark.sql import functions as F

    from batchlens.functions.calendar import in_months

    trips_df = tables.trips(spark, sf01)
    chosen = trips_df.where(in_months("tpep_pickup_datetime", ["2025-06", "2009-01", "2025-12"]))
    plan = plan_text(chosen)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    label = F.format_string("%04d-%02d", F.year("tpep_pickup_datetime"), F.month("tpep_pickup_datetime"))
    assert chosen.count() == trips_df.where(label.isin("2025-06", "2009-01", "2025-12")).count()
