"""Cleaning, lookup and summary rules on small hand-built trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from batchlens.operators import cleaning, profile, skew, summarize
from tests.fixtures import EXPECTED_DAILY, NAN, trip_row, trips_df, zones_df
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge"])
def test_daily_zone_performance_edges(spark, strategy):
    out = summarize.daily_zone_performance(trips_df(spark), zones_df(spark), strategy)
    assert_same_rows(rows_of_spark(out), EXPECTED_DAILY, strategy)


def test_salted_equals_plain_with_every_zone_heavy(spark):
    out = skew.salted_daily_zone_performance(trips_df(spark), zones_df(spark), salt_buckets=4)
    assert_same_rows(rows_of_spark(out), EXPECTED_DAILY, "salted")


def test_monthly_adds_month_of_trip_date(spark):
    out = summarize.monthly_zone_performance(trips_df(spark), zones_df(spark))
    months = {(r.trip_month, r.trip_date) for r in out.collect()}
    assert months == {("2009-01", dt.date(2009, 1, 1)), ("2025-01", dt.date(2025, 1, 31)), ("2025-02", dt.date(2025, 2, 1))}


def test_day_and_month_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = cleaning.clean_trips(trips_df(spark)).select("tpep_pickup_datetime", "trip_date", "trip_month").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in rows:
        assert r.trip_date == r.tpep_pickup_datetime.date()
        assert r.trip_month == r.tpep_pickup_datetime.strftime("%Y-%m")


def test_duplicate_zone_id_doubles_trips(spark):
    zones = zones_df(spark, [(1, "North", "Alpha", "Core"), (1, "North", "Alpha Two", "Core")])
    trips = trips_df(spark, [trip_row("2025-01-05 10:00:00", 1, 1, 1, 1, 1)])
    out = summarize.daily_zone_performance(trips, zones).select("Zone", "trip_count").collect()
    assert sorted(map(tuple, out)) == [("Alpha", 1), ("Alpha Two", 1)]
    assert summarize.borough_revenue(trips, zones).first().trip_count == 2


def test_nan_passes_cleaning(spark):
    trips = trips_df(spark, [trip_row("2025-03-01 00:00:00", 4, NAN, 1, 1, NAN), trip_row("2025-03-01 00:00:00", 4, -1, 1, 1, 1)])
    kept = cleaning.clean_trips(trips).collect()
    assert len(kept) == 1 and math.isnan(kept[0].trip_distance)
    rejected = cleaning.trip_rejects(trips).collect()
    assert [r.reject_reason for r in rejected] == ["bad_distance"]


def test_rejects_and_clean_partition_the_input(spark):
    trips = trips_df(spark)
    clean = cleaning.clean_trips(trips).drop("trip_date", "trip_month")
    rejects = cleaning.trip_rejects(trips).drop("reject_reason")
    assert_same_rows(rows_of_spark(clean.unionByName(rejects)), rows_of_spark(trips))
    reasons = sorted(r.reject_reason for r in cleaning.trip_rejects(trips).collect())
    assert reasons == sorted(["null_pickup_time", "null_pickup_zone", "bad_distance", "bad_distance", "bad_total", "bad_total"])


def test_rejects_by_rule_counts(spark):
    rows = trips_df(spark, [trip_row(None, None, None, 1, 1, None)] + [trip_row("2025-01-01 00:00:00", 1, 0, 1, 1, 1)])
    got = {r.rule: (r.failing_rows, r.first_failure_rows) for r in cleaning.rejects_by_rule(rows).collect()}
    assert got == {"null_pickup_time": (1, 1), "null_pickup_zone": (1, 0), "bad_distance": (2, 1), "bad_total": (1, 0)}


def test_skew_stats_on_raw_rows(spark):
    counts = profile.key_counts(trips_df(spark), "PULocationID", "count", drop_null=True)
    r = profile.key_size_stats(counts, "count").first()
    assert (r.max_key_rows, r.median_key_rows, r.max_to_avg_ratio) == (7, 1, 2.92)
    assert r.avg_key_rows == pytest.approx(2.4)


@pytest.mark.parametrize("values,median", [([1, 2, 3, 10], 2), ([1, 2], 1), ([5], 5), ([3, 1, 2], 2), ([4, 4, 1, 9, 9, 9], 4)])
def test_lower_median_is_smallest_value_covering_half(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "count long")
    assert profile.key_size_stats(df, "count").first().median_key_rows == median


def test_empty_inputs(spark):
    empty = trips_df(spark, [])
    assert summarize.daily_zone_performance(empty, zones_df(spark)).count() == 0
    stats = profile.key_size_stats(profile.key_counts(empty, "PULocationID", drop_null=True), "count").first()
    assert tuple(stats) == (None, None, None, None)
    prof = profile.table_profile(empty, zones_df(spark)).first()
    assert (prof.trip_rows, prof.zone_rows, prof.min_pickup, prof.max_pickup) == (0, 4, None, None)


def test_hot_keys_break_ties_by_key_with_null_last(spark):
    rows = [trip_row("2025-01-01 00:00:00", z, 1, 1, 1, 1) for z in [5, 5, 3, 3, None, None, 9]]
    counts = profile.key_counts(trips_df(spark, rows), "PULocationID", "trip_count")
    top = [tuple(r) for r in profile.top_keys(counts, "PULocationID", "trip_count", 3).collect()]
    assert top == [(3, 2), (5, 2), (None, 2)]


def test_repeated_rows_treat_null_and_nan_as_equal(spark):
    a = trip_row(None, None, NAN, 1, None, 2)
    b = trip_row("2025-01-01 00:00:00", 1, 1, 1, 1, 1)
    rows = profile.repeated_rows(trips_df(spark, [a, a, a, b])).collect()
    assert len(rows) == 1 and rows[0].copies == 3


def test_zero_and_negative_zero_are_one_row(spark):
    a = trip_row("2025-01-01 00:00:00", 1, 1, 0.0, 1, 1)
    b = trip_row("2025-01-01 00:00:00", 1, 1, -0.0, 1, 1)
    rows = profile.repeated_rows(trips_df(spark, [a, b])).collect()
    assert len(rows) == 1 and rows[0].copies == 2


def test_month_counts_keep_null_month(spark):
    got = {r.trip_month: r.trip_count for r in profile.month_counts(trips_df(spark)).collect()}
    assert got[None] == 1 and got["2009-01"] == 1 and got["2025-01"] == 8


def test_unmatched_zones_skip_known_ids(spark):
    got = sorted(tuple(r) for r in summarize.unmatched_zones(trips_df(spark), zones_df(spark)).collect())
    assert got == [(98, 1, 7.0), (99, 1, 11.0)]


def test_borough_flow_multiplies_matches(spark):
    zones = zones_df(spark, [(1, "North", "A", "x"), (1, "East", "B", "x"), (2, "South", "C", "x")])
    trips = trips_df(spark, [trip_row("2025-01-01 00:00:00", 1, 1, 1, 1, 1, dropoff_zone=2)])
    got = sorted(tuple(r)[:3] for r in summarize.borough_flow(trips, zones).collect())
    assert got == [("East", "South", 1), ("North", "South", 1)]


def test_zone_validation_flags(spark):
    # Made-up zone rows for the test: a repeated id, padded, missing and shared names.
    zones = zones_df(
        spark,
        [
            (1, "North", "Alpha", "x"),
            (1, "North", "Alpha B", "x"),
            (2, " North", "Beta", "x"),
            (3, "N/A", None, "x"),
            (4, "North", "Alpha", "x"),
            (5, "Unknown", "   ", "x"),
        ],
    )
    from batchlens.operators.validate import zone_lookup_issues

    got = sorted(tuple(r) for r in zone_lookup_issues(zones).collect())
    assert got == [
        (1, "repeated_id", 2),
        (1, "shared_name", 2),
        (2, "padded_name", 1),
        (3, "missing_name", 1),
        (4, "shared_name", 1),
        (5, "missing_name", 1),
        (5, "padded_name", 1),
    ]


def test_route_quantiles_within_rank_error(spark, sf01):
    from batchlens.plans import tables

    trips = tables.trips(spark, sf01)
    r = profile.route_quantiles(trips).first()
    counts = sorted(
        x["n"]
        for x in trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    n = len(counts)
    assert r.routes == n and r.max_route_rows == counts[-1]
    assert r.avg_route_rows == pytest.approx(sum(counts) / n)
    for q, got in ((0.5, r.p50_route_rows), (0.9, r.p90_route_rows), (0.99, r.p99_route_rows)):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == got]
        assert ranks, f"p{q} value {got} is not a route count"
        assert min(abs(k - exact_rank) for k in ranks) <= 0.001 * n + 1e-9


def test_exact_sums_do_not_depend_on_partitioning(spark, sf01):
    from batchlens.plans import tables

    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    a = summarize.daily_zone_performance(trips.repartition(7), zones, exact_scale=2).collect()
    b = summarize.daily_zone_performance(trips.repartition(3, "PULocationID"), zones, exact_scale=2).collect()
    assert sorted(map(tuple, a), key=key_of) == sorted(map(tuple, b), key=key_of)
    plain = {key_of(tuple(r)): r for r in summarize.daily_zone_performance(trips, zones).collect()}
    for r in a:
        p = plain[key_of(tuple(r))]
        assert r.trip_count == p.trip_count
        assert r.total_revenue == pytest.approx(p.total_revenue, rel=1e-9)


def key_of(t):
    return tuple(str(v) for v in t[:3])
