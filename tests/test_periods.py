"""Profiles of periods from stored summaries, against exact figures."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from batchlens.plans import profiles, tables


def rank_range(amounts, q):
    """Values around rank q that an answer may lie between."""
    n = len(amounts)
    rank = math.ceil(q * n)
    low, high = math.floor(rank - 0.01 * n - 1), math.ceil(rank + 0.01 * n + 1)
    return amounts[max(low, 1) - 1], amounts[min(high, n) - 1]


def above_all(amount):
    return (math.isnan(amount), 0 if math.isnan(amount) else amount)


def periods_of(when):
    return {when.strftime("%Y-%m"), f"{when.year}-Q{(when.month + 2) // 3}", str(when.year), "all"}


def check(found, rows):
    exact = {}
    for when, start, end, total in rows:
        for period in periods_of(when) if when else ():
            exact.setdefault(period, []).append((start, end, total))
    assert {r.period for r in found} == set(exact)
    for r in found:
        own = exact[r.period]
        routes = len({(a, b) for a, b, _ in own if a is not None and b is not None})
        amounts = sorted((t for *_, t in own if t is not None), key=above_all)
        assert r.trip_count == len(own) and abs(r.routes - routes) <= max(2, routes / 10)
        for q, value in ((0.5, r.median_total), (0.99, r.p99_total)):
            if amounts:
                low, high = rank_range(amounts, q)
                assert above_all(low) <= above_all(value) <= above_all(high), (r.period, q)
            else:
                assert value is None


COLUMNS = ("tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount")


def test_profiles_of_a_folder(spark, sf01):
    check(profiles.trip_period_profiles(spark, sf01).collect(), tables.trips(spark, sf01).select(*COLUMNS).collect())


def test_deliveries_add_up(spark, sf01, tmp_path):
    trips = tables.trips(spark, sf01).withColumn("total_amount", F.expr("IF(PULocationID % 7 = 0, double('NaN'), total_amount)"))
    trips = trips.withColumn("total_amount", F.expr("IF(month(tpep_pickup_datetime) = 5, NULL, total_amount)"))
    store = str(tmp_path / "summaries")
    late = F.col("payment_type") == 2
    for name, part in (("a", trips.where(late)), ("b", trips.where(~late)), ("a", trips.where(late))):
        profiles.add_to_summaries(part, store, name)
    found = profiles.periods.period_profiles(spark.read.parquet(store)).collect()
    check(found, trips.select(*COLUMNS).collect())
