"""Grouped trip summaries: the daily zone performance measures and the revenue rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.functions.stats import row_salt
from batchlens.operators.cleaning import clean_trips
from batchlens.operators.enrich import lookup, salted_merge_lookup

DAILY_KEYS = ("trip_date", "Borough", "Zone")
MONTHLY_KEYS = ("trip_month", "trip_date", "Borough", "Zone")
MEASURES = ("trip_count", "total_revenue", "avg_fare", "avg_tip", "avg_trip_distance")


def _exact_sum(column: str, scale: int):
    return F.sum(F.col(column).try_cast(f"decimal(38,{scale})")).cast("double")


def _exact_avg(column: str, scale: int):
    return F.try_divide(_exact_sum(column, scale), F.count(column).cast("double"))


def performance_measures(df: DataFrame, keys: Sequence[str], exact_scale: int | None = None) -> DataFrame:
    """One row per key combination: trips, summed total, and means of fare, tip and distance.

    The count includes every row; each mean skips its own NULLs and is NULL when a group has none,
    so a mean is not ``total / trip_count``.  All five are algebraic, so Spark aggregates partially
    before the shuffle and a heavy key sends one partial row per map task, not its rows.

    Double sums depend, in their last bits, on how rows are partitioned.  With ``exact_scale`` the
    sums are taken as ``DECIMAL(38, exact_scale)`` and converted to double once, so the results are
    the same under any partitioning.  Values with more decimals are rounded to that scale, and NaN
    or infinite values become NULL, so this is for amounts known to be finite at that precision.
    """
    if exact_scale is None:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("tip_amount").alias("avg_tip"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        _exact_sum("total_amount", exact_scale).alias("total_revenue"),
        _exact_avg("fare_amount", exact_scale).alias("avg_fare"),
        _exact_avg("tip_amount", exact_scale).alias("avg_tip"),
        _exact_avg("trip_distance", exact_scale).alias("avg_trip_distance"),
    )


def zone_names(zones: DataFrame) -> DataFrame:
    """The lookup columns a pickup-zone join needs."""
    return zones.select("LocationID", "Borough", "Zone")


def daily_zone_performance(
    trips: DataFrame,
    zones: DataFrame,
    strategy: str = "auto",
    keys: Sequence[str] = DAILY_KEYS,
    exact_scale: int | None = None,
) -> DataFrame:
    """Clean raw trips, look up their pickup zone names, and summarize per day and zone.

    Groups are zone names, not ids: two ids sharing a borough and zone name merge, unmatched trips
    form one NULL group per day, and an id listed twice in the lookup counts its trips twice.
    """
    joined = lookup(clean_trips(trips), zone_names(zones), "PULocationID", "LocationID", strategy)
    return performance_measures(joined, keys, exact_scale).select(*keys, *MEASURES)


def monthly_zone_performance(trips: DataFrame, zones: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """The daily zone performance keyed also by ``trip_month``, the ``yyyy-MM`` label of ``trip_date``."""
    return daily_zone_performance(trips, zones, strategy, MONTHLY_KEYS)


def daily_key_revenue(trips: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Raw, uncleaned trips and summed total per pickup day and ``key``; NULL days and keys are groups."""
    return (
        trips.groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date"), F.col(key))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
    )


def borough_revenue(trips: DataFrame, zones: DataFrame, strategy: str = "auto", salt_buckets: int = 16) -> DataFrame:
    """Raw trips and summed total per pickup borough, through a left lookup under ``strategy``.

    The ``merge`` strategy salts the join, so neither a hot zone nor the trips without one meet in one task.
    """
    boroughs = zones.select("LocationID", "Borough")
    if strategy == "merge":
        fact = trips.select("PULocationID", "total_amount", row_salt(salt_buckets).alias("_bucket"))
        joined = salted_merge_lookup(fact, boroughs, "PULocationID", "LocationID", F.col("_bucket"), salt_buckets)
    else:
        joined = lookup(trips.select("PULocationID", "total_amount"), boroughs, "PULocationID", "LocationID", strategy)
    return joined.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )


def borough_flow(trips: DataFrame, zones: DataFrame, strategy: str = "auto") -> DataFrame:
    """Cleaned trips, summed total and mean distance per (pickup borough, dropoff borough).

    The zone lookup is joined twice, once per end of the trip; several matches multiply rows and
    no match gives a NULL borough.
    """
    clean = clean_trips(trips).select("PULocationID", "DOLocationID", "total_amount", "trip_distance")
    pick = zones.select(F.col("LocationID").alias("pu_id"), F.col("Borough").alias("pickup_borough"))
    drop = zones.select(F.col("LocationID").alias("do_id"), F.col("Borough").alias("dropoff_borough"))
    joined = lookup(lookup(clean, pick, "PULocationID", "pu_id", strategy), drop, "DOLocationID", "do_id", strategy)
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips per pickup zone id that matches no lookup row, with their summed total.

    Trips are aggregated per id first, so the left anti join against the lookup's distinct ids sees
    one row per id, not one per trip, and keeps only the ids absent from the lookup.
    """
    per_id = (
        clean_trips(trips)
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
    )
    ids = zones.select(F.col("LocationID").alias("zone_id")).distinct()
    return per_id.join(ids, per_id["PULocationID"] == ids["zone_id"], "left_anti")


def zone_month_trend(monthly: DataFrame) -> DataFrame:
    """Per month and zone of the monthly performance: totals, change against the month before, borough rank.

    The month before is the calendar month, so a zone that skipped it has no change.  Zones with equal trip
    counts share a rank.
    """
    keys = ("trip_month", "Borough", "Zone")
    totals = monthly.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").alias("total_revenue"))
    year, month = (F.split_part("trip_month", F.lit("-"), F.lit(i)).cast("int") for i in (1, 2))
    months = W.partitionBy("Borough", "Zone").orderBy("_month")
    follows = F.lag("_month").over(months) == F.col("_month") - 1
    rank = F.rank().over(W.partitionBy("trip_month", "Borough").orderBy(F.col("trip_count").desc()))
    return (
        totals.withColumn("_month", year * 12 + month)
        .withColumn("previous_trip_count", F.when(follows, F.lag("trip_count").over(months)))
        .select(
            *keys,
            "trip_count",
            "total_revenue",
            "previous_trip_count",
            (F.col("trip_count") - F.col("previous_trip_count")).alias("trip_change"),
            rank.alias("borough_rank"),
        )
    )


def changed_performance(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two versions of the daily zone performance that were added, removed or changed.

    Sums that differ only as another order of adding explains count as equal.  Both versions meet in one
    grouping, where NULL names match each other.
    """
    tagged = [df.select(*DAILY_KEYS, F.struct(*MEASURES).alias(name)) for name, df in (("old", old), ("new", new))]
    both = tagged[0].unionByName(tagged[1], allowMissingColumns=True)
    both = both.groupBy(*DAILY_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def differs(measure: str):
        a, b = F.col(f"old.{measure}"), F.col(f"new.{measure}")
        gap = F.abs(a - b)
        real = (gap > 1e-6) & (gap > 1e-9 * F.greatest(F.abs(a), F.abs(b)))
        return ~a.eqNullSafe(b) & F.coalesce(real, F.lit(True))

    changed = F.col("old.trip_count") != F.col("new.trip_count")
    for measure in MEASURES[1:]:
        changed = changed | differs(measure)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    values = [F.col(f"{v}.{m}").alias(f"{v}_{m}") for m in ("trip_count", "total_revenue") for v in ("old", "new")]
    return both.select(*DAILY_KEYS, change.alias("change"), *values).where("change IS NOT NULL")


def unusual_zone_days(daily: DataFrame, days: int = 28, times: int = 5) -> DataFrame:
    """Zones and dates with far more or fewer trips than in the ``days`` days before.

    ``daily`` is the daily zone performance.  A date is judged when it and all ``days`` days before it occur
    there, for whatever zone, and with it every zone that has trips in that time; a day without a row counts
    as 0 trips.  ``baseline`` is the lower median of the days before, ``spread`` the lower median of their
    distances from it.  A day is unusual when it is off by more than ``times`` the spread, which counts as 1
    at least.

    Each daily row is handed on to the dates that it matters for, so a group holds one zone's counts for one
    date, ``days`` + 1 at most.
    """
    key = ["Borough", "Zone"]
    dates = daily.select("trip_date").distinct()
    judged = F.lag("trip_date", days).over(W.orderBy("trip_date")) == F.date_sub("trip_date", days)
    judged = dates.withColumn("_judged", judged).where("_judged").select("trip_date")

    later = F.explode(F.sequence(F.lit(0), F.lit(days)))
    counts = daily.select(*key, F.col("trip_date").alias("_day"), "trip_count", later.alias("_later"))
    counts = counts.withColumn("trip_date", F.date_add("_day", F.col("_later"))).join(judged, "trip_date")
    counts = counts.groupBy("trip_date", *key).agg(
        F.coalesce(F.sum(F.when(F.col("_later") == 0, F.col("trip_count"))), F.lit(0)).alias("trip_count"),
        F.collect_list(F.when(F.col("_later") > 0, F.col("trip_count"))).alias("_before"),
    )

    def median(values):
        return F.get(F.array_sort(values), F.lit((days - 1) // 2))

    filled = F.concat("_before", F.array_repeat(F.lit(0).cast("long"), F.lit(days) - F.size("_before")))
    counts = counts.withColumn("_before", filled).withColumn("baseline", median(F.col("_before")))
    counts = counts.withColumn("spread", median(F.transform("_before", lambda n: F.abs(n - F.col("baseline")))))
    off = F.abs(F.col("trip_count") - F.col("baseline")) > times * F.greatest("spread", F.lit(1))
    return counts.where(off).select("trip_date", *key, "trip_count", "baseline", "spread")
