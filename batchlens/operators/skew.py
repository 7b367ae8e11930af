"""Skew-aware daily zone performance: the rows of each pickup zone are salted across several tasks.

Plain ``groupBy`` already combines rows on the map side, but after the shuffle every partial row of
one key still lands in one reduce task.  Here every row gets a salt, so a key's partial rows are
spread over ``salt_buckets`` reduce tasks; the per-salt partials are then combined in a second,
small aggregation.  Zone names are attached only after the first aggregation, so the lookup joins
one row per (day, zone id, salt) instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.stats import row_salt
from batchlens.operators.cleaning import clean_trips
from batchlens.operators.enrich import lookup
from batchlens.operators.summarize import DAILY_KEYS, MEASURES, zone_names


def salted_daily_zone_performance(
    trips: DataFrame,
    zones: DataFrame,
    salt_buckets: int = 16,
    strategy: str = "auto",
) -> DataFrame:
    """The daily zone performance, with the rows of each pickup zone split over ``salt_buckets`` tasks.

    The salt is a deterministic hash of the row, so a retried task sends each row to the same bucket
    again.  Counts and sums are combined exactly across salts; means are recomputed as the
    combined sum over the combined non-NULL count.
    """
    salted = clean_trips(trips).withColumn("_salt", row_salt(salt_buckets))
    partial = salted.groupBy("trip_date", "PULocationID", "_salt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_total"),
        F.sum("fare_amount").alias("_fare_sum"),
        F.count("fare_amount").alias("_fare_n"),
        F.sum("tip_amount").alias("_tip_sum"),
        F.count("tip_amount").alias("_tip_n"),
        F.sum("trip_distance").alias("_dist_sum"),
        F.count("trip_distance").alias("_dist_n"),
    )
    named = lookup(partial, zone_names(zones), "PULocationID", "LocationID", strategy)
    final = named.groupBy(*DAILY_KEYS).agg(
        F.sum("_n").alias("trip_count"),
        F.sum("_total").alias("total_revenue"),
        F.try_divide(F.sum("_fare_sum"), F.sum("_fare_n")).alias("avg_fare"),
        F.try_divide(F.sum("_tip_sum"), F.sum("_tip_n")).alias("avg_tip"),
        F.try_divide(F.sum("_dist_sum"), F.sum("_dist_n")).alias("avg_trip_distance"),
    )
    return final.select(*DAILY_KEYS, *MEASURES)
