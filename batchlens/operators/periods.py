"""Profiles of trips over months, quarters and years, from one small mergeable summary per month."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the summaries of routes (as a power of 2) and of amounts: about 1.6% and 0.3% off.
ROUTE_SKETCH = 12
AMOUNT_SKETCH = 1000
#: Sketches skip NaN, so it is kept as infinity, above all numbers, and infinity as the largest finite number.
INFINITE, LARGEST = float("inf"), sys.float_info.max


def month_summaries(trips: DataFrame) -> DataFrame:
    """One row per ``trip_month`` of the pickup time: trips, and summaries of routes and of total amounts.

    The summaries are sketches of a fixed size, merged from partial ones, so a month takes a few tens of
    kilobytes however many trips it has.  Trips without a pickup time are left out.
    """
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    route = F.when(known, F.col("PULocationID").cast("long") * (1 << 32) + F.col("DOLocationID"))
    total = F.col("total_amount")
    amount = F.when(F.isnan(total), INFINITE).when(total == INFINITE, LARGEST).otherwise(total)
    return (
        trips.where("tpep_pickup_datetime IS NOT NULL")
        .groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("trip_month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(route, ROUTE_SKETCH).alias("routes"),
            F.kll_sketch_agg_double(amount, AMOUNT_SKETCH).alias("amounts"),
            F.count(amount).alias("amount_count"),
        )
    )


def period_profiles(months: DataFrame) -> DataFrame:
    """Trips, distinct routes, median and 99% quantile of the total amount per month, quarter, year and over ``all``.

    Everything comes from the stored summaries.  Routes and quantiles are approximate; NaN counts as the
    largest amount, and both quantiles are NULL for a period without any amount.
    """
    year, month = F.substring_index("trip_month", "-", 1), F.substring_index("trip_month", "-", -1).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(month / 3))
    periods = months.withColumn("period", F.explode(F.array("trip_month", quarter, year, F.lit("all"))))
    merged = periods.groupBy("period").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_union_agg("routes").alias("routes"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH).alias("amounts"),
        F.sum("amount_count").alias("known"),
    )

    def amount(q: float):
        found = F.kll_sketch_get_quantile_double("amounts", F.lit(q))
        return F.when(F.col("known") > 0, F.when(found == INFINITE, float("nan")).when(found == LARGEST, INFINITE).otherwise(found))

    return merged.select(
        "period", "trip_count", F.hll_sketch_estimate("routes").alias("routes"), amount(0.5).alias("median_total"), amount(0.99).alias("p99_total")
    )
