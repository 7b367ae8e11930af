"""Skewed input: one pickup zone holds a third of all rows (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from batchlens.functions.stats import row_salt
from batchlens.operators import skew, summarize
from batchlens.operators.enrich import salted_merge_lookup
from batchlens.sources.trips import TRIP_SCHEMA
from tests.fixtures import zones_df
from tests.helpers import assert_same_rows, rows_of_spark


def skewed_trips(spark, n=30_000):
    ids = spark.range(n)
    zone = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise((F.col("id") % 40 + 2).cast("int"))
    start = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in TRIP_SCHEMA.fields}
    cols.update(
        VendorID=F.lit(1),
        payment_type=F.lit(1).cast("long"),
        tpep_pickup_datetime=start + F.make_interval(mins=(F.col("id") % 5000).cast("int")),
        PULocationID=zone.cast("int"),
        trip_distance=(F.col("id") % 7 + 1).cast("double"),
        fare_amount=(F.col("id") % 13).cast("double"),
        tip_amount=F.when(F.col("id") % 5 == 0, None).otherwise((F.col("id") % 4).cast("double")),
        total_amount=(F.col("id") % 17).cast("double"),
    )
    return ids.select(*[cols[f.name].alias(f.name) for f in TRIP_SCHEMA.fields])


def test_salted_equals_plain_on_skewed_input(spark):
    trips, zones = skewed_trips(spark), zones_df(spark)
    plain = summarize.daily_zone_performance(trips, zones)
    salted = skew.salted_daily_zone_performance(trips, zones, salt_buckets=8)
    assert_same_rows(rows_of_spark(salted), rows_of_spark(plain), "salted vs plain")


def test_salt_spreads_the_heavy_zone(spark):
    trips = skewed_trips(spark)
    salts = trips.where(F.col("PULocationID") == 1).select(row_salt(8).alias("s")).distinct().count()
    assert salts == 8


def test_merge_lookup_spreads_a_hot_zone_and_missing_zones(spark):
    trips = skewed_trips(spark).withColumn("PULocationID", F.when(F.col("PULocationID") > 20, None).otherwise(F.col("PULocationID")))
    zones = zones_df(spark).select("LocationID", "Borough")
    joined = salted_merge_lookup(trips, zones, "PULocationID", "LocationID", row_salt(8), 8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would merge the small partitions again
    spread = joined.withColumn("part", F.spark_partition_id()).groupBy("PULocationID").agg(F.countDistinct("part").alias("parts"))
    parts = {r.PULocationID: r.parts for r in spread.collect()}
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert parts[1] > 1 and parts[None] > 1
    merged, auto = (rows_of_spark(summarize.borough_revenue(trips, zones_df(spark), how)) for how in ("merge", "auto"))
    assert_same_rows(merged, auto, "salted merge")
