"""Profiling jobs: dataset profile, key frequencies, hot keys, skew reports, partition balance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import periods, profile
from batchlens.plans import tables
from batchlens.plans.reports import save_report
from batchlens.sources.tables import input_file_count, read_table, write_table
from batchlens.workspace import new_work_dir, work_root


@dataclass
class SkewReport:
    """Key-size statistics and the heaviest keys, both derived from one checkpointed key-count table."""

    counts: DataFrame
    stats: DataFrame
    top: DataFrame


def skew_report(df: DataFrame, key: str, top_k: int = 30) -> SkewReport:
    """Count rows per non-NULL ``key`` once and derive the statistics and the top keys from it.

    The counts (one row per key) are checkpointed to the session's shared checkpoint folder, so
    both consumers read the same materialized table without rescanning the input, the lineage is
    cut, and an executor loss cannot force a recount.  Nothing stays pinned in executor memory.
    """
    work_root(df.sparkSession)
    counts = profile.key_counts(df, key, "count", drop_null=True).checkpoint(eager=True)
    return SkewReport(counts, profile.key_size_stats(counts, "count"), profile.top_keys(counts, key, "count", top_k))


@dataclass
class TripProfile:
    """What the dataset profile reports beside its one-row summary."""

    summary: DataFrame
    schema_json: str
    input_files: int
    input_partitions: int
    hot_keys: DataFrame
    zone_sample: DataFrame


def trip_profile(trips: DataFrame, zones: DataFrame) -> TripProfile:
    """Profile the raw trips and the zone lookup.

    File and partition counts come from the planned scan (file listing and split planning only);
    the summary, hot keys and sample are lazy DataFrames.
    """
    return TripProfile(
        summary=profile.table_profile(trips, zones),
        schema_json=trips.schema.json(),
        input_files=input_file_count(trips),
        input_partitions=trips.rdd.getNumPartitions(),
        hot_keys=pickup_hot_keys(trips),
        zone_sample=zone_sample(zones),
    )


def pickup_hot_keys(trips: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most frequent pickup zone ids over raw trips, NULL counted as a zone."""
    counts = profile.key_counts(trips, "PULocationID", "trip_count")
    return profile.top_keys(counts, "PULocationID", "trip_count", k)


def zone_sample(zones: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` zone rows by id, then by the other columns, NULLs first."""
    return profile.ordered_sample(zones, ("LocationID", "Borough", "Zone", "service_zone"), n).select(
        "LocationID", "Borough", "Zone", "service_zone"
    )


# --- jobs over a data folder ------------------------------------------------------------------


def trip_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and pickup time range of the trips and zones.

    The schema, the file and partition counts, the hot keys and the zone sample go to the job's report.
    """
    p = trip_profile(tables.trips(spark, data_dir), tables.zones(spark, data_dir))
    save_report(
        spark,
        "trip_dataset_profile",
        schema=p.schema_json,
        input_files=p.input_files,
        input_partitions=p.input_partitions,
        hot_keys=[row.asDict() for row in p.hot_keys.collect()],
        zone_sample=[row.asDict() for row in p.zone_sample.collect()],
    )
    return p.summary


def pickup_zone_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent pickup zone ids over raw trips, NULL counted as a zone."""
    return pickup_hot_keys(tables.trips(spark, data_dir))


def zone_lookup_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten zone lookup rows in ascending id order."""
    return zone_sample(tables.zones(spark, data_dir))


def pickup_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup zone id over raw trips, NULL included."""
    return profile.key_counts(tables.trips(spark, data_dir), "PULocationID", "count")


def pickup_zone_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-size statistics of the pickup zone over raw trips; the top 30 zones come from the same counts."""
    report = skew_report(tables.trips(spark, data_dir), "PULocationID", 30)
    save_report(spark, "pickup_zone_skew_report", top_zones=[row.asDict() for row in report.top.collect()])
    return report.stats


def pickup_zone_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 pickup zones with the most raw trips, NULL zones excluded."""
    return skew_report(tables.trips(spark, data_dir), "PULocationID", 30).top


def dropoff_zone_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-size statistics of the dropoff zone over raw trips."""
    return skew_report(tables.trips(spark, data_dir), "DOLocationID", 30).stats


def pickup_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per pickup month label with earliest and latest pickup time."""
    return profile.month_counts(tables.trips(spark, data_dir))


def route_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and approximate size statistics of the pickup-dropoff route key."""
    return profile.route_quantiles(tables.trips(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty partition of the raw trips as read; the summary goes to the job's report."""
    raw = tables.trips(spark, data_dir)
    balance = profile.partition_balance(raw)
    save_report(spark, "partition_balance", **profile.balance_summary(balance, raw.rdd.getNumPartitions()).first().asDict())
    return balance.select(F.col("partition_id").cast("int"), "rows")


def dropoff_before_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips whose dropoff precedes their pickup, with the largest gap."""
    return profile.dropoff_before_pickup(tables.trips(spark, data_dir))


def add_to_summaries(trips: DataFrame, store: str, delivery: str) -> None:
    """Summarize one delivery of trips per month and keep it in ``store``; other deliveries are not read.

    A delivery may bring late trips of earlier months.  One that is added again under its name is replaced.
    """
    write_table(periods.month_summaries(trips), f"{store}/delivery={delivery}")


def trip_period_profiles(spark: SparkSession, data_dir: str, store: str = "", delivery: str = "all") -> DataFrame:
    """Profiles of the trips per month, quarter, year and over all years, from stored monthly summaries.

    ``store`` names a folder of summaries from earlier deliveries to go on with.
    """
    store = store or f"{new_work_dir(spark, 'trip_period_profiles')}/summaries"
    add_to_summaries(tables.trips(spark, data_dir), store, delivery)
    return periods.period_profiles(read_table(spark, store))
