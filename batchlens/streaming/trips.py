"""Streaming trip jobs: daily zone performance and pickup zone counts over arriving trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.cleaning import clean_trips
from batchlens.operators.enrich import lookup
from batchlens.operators.summarize import DAILY_KEYS, MEASURES, performance_measures, zone_names
from batchlens.operators.profile import key_counts
from batchlens.sources.trips import TRIP_SCHEMA
from batchlens.streaming.changelog import arriving_files, compact, current_view, start_changelog


def arriving_trips(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip files landing in ``landing`` as a stream with the delivery schema."""
    return arriving_files(spark, max_files_per_trigger).schema(TRIP_SCHEMA).parquet(landing)


def start_daily_zone_rollup(
    spark: SparkSession,
    landing: str,
    zones: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the streaming daily zone performance.

    Arriving trips are cleaned and joined to the static zone lookup (broadcast if Spark finds it small),
    then summarized per (trip_date, Borough, Zone) in the state store.  No watermark is set: late
    rows, however late, update their own day, so the state holds one entry per group ever seen,
    which is the size of the result table.  With ``available_now`` the query processes every file
    present at start, in batches, and stops; a later start resumes from the checkpoint.  Otherwise
    it keeps running and checks for new files every ``interval``.
    """
    clean = clean_trips(arriving_trips(spark, landing, max_files_per_trigger))
    joined = lookup(clean, zone_names(zones), "PULocationID", "LocationID", "auto")
    agg = performance_measures(joined, DAILY_KEYS)
    keys = (DAILY_KEYS, (*DAILY_KEYS, *MEASURES))
    return start_changelog(agg, "daily_zone_rollup", target, checkpoint, *keys, available_now, interval)


def daily_zone_rollup_view(spark: SparkSession, target: str, snapshots: str | None = None) -> DataFrame:
    """The current daily zone performance published by the streaming job."""
    return current_view(spark, target, DAILY_KEYS, (*DAILY_KEYS, *MEASURES), snapshots)


def compact_daily_zone_rollup(spark: SparkSession, target: str, snapshots: str) -> int:
    """Snapshot the current daily zone rollup so readers can skip the older changelog batches."""
    return compact(spark, target, DAILY_KEYS, (*DAILY_KEYS, *MEASURES), snapshots)


def start_pickup_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the running trip count per pickup zone id (NULL is a key) over arriving trip files."""
    agg = key_counts(arriving_trips(spark, landing, max_files_per_trigger), "PULocationID", "count")
    keys = (("PULocationID",), ("PULocationID", "count"))
    return start_changelog(agg, "pickup_counts", target, checkpoint, *keys, available_now, interval)


def pickup_counts_view(spark: SparkSession, target: str, snapshots: str | None = None) -> DataFrame:
    """The current pickup zone counts published by the streaming job."""
    return current_view(spark, target, ("PULocationID",), ("PULocationID", "count"), snapshots)


def compact_pickup_counts(spark: SparkSession, target: str, snapshots: str) -> int:
    """Snapshot the current pickup counts so readers can skip the older changelog batches."""
    return compact(spark, target, ("PULocationID",), ("PULocationID", "count"), snapshots)
