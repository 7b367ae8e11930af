"""Trip jobs: cleaning, rejects, lookups, daily and monthly zone performance, revenue rollups."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.calendar import in_months
from batchlens.operators import cleaning, enrich, profile, skew, summarize, validate
from batchlens.operators.layout import list_files
from batchlens.plans import tables
from batchlens.plans.publish import read_back, timed_write
from batchlens.plans.reports import save_report
from batchlens.sources.tables import path_exists, read_partitions, read_table, replace_partitions, write_table
from batchlens.sources.trips import TRIP_COLUMNS, read_trip_years, read_trips
from batchlens.sources.zones import read_zone_csv
from batchlens.workspace import new_work_dir, shared_ledger

DAILY_COLUMNS = (*summarize.DAILY_KEYS, *summarize.MEASURES)
MONTHLY_COLUMNS = (*summarize.MONTHLY_KEYS, *summarize.MEASURES)

# Schema of the published monthly table, the partition column included, so that month labels are
# read back as text whatever Spark's partition type inference would make of them.
MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_tip", T.DoubleType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
        T.StructField("trip_month", T.StringType()),
    ]
)


# --- publishing jobs -------------------------------------------------------------------------


def publish_daily_zone_performance(
    spark: SparkSession,
    trips_pattern: str,
    zones_csv: str,
    target: str,
    ledger_path: str | None = None,
    strategy: str = "auto",
    exact_scale: int | None = None,
) -> DataFrame:
    """Daily zone performance from the trip files and the zone CSV, written as Parquet to ``target``.

    Reads every trip file matched by ``trips_pattern`` as one table and the zone lookup CSV with its
    header and inferred types; replaces ``target`` entirely and appends a run record to the ledger.
    ``exact_scale`` selects partitioning-independent decimal sums (see ``performance_measures``).
    """
    result = summarize.daily_zone_performance(
        read_trips(spark, trips_pattern), read_zone_csv(spark, zones_csv), strategy, exact_scale=exact_scale
    )
    record = timed_write(result, target, "daily_zone", "baseline", ledger_path)
    return read_back(spark, target, DAILY_COLUMNS, record.schema)


def publish_monthly_zone_performance(
    trips: DataFrame, zones: DataFrame, target: str, ledger_path: str | None = None, strategy: str = "broadcast_or_merge"
) -> DataFrame:
    """Monthly-keyed zone performance, written with one folder per ``trip_month``.

    The zone lookup is broadcast if its size allows, so trips are not shuffled for the join; ``strategy``
    chooses another join (see ``enrich.lookup``).  Rows are clustered by month before the write so each month
    folder is written by a single task; the aggregated table is small (days x zones), so one task per month
    stays cheap.  The whole target is replaced, so months absent from the input disappear.
    """
    spark = trips.sparkSession
    result = summarize.monthly_zone_performance(trips, zones, strategy).repartition("trip_month")
    timed_write(result, target, "daily_zone", "optimized", ledger_path, partition_by=("trip_month",))
    return read_back(spark, target, MONTHLY_COLUMNS, MONTHLY_SCHEMA)


def republish_months(
    trips: DataFrame, zones: DataFrame, target: str, months: Iterable[str], staging: str | None = None
) -> DataFrame:
    """Recompute the given months of a published monthly table and replace only their folders.

    Only trips whose pickup month is in ``months`` are read (the months become pushed range filters)
    and summarized, once, into a fresh
    staging folder partitioned by month.  Each named month is then replaced with a static-partition
    ``INSERT OVERWRITE``: Spark clears that month's folder and writes its new rows, so a month left
    with no trips ends with no folder, and every month outside ``months`` is never touched.  Every
    step depends only on the input, so a run stopped at any point can simply be rerun.  Returns the
    whole table read back.
    """
    spark = trips.sparkSession
    wanted = sorted(set(months))
    for m in wanted:
        if not _MONTH_LABEL.fullmatch(m):
            raise ValueError(f"not a yyyy-MM month label: {m!r}")
    staging = staging or new_work_dir(spark, "republish_months")
    chosen = trips.where(in_months("tpep_pickup_datetime", wanted))
    result = summarize.monthly_zone_performance(chosen, zones, "auto")
    write_table(result.select(*MONTHLY_SCHEMA.fieldNames()), staging, ("trip_month",))
    if not path_exists(spark, target):
        replace_partitions(read_table(spark, staging, MONTHLY_SCHEMA), target, ("trip_month",))
        return read_back(spark, target, MONTHLY_COLUMNS, MONTHLY_SCHEMA)
    tag = uuid.uuid4().hex[:12]
    target_view, staged_view = f"batchlens_target_{tag}", f"batchlens_staged_{tag}"
    data_cols = ", ".join(f"`{c}`" for c in MONTHLY_SCHEMA.fieldNames() if c != "trip_month")
    quoted = target.replace("'", "\\'")
    spark.sql(f"CREATE TEMPORARY VIEW {target_view} USING parquet OPTIONS (path '{quoted}')")
    read_table(spark, staging, MONTHLY_SCHEMA).createOrReplaceTempView(staged_view)
    try:
        for m in wanted:
            spark.sql(
                f"INSERT OVERWRITE TABLE {target_view} PARTITION (trip_month = '{m}') "
                f"SELECT {data_cols} FROM {staged_view} WHERE trip_month = '{m}'"
            )
    finally:
        spark.catalog.dropTempView(target_view)
        spark.catalog.dropTempView(staged_view)
    return read_back(spark, target, MONTHLY_COLUMNS, MONTHLY_SCHEMA)


def publish_new_files(spark: SparkSession, landing: str, zones: DataFrame, target: str, published: str) -> DataFrame:
    """Bring a published monthly table up to date with the trip files that no earlier run has published.

    The months for which the new files hold a clean trip are recomputed from all files in ``landing`` and
    replaced; other months keep their folders.  Only then are the new files recorded in the table
    ``published``, so a run stopped anywhere is simply repeated by the next one.  Returns, per month
    replaced, its number of daily rows and of trips.
    """
    files = list_files(spark, landing, "*.parquet").select("path")
    if path_exists(spark, published):
        files = files.join(read_table(spark, published), "path", "left_anti")
    new = [row.path for row in files.collect()]
    months = []
    if new:
        found = cleaning.clean_trips(read_trips(spark, *new)).select("trip_month").distinct()
        months = sorted(row.trip_month for row in found.collect())
    if months:
        republish_months(read_trips(spark, landing), zones, target, months)
    if new:
        write_table(spark.createDataFrame([(path,) for path in new], "path string").coalesce(1), published, mode="append")
    if not months:
        return spark.createDataFrame([], "trip_month string, day_rows long, trip_count long")
    rows = read_months(spark, target, months).groupBy("trip_month")
    return rows.agg(F.count("*").alias("day_rows"), F.sum("trip_count").alias("trip_count"))


_MONTH_LABEL = re.compile(r"[0-9]{4}-[0-9]{2}")


def read_months(spark: SparkSession, target: str, months: Iterable[str]) -> DataFrame:
    """Rows of the published monthly table for ``months``, reading only those month folders."""
    return read_partitions(spark, target, "trip_month", months, MONTHLY_SCHEMA).select(*MONTHLY_COLUMNS)


def publish_salted_daily_zone_performance(
    trips: DataFrame, zones: DataFrame, target: str, salt_buckets: int = 16
) -> DataFrame:
    """Skew-aware daily zone performance (pickup zones salted), written to ``target``."""
    spark = trips.sparkSession
    result = skew.salted_daily_zone_performance(trips, zones, salt_buckets)
    record = timed_write(result, target, "daily_zone", "salted")
    return read_back(spark, target, DAILY_COLUMNS, record.schema)


# --- jobs over a data folder ------------------------------------------------------------------


def daily_zone_performance(spark: SparkSession, data_dir: str, trips_pattern: str = "", zones_csv: str = "") -> DataFrame:
    """Publish the daily zone performance of a data folder; return it read back.

    ``trips_pattern`` and ``zones_csv`` name delivered trip files and a zone CSV to read instead of the
    folder's tables.
    """
    target = f"{new_work_dir(spark, 'daily_zone_performance')}/table"
    trips = read_trips(spark, trips_pattern) if trips_pattern else tables.trips(spark, data_dir)
    zones = read_zone_csv(spark, zones_csv) if zones_csv else tables.zones(spark, data_dir)
    result = summarize.daily_zone_performance(trips, zones)
    record = timed_write(result, target, "daily_zone", "baseline", shared_ledger(spark))
    return read_back(spark, target, DAILY_COLUMNS, record.schema)


def monthly_zone_performance(spark: SparkSession, data_dir: str, strategy: str = "broadcast_or_merge") -> DataFrame:
    """Publish the month-partitioned daily zone performance of a data folder; return it read back."""
    work = new_work_dir(spark, "monthly_zone_performance")
    return publish_monthly_zone_performance(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir), f"{work}/table", shared_ledger(spark), strategy
    )


def incremental_zone_publish(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Publish the trip files of a data folder that are new since the last run into ``target``.

    Without ``target`` a new table is published.  The record of published files lies beside it.
    """
    target = target or f"{new_work_dir(spark, 'incremental_zone_publish')}/table"
    landing = tables.table_path(data_dir, "trip_records")
    return publish_new_files(spark, landing, tables.zones(spark, data_dir), target, f"{target.rstrip('/')}_published_files")


def salted_daily_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the skew-aware daily zone performance of a data folder; return it read back."""
    work = new_work_dir(spark, "salted_daily_zone_performance")
    return publish_salted_daily_zone_performance(
        tables.trips(spark, data_dir), tables.zones(spark, data_dir), f"{work}/table"
    )


def trip_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered trip row, read with the delivery schema."""
    return tables.trips(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with their pickup day and month."""
    return cleaning.clean_trips(tables.trips(spark, data_dir))


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected trips next to the cleaned ones; return the quarantine read back."""
    work = new_work_dir(spark, "trip_rejects")
    raw = tables.trips(spark, data_dir)
    timed_write(cleaning.clean_trips(raw), f"{work}/clean_trips", "cleaning", "clean")
    record = timed_write(cleaning.trip_rejects(raw), f"{work}/trip_rejects", "cleaning", "rejects")
    return read_back(spark, f"{work}/trip_rejects", (*TRIP_COLUMNS, "reject_reason"), record.schema)


def cleaning_rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each cleaning rule, independently and by first failure."""
    return cleaning.rejects_by_rule(tables.trips(spark, data_dir))


def trip_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with the borough and zone names of its pickup zone (left lookup)."""
    joined = enrich.lookup(
        tables.trips(spark, data_dir),
        tables.zones(spark, data_dir).select("LocationID", "Borough", "Zone"),
        "PULocationID",
        "LocationID",
        "auto",
    )
    return joined.select(*TRIP_COLUMNS, "LocationID", "Borough", "Zone")


def daily_pickup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and revenue per pickup day and pickup zone id, without zone lookup.

    The result is materialized once to the work folder; its row count is then read from the
    written files' footers into the job's report, and the written table is returned.
    """
    work = new_work_dir(spark, "daily_pickup_revenue")
    target = f"{work}/table"
    record = timed_write(summarize.daily_key_revenue(tables.trips(spark, data_dir)), target, "shuffle", "daily_pickup_revenue")
    result = read_back(spark, target, ("trip_date", "PULocationID", "trip_count", "total_revenue"), record.schema)
    save_report(spark, "daily_pickup_revenue", result_rows=result.count())
    return result


def borough_revenue_auto_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and revenue per pickup borough, the join strategy left to Spark."""
    return summarize.borough_revenue(tables.trips(spark, data_dir), tables.zones(spark, data_dir), "auto")


def borough_revenue_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and revenue per pickup borough, the zone lookup broadcast to every task."""
    return summarize.borough_revenue(tables.trips(spark, data_dir), tables.zones(spark, data_dir), "broadcast")


def borough_revenue_merge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and revenue per pickup borough through a sort-merge join hinted on both sides."""
    return summarize.borough_revenue(tables.trips(spark, data_dir), tables.zones(spark, data_dir), "merge")


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips and revenue per pickup and dropoff borough."""
    return summarize.borough_flow(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


def unmatched_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup zone id that has no zone lookup row."""
    return summarize.unmatched_zones(tables.trips(spark, data_dir), tables.zones(spark, data_dir))


def zone_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of the zone lookup: repeated ids, missing or padded names, names shared by several ids."""
    return validate.zone_lookup_issues(tables.zones(spark, data_dir))


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows delivered more than once, with their number of copies."""
    return profile.repeated_rows(tables.trips(spark, data_dir))


def zone_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend per pickup zone from the published monthly zone performance."""
    return summarize.zone_month_trend(monthly_zone_performance(spark, data_dir))


def unusual_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a pickup zone had far more or fewer trips than in the four weeks before."""
    return summarize.unusual_zone_days(daily_zone_performance(spark, data_dir))


def take_in_trip_years(spark: SparkSession, pattern: str, quarantine: str) -> DataFrame:
    """Trip files of several years in the delivery schema; rows that do not fit it are written to ``quarantine``."""
    trips, misfits = read_trip_years(spark, pattern)
    write_table(misfits, quarantine)
    return trips
