"""File-layout jobs: small-file and compacted rewrites, read-back totals, rebalance and coalesce, lake reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import layout
from batchlens.operators.clustering import cluster_by_two
from batchlens.operators.compaction import plan_compaction
from batchlens.plans import tables
from batchlens.plans.publish import read_back, timed_write
from batchlens.plans.reports import save_report
from batchlens.sources.tables import read_table, write_table
from batchlens.sources.trips import PREPARED_COLUMNS
from batchlens.workspace import new_work_dir, shared_ledger


def rewrite_prepared(
    trips: DataFrame, target: str, method: str, n: int, ledger_path: str | None = None, variant: str | None = None
) -> DataFrame:
    """Write the five-column prepared copy of ``trips`` to ``target`` after ``redistribute(method, n)``.

    ``repartition`` spreads the rows evenly over exactly ``n`` partitions (one file each), the
    small-file case; ``coalesce`` merges the input's partitions into at most ``n`` without a
    shuffle, the compaction case.  Replaces ``target`` and records the run in the ledger.
    """
    spark = trips.sparkSession
    prepared = layout.redistribute(trips.select(*PREPARED_COLUMNS), method, n)
    record = timed_write(prepared, target, "small_files", variant or method, ledger_path)
    return read_back(spark, target, PREPARED_COLUMNS, record.schema)


def readback_totals(spark: SparkSession, path: str, nested: bool = False) -> DataFrame:
    """Read a prepared copy back as one table and total its rows and revenue.

    With ``nested`` the files may lie in any folders below ``path``, and some may lack columns.
    The number of partitions of the read goes to the report ``layout_readback_totals``.
    """
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True) if nested else spark.read
    copy = reader.parquet(path)
    save_report(spark, "layout_readback_totals", path=path, input_partitions=copy.rdd.getNumPartitions())
    return copy.agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"))


def prepared_trips_small_files(spark: SparkSession, data_dir: str, files: int = 200) -> DataFrame:
    """Rewrite the prepared trip copy as ``files`` evenly filled files; return the copy read back."""
    work = new_work_dir(spark, "prepared_trips_small_files")
    return rewrite_prepared(
        tables.trips(spark, data_dir), f"{work}/copy", "repartition", files, shared_ledger(spark), "small"
    )


def prepared_trips_compacted(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Rewrite the prepared trip copy into at most ``files`` files without a shuffle; return it read back."""
    work = new_work_dir(spark, "prepared_trips_compacted")
    return rewrite_prepared(
        tables.trips(spark, data_dir), f"{work}/copy", "coalesce", files, shared_ledger(spark), "compact"
    )


def prepared_trips_rebalanced(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Redistribute (pickup zone, total) rows into exactly ``partitions`` by a full shuffle and count them."""
    rows = tables.trips(spark, data_dir).select("PULocationID", "total_amount")
    return layout.partition_totals(layout.redistribute(rows, "repartition", partitions), partitions)


def prepared_trips_coalesced(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Merge the (pickup zone, total) rows' partitions to at most ``partitions`` without a shuffle and count them."""
    df = layout.redistribute(tables.trips(spark, data_dir).select("PULocationID", "total_amount"), "coalesce", partitions)
    return layout.partition_totals(df, df.rdd.getNumPartitions())


def file_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake folder: Parquet data files beneath it, their sizes and the number of small ones."""
    return layout.folder_layout(tables.table(spark, data_dir, "storage_files"))


def uncommitted_temp_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write target: files left under ``_temporary`` by uncommitted writes."""
    return layout.uncommitted_files(tables.table(spark, data_dir, "storage_files"))


def small_file_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders of the lake listing where compacting small Parquet files would remove files."""
    return layout.small_file_folders(tables.table(spark, data_dir, "storage_files"))


def small_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which small Parquet files of the lake listing to merge into which output (``compact_folder`` merges them)."""
    return plan_compaction(tables.table(spark, data_dir, "storage_files"))


def time_zone_trip_layout(spark: SparkSession, data_dir: str, files: int = 64, day: str = "2025-06-15", zone: int = 142) -> DataFrame:
    """Store the trips by pickup time and zone, and tell how many files reads by day, by zone or by both open.

    The copy stays in the work folder for later reads; its path is in the job's report.  A read opens the files
    whose smallest and largest values meet its filter.
    """
    target = f"{new_work_dir(spark, 'time_zone_trip_layout')}/copy"
    trips = tables.trips(spark, data_dir)
    seconds = F.unix_seconds(F.col("tpep_pickup_datetime").cast("timestamp"))
    write_table(cluster_by_two(trips, seconds, F.col("PULocationID"), files), target)
    save_report(spark, "time_zone_trip_layout", path=target)
    copy = read_table(spark, target, trips.schema)

    start = F.lit(day).cast("timestamp_ntz")
    time, place = F.col("tpep_pickup_datetime"), F.col("PULocationID")
    end = start + F.expr("INTERVAL 1 DAY")
    ranges = copy.groupBy("_metadata.file_path").agg(
        *[f(c).alias(f"{end_name}_{name}") for name, c in (("time", time), ("zone", place)) for end_name, f in (("least", F.min), ("most", F.max))]
    )
    by_day = (time >= start) & (time < end), (F.col("most_time") >= start) & (F.col("least_time") < end)
    by_zone = place == zone, F.lit(zone).between(F.col("least_zone"), F.col("most_zone"))
    reads = {"all": (F.lit(True), F.lit(True)), "day": by_day, "zone": by_zone, "both": tuple(a & b for a, b in zip(by_day, by_zone))}
    opened = ranges.agg(F.count("*").alias("total"), *[F.count_if(meets).alias(name) for name, (_, meets) in reads.items()]).first()
    rows = [(name, opened.total, opened[name], copy.where(kept).count()) for name, (kept, _) in reads.items()]
    return spark.createDataFrame(rows, "filter string, files_total long, files_read long, matching_rows long")
