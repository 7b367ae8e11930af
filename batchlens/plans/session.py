"""A benchmark session: the before-and-after writes, each timed several times into one ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.operators import layout, summarize
from batchlens.plans import tables
from batchlens.plans.publish import timed_write
from batchlens.sources.ledger import read_ledger_csv
from batchlens.sources.trips import PREPARED_COLUMNS
from batchlens.workspace import new_work_dir


def benchmark_session(
    spark: SparkSession, data_dir: str, runs: int = 3, small_files: int = 200, compact_files: int = 8, ledger: str = ""
) -> DataFrame:
    """Time each of four writes ``runs`` times and return the ledger with all runs in it.

    The writes are the daily and the monthly zone performance, and the prepared trips as many small and as
    few large files.  Every run replaces its own target and adds a record to ``ledger``, a new one unless
    given; later sessions can go on with it.
    """
    work = new_work_dir(spark, "benchmark_session")
    ledger = ledger or f"{work}/run_ledger"
    trips, zones = tables.trips(spark, data_dir), tables.zones(spark, data_dir)
    prepared = trips.select(*PREPARED_COLUMNS)
    by_month = summarize.monthly_zone_performance(trips, zones, "broadcast_or_merge").repartition("trip_month")
    writes = [
        ("main_pipeline", "baseline", summarize.daily_zone_performance(trips, zones), ()),
        ("main_pipeline", "optimized", by_month, ("trip_month",)),
        ("small_files", "small", layout.redistribute(prepared, "repartition", small_files), ()),
        ("small_files", "compact", layout.redistribute(prepared, "coalesce", compact_files), ()),
    ]
    for _ in range(runs):
        for experiment, variant, rows, partitions in writes:
            timed_write(rows, f"{work}/{experiment}_{variant}", experiment, variant, ledger, partitions, count_rows=True)
    in_time = W.partitionBy("experiment", "variant").orderBy("run_ts_utc")
    return read_ledger_csv(spark, ledger).select(
        "experiment",
        "variant",
        F.row_number().over(in_time).alias("run_no"),
        "run_ts_utc",
        F.col("elapsed_sec").cast("double").alias("elapsed_sec"),
        F.col("output_files").cast("long").alias("output_files"),
        F.regexp_extract("notes", r"output_rows=(\d+)", 1).cast("long").alias("output_rows"),
        "notes",
    )
