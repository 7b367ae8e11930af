"""Data profiles: key frequencies, hot keys, skew statistics, samples, partition balance, repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.calendar import trip_month
from batchlens.functions.stats import bucket, lower_median, ratio


def key_counts(df: DataFrame, key: str, count_col: str = "count", drop_null: bool = False) -> DataFrame:
    """Rows per value of ``key``; NULL is a key of its own unless ``drop_null``."""
    src = df.where(F.col(key).isNotNull()) if drop_null else df
    return src.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def top_keys(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` most frequent keys, ties broken by key ascending with NULL last.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its best ``k`` rows and
    no full sort happens.
    """
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def key_size_stats(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Largest, mean and lower-median key size and the max-to-mean ratio rounded half up to 2 decimals.

    One row; all four are NULL when there are no keys.  The exact median keeps one entry per
    distinct count value, and a table of N rows has at most about sqrt(2N) distinct key sizes.
    """
    stats = counts.agg(
        F.max(count_col).cast("long").alias("max_key_rows"),
        F.avg(count_col).alias("avg_key_rows"),
        lower_median(count_col).cast("long").alias("median_key_rows"),
    )
    return stats.withColumn("max_to_avg_ratio", ratio(F.col("max_key_rows"), F.col("avg_key_rows"), 2))


def ordered_sample(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """First ``n`` rows in ascending ``order`` with NULLs first (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def partition_balance(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as it is read: ``partition_id`` and ``rows``.

    The partition id is taken in the scan stage, before any shuffle; empty partitions have no rows
    to count and so do not appear.
    """
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def balance_summary(balance: DataFrame, partitions: int) -> DataFrame:
    """One row: partition count, non-empty partitions, largest and mean rows, and their ratio."""
    return balance.agg(
        F.lit(partitions).alias("partitions"),
        F.count(F.lit(1)).alias("non_empty_partitions"),
        F.max("rows").alias("max_rows"),
        (F.sum("rows") / F.lit(max(partitions, 1))).alias("avg_rows"),
    ).withColumn("max_to_avg_ratio", ratio(F.col("max_rows"), F.col("avg_rows"), 2))


def month_counts(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Raw rows per ``yyyy-MM`` pickup month, NULL month included, with earliest and latest pickup."""
    return trips.groupBy(trip_month(ts).alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.min(ts).alias("min_pickup"), F.max(ts).alias("max_pickup")
    )


def repeated_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Rows that occur at least twice, identical in every column (NULL equals NULL), with their count.

    One grouping on all columns: the table is read once and shuffled once, copies already merged per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col)).where(F.col(copies_col) > 1)


def table_profile(trips: DataFrame, zones: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """One row: trip rows, zone rows, earliest and latest non-NULL pickup time.

    Both tables feed one global aggregate through a union, so each is scanned once and no join of
    the two single-row results is needed.
    """
    tagged = trips.select(F.lit(True).alias("_is_trip"), F.col(ts).alias("_ts")).unionByName(
        zones.select(F.lit(False).alias("_is_trip"), F.lit(None).cast(trips.schema[ts].dataType).alias("_ts"))
    )
    return tagged.agg(
        F.count_if(F.col("_is_trip")).alias("trip_rows"),
        F.count_if(~F.col("_is_trip")).alias("zone_rows"),
        F.min("_ts").alias("min_pickup"),
        F.max("_ts").alias("max_pickup"),
    )


def route_quantiles(trips: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Skew profile of the (pickup, dropoff) route key: exact count, max and mean, approximate quantiles.

    Route counts come from a partial-then-final aggregate; the quantiles use ``percentile_approx``
    whose rank error is at most ``routes / accuracy`` and whose answers are values from the data.
    """
    routes = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return routes.agg(
        F.count(F.lit(1)).alias("routes"),
        F.max("n").alias("max_route_rows"),
        F.avg("n").alias("avg_route_rows"),
        q.alias("_q"),
    ).select(
        "routes",
        "max_route_rows",
        "avg_route_rows",
        F.col("_q")[0].cast("long").alias("p50_route_rows"),
        F.col("_q")[1].cast("long").alias("p90_route_rows"),
        F.col("_q")[2].cast("long").alias("p99_route_rows"),
    )


def bucket_counts(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows per ``column mod n`` bucket: ``bucket`` and ``count``, aggregated partially before the shuffle."""
    return df.groupBy(bucket(column, n).alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def dropoff_before_pickup(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips whose dropoff time precedes their pickup time, and the largest gap in seconds.

    Both times must be present; the gap is measured on the zone-less timestamps as written.
    """
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    gap = F.expr("timestampdiff(SECOND, tpep_dropoff_datetime, tpep_pickup_datetime)")
    return (
        trips.where(pick.isNotNull() & drop.isNotNull() & (drop < pick))
        .groupBy(trip_month("tpep_pickup_datetime").alias("trip_month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.max(gap).alias("max_gap_seconds"))
    )
