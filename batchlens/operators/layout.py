"""Partitioning and file layout: rebalance, merge, cluster, rewrite, and reports on files in a lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.tables import path_exists

METHODS = ("repartition", "coalesce", "cluster")

# A data file shorter than this many bytes counts as small in the layout report.
SMALL_FILE_BYTES = 1_048_576


def redistribute(df: DataFrame, method: str, n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Change the partitioning of ``df``.

    * ``repartition``: a full round-robin shuffle into exactly ``n`` partitions of near-equal size.
    * ``coalesce``: merge existing partitions down to at most ``n`` without a shuffle; an input with
      fewer partitions keeps its count.
    * ``cluster``: hash-partition by the ``by`` columns so each value lives in one partition.
    """
    if method == "repartition":
        return df.repartition(n)
    if method == "coalesce":
        return df.coalesce(n)
    if method == "cluster":
        return df.repartition(n, *by) if n else df.repartition(*by)
    raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def partition_totals(df: DataFrame, partitions: int) -> DataFrame:
    """One row (rows, partitions) for a redistributed ``df``, after moving every row with all its columns.

    A plain ``count()`` would let Catalyst prune every column and shuffle empty rows.  Instead the
    redistributed rows are written in full to the ``noop`` sink while an ``Observation`` counts them
    above the exchange; the one-row result is built from that measured count.
    """
    spark = df.sparkSession
    seen = Observation("redistributed_rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return spark.createDataFrame([(int(seen.get["rows"]), int(partitions))], "rows bigint, partitions int")


def data_files(files: DataFrame) -> DataFrame:
    """Data files of a listing (path, modification_time, length): paths ending in ``.parquet``."""
    return files.where(F.col("path").endswith(".parquet"))


def folder_layout(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per folder, the Parquet data files at any depth below it: count, sizes and small-file count.

    A folder is any prefix of a path that ends just before a ``/`` and is longer than ``file:``.
    Files are first summarized per parent folder (one shuffle of pre-aggregated rows), then each
    parent's partial totals are added to every ancestor, so the fan-out is per folder, not per file.
    """
    parts = F.split(F.col("path"), "/")
    per_parent = (
        data_files(files)
        .select(F.slice(parts, 1, F.size(parts) - 1).alias("_dir_parts"), "length")
        .groupBy("_dir_parts")
        .agg(
            F.count(F.lit(1)).alias("_files"),
            F.sum("length").alias("_bytes"),
            F.min("length").alias("_min"),
            F.max("length").alias("_max"),
            F.count_if(F.col("length") < small_bytes).alias("_small"),
        )
    )
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size("_dir_parts")), lambda i: F.array_join(F.slice("_dir_parts", 1, i), "/")
    )
    exploded = per_parent.select(
        F.explode(F.filter(ancestors, lambda p: F.length(p) > len("file:"))).alias("folder"),
        "_files", "_bytes", "_min", "_max", "_small",
    )
    return exploded.groupBy("folder").agg(
        F.sum("_files").alias("data_files"),
        F.sum("_bytes").alias("total_bytes"),
        F.min("_min").alias("min_bytes"),
        (F.sum("_bytes") / F.sum("_files")).alias("avg_bytes"),
        F.max("_max").alias("max_bytes"),
        F.sum("_small").alias("small_files"),
    )


def uncommitted_files(files: DataFrame) -> DataFrame:
    """Per write target, the files left under ``/_temporary/`` by writes that never committed."""
    marker = "/_temporary/"
    return (
        files.where(F.col("path").contains(marker))
        .groupBy(F.substring_index("path", marker, 1).alias("target_folder"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
        )
    )


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List the files below ``path`` as (path, modification_time, length), without reading contents.

    Uses the ``binaryFile`` source with recursive lookup; only path, time and length are selected,
    so file contents are never loaded.  A missing path gives an empty listing.  Hidden and
    underscore-prefixed files and folders are skipped by Spark's file index, as for any read, so
    ``_temporary`` leftovers do not appear here; ``uncommitted_files`` needs a storage inventory
    listing such as the lake's ``storage_files`` table.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if not path_exists(spark, path):
        schema = "path string, modification_time timestamp, length bigint"
        return spark.createDataFrame([], schema)
    return reader.load(path).select("path", F.col("modificationTime").alias("modification_time"), "length")


# Target size of a compacted data file.
COMPACT_FILE_BYTES = 134_217_728


def small_file_folders(files: DataFrame, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Folders directly holding two or more small Parquet data files, with what a compaction would save.

    ``files_after_compaction`` is the number of ``target_bytes`` files the folder's data fills (at
    least one); ``removable_files`` is how many fewer files the folder would then hold.  Only
    folders where compaction removes files are listed.
    """
    parent = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    per_dir = data_files(files).groupBy(parent.alias("folder")).agg(
        F.count(F.lit(1)).alias("data_files"),
        F.count_if(F.col("length") < small_bytes).alias("small_files"),
        F.sum("length").alias("total_bytes"),
    )
    after = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes))).cast("long")
    return (
        per_dir.withColumn("files_after_compaction", after)
        .withColumn("removable_files", F.col("data_files") - F.col("files_after_compaction"))
        .where((F.col("small_files") >= 2) & (F.col("removable_files") > 0))
    )
