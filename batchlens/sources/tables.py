"""Path-addressed Parquet tables: overwrite and partitioned sinks, month-pruned reads, file counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    """A path's Hadoop file system, and the path with its scheme and host filled in."""
    raw = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = raw.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system, system.makeQualified(raw)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the storage is raised."""
    system, qualified = _hadoop_path(spark, path)
    return system.exists(qualified)


def input_file_count(df: DataFrame) -> int:
    """Number of files behind ``df``; their names stay in the JVM."""
    return len(df._jdf.inputFiles())


def _check_target(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder that is, contains or lies in one that the DataFrame reads.

    Overwriting deletes the target first, so such a write would destroy its own input.  Both sides are
    compared as qualified, decoded paths, in the JVM, where the plan lists them.
    """
    spark = df.sparkSession
    _, qualified = _hadoop_path(spark, path)
    roots = spark._jvm.scala.collection.mutable.StringBuilder()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        if leaves.apply(i).getClass().getSimpleName() == "LogicalRelation":
            relation = leaves.apply(i).relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                relation.location().rootPaths().addString(roots, "\n", "\n", "\n")
    target = qualified.toString()
    clash = roots.indexOf(f"\n{target}/") >= 0
    while qualified is not None and not clash:
        clash = roots.indexOf(f"\n{qualified.toString()}\n") >= 0
        qualified = qualified.getParent()
    if clash:
        raise ValueError(f"refusing to overwrite {path}: the data to write is read from there")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``mode="overwrite"`` replaces the whole target, every partition included: the writer is pinned
    to static partition overwrite so that a session setting cannot turn it into a per-partition
    replace.  With ``partition_by`` one folder is written per value of those columns.
    """
    if mode == "overwrite":
        _check_target(df, path)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partition folders of ``path`` for which ``df`` has rows; keep all others.

    Spark stages the new files and swaps each touched partition folder in at commit time, so a
    stopped run leaves the untouched partitions intact and a rerun of the same input converges to
    the same table.
    """
    _check_target(df, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    values: Iterable[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read a partitioned Parquet table keeping only partitions whose ``column`` is in ``values``.

    The predicate is on the partition column, so the scan lists and opens only the matching
    folders (``PartitionFilters`` in the plan).  Give ``schema`` (partition column included) to fix
    the partition column's type instead of letting Spark infer it from the folder names.
    """
    wanted = sorted(set(values))
    return read_table(spark, path, schema).where(F.col(column).isin(wanted))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table folder, partition folders included, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files Spark would read from ``path``; 0 for an empty or missing table."""
    if not path_exists(spark, path):
        return 0
    # Listing needs no schema, and a given one keeps Spark from reading a footer for it.
    return input_file_count(spark.read.schema("any int").parquet(path))


def id_range(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``0 .. n-1`` in column ``id``, generated on the executors (cluster smoke checks)."""
    return spark.range(0, n, 1, partitions)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, making the target's folder; a file already moved is left where it is."""
    system, source_path = _hadoop_path(spark, source)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    if not system.exists(source_path):
        if not system.exists(target_path):
            raise FileNotFoundError(f"neither {source} nor {target} exists")
        return
    system.mkdirs(target_path.getParent())
    if not system.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, sorted; none if it is missing."""
    system, qualified = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(qualified)) if system.exists(qualified) else []
