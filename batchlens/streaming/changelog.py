"""A changelog sink for streaming aggregates in update mode, and its latest-row-per-key view.

Every micro-batch writes the rows its aggregate updated into the partition ``_batch=<id>`` of the
target.  The write uses dynamic partition overwrite, so replaying a batch after a failure rewrites
exactly that batch's partition and nothing else: the sink is idempotent, and together with the
checkpointed source offsets and state this gives exactly-once results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from batchlens.sources.tables import path_exists

BATCH_COLUMN = "_batch"
SNAPSHOT_COLUMN = "_upto"


#: Files a batch writes at most, and batches between two snapshots of the view.
FILES_PER_BATCH = 2
SNAPSHOT_EVERY = 100
#: The file source ignores files much older than the newest one it has seen; late deliveries must count.
ANY_AGE = "36500d"


def arriving_files(spark: SparkSession, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader of files that arrive in a folder, whatever their modification times."""
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def query_name(kind: str, checkpoint: str) -> str:
    """A streaming query name unique per checkpoint, so several instances can run in one session."""
    return f"{kind}_{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:10]}"


def snapshot_folder(target: str) -> str:
    """Where a running stream keeps the snapshots of its view."""
    return f"{target.rstrip('/')}_snapshots"


def start_changelog(
    rows: DataFrame,
    kind: str,
    target: str,
    checkpoint: str,
    keys: Sequence[str],
    columns: Sequence[str],
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    """Start a query that appends each batch's updated rows to ``target`` as partition ``_batch=<id>``.

    A batch is written as ``FILES_PER_BATCH`` files, and every ``SNAPSHOT_EVERY`` batches the current view is
    saved as a snapshot, from which readers start.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .repartition(FILES_PER_BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(target)
        )
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            compact(batch.sparkSession, target, keys, columns, snapshot_folder(target))

    writer = rows.writeStream.outputMode("update").queryName(query_name(kind, checkpoint))
    writer = writer.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def _latest(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values]).select(*columns)


def _partition_values(df: DataFrame, column: str) -> list[int]:
    """Values of a numeric partition column, read from the file listing (no data is scanned)."""
    pattern = re.compile(rf"/{re.escape(column)}=(\d+)/")
    return sorted({int(m.group(1)) for f in df.inputFiles() if (m := pattern.search(f))})


def _latest_snapshot(spark: SparkSession, snapshots: str) -> tuple[int, DataFrame] | None:
    if not path_exists(spark, snapshots):
        return None
    table = spark.read.parquet(snapshots)
    upto = _partition_values(table, SNAPSHOT_COLUMN)
    if not upto:
        return None
    return upto[-1], table.where(F.col(SNAPSHOT_COLUMN) == upto[-1]).drop(SNAPSHOT_COLUMN)


def current_view(
    spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str], snapshots: str | None = None
) -> DataFrame:
    """The latest version of every key in a changelog table, with ``columns`` in that order.

    One aggregation keyed by ``keys`` keeps, per key, the row of the highest batch; NULL keys are a
    group like any other.  The aggregation combines partially on the map side, so a key updated in
    every batch costs one partial row per map task.  The view starts from the latest snapshot, in
    ``snapshots`` or else in the stream's own folder, and reads only the changelog batches written
    after it; the older batch folders are skipped by partition pruning.
    """
    log = spark.read.parquet(target)
    snap = _latest_snapshot(spark, snapshots or snapshot_folder(target))
    if snap is None:
        return _latest(log, keys, columns)
    upto, rows = snap
    recent = log.where(F.col(BATCH_COLUMN) > upto).select(*columns, BATCH_COLUMN)
    base = rows.select(*columns).withColumn(BATCH_COLUMN, F.lit(upto).cast("long"))
    return _latest(base.unionByName(recent), keys, columns)


def compact(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str], snapshots: str) -> int:
    """Write the current view as a new snapshot folder ``<snapshots>/_upto=<batch>`` and return that batch.

    Nothing is deleted: earlier snapshots and changelog batches stay in place, and readers that pass
    ``snapshots`` to ``current_view`` simply stop reading them.  The snapshot covers the batches
    present when it starts, so it can run while the stream keeps writing newer batches.
    """
    batches = _partition_values(spark.read.parquet(target), BATCH_COLUMN)
    if not batches:
        raise ValueError(f"no changelog batches in {target}")
    upto = batches[-1]
    log = spark.read.parquet(target).where(F.col(BATCH_COLUMN) <= upto)
    snap = _latest_snapshot(spark, snapshots)
    if snap is not None:
        prev, rows = snap
        log = rows.select(*columns).withColumn(BATCH_COLUMN, F.lit(prev).cast("long")).unionByName(
            log.where(F.col(BATCH_COLUMN) > prev).select(*columns, BATCH_COLUMN)
        )
    view = _latest(log, keys, columns).withColumn(SNAPSHOT_COLUMN, F.lit(upto).cast("long"))
    (
        view.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(snapshots)
    )
    return upto
