"""Jobs over real folders: ``data_dir`` is the folder itself, such as a table's or one of event logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import eventlog, layout
from batchlens.operators.compaction import plan_compaction
from batchlens.plans.layout import readback_totals
from batchlens.sources.eventlog import read_log_files
from batchlens.sources.tables import child_folders, move_file, read_table, write_table

#: Below a compacted folder: staged files, lists of moves and replaced files.  Readers skip names with a leading _.
COMPACTION_FOLDER = "_compaction"


def folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of an existing copy of the trips, in whatever folders its files lie."""
    return readback_totals(spark, data_dir, nested=True)


def folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and sizes of the Parquet files in a folder and in all folders below and above it."""
    return layout.folder_layout(layout.list_files(spark, data_dir))


def log_folder_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage metrics from a folder of event logs, as Spark writes them."""
    return eventlog.stage_metrics(read_log_files(spark, data_dir))


def log_folder_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins and shuffles of every SQL execution in a folder of event logs."""
    return eventlog.plan_audit(read_log_files(spark, data_dir))


def log_folder_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per application in a folder of event logs."""
    return eventlog.application_summary(read_log_files(spark, data_dir))


def _apply_moves(spark: SparkSession, run: str) -> None:
    """Carry out the moves that a run has listed: replaced files go first, then the merged ones come in."""
    moves = read_table(spark, f"{run}/moves").orderBy("step", "source")
    for move in moves.toLocalIterator():
        move_file(spark, move.source, move.target)
    move_file(spark, f"{run}/moves", f"{run}/moves_done")


def finish_compactions(spark: SparkSession, folder: str) -> None:
    """Finish every compaction of a folder that was stopped after its moves had been listed."""
    root = f"{folder.rstrip('/')}/{COMPACTION_FOLDER}"
    for run in child_folders(spark, root):
        if "_SUCCESS" in child_folders(spark, f"{root}/{run}/moves"):
            _apply_moves(spark, f"{root}/{run}")


def compact_folder(spark: SparkSession, data_dir: str, file_bytes: int = layout.COMPACT_FILE_BYTES) -> DataFrame:
    """Merge the small Parquet files in a folder and below it; return the plan (see ``plan_compaction``).

    Files stay in their own folder, so the partitions of a table stay as they are.  The merged files are first
    written aside.  Then the moves that bring them in and take the replaced files out are listed in a table,
    and only then carried out.  A run stopped before the list is complete has changed nothing; one stopped
    later is finished by the next run, before it plans anew.  While files are moved, readers may miss rows.

    Replaced files are not deleted: they stay under ``_compaction``, which readers skip, until someone who
    no longer needs them removes them.  Empty files are left alone.  All files must have one schema, apart
    from columns that some of them lack.
    """
    folder = data_dir.rstrip("/")
    finish_compactions(spark, folder)
    run = f"{folder}/{COMPACTION_FOLDER}/{uuid.uuid4().hex}"
    listing = layout.list_files(spark, folder, "*.parquet").where("length > 0")
    write_table(plan_compaction(listing, file_bytes), f"{run}/plan", mode="error")
    plan = read_table(spark, f"{run}/plan")
    shared = plan.groupBy("folder", "output_no").agg(F.count("*").alias("files")).where("files > 1")
    shared = shared.withColumn("output", F.concat_ws("-", F.sha1("folder"), "output_no"))
    merged = plan.join(shared, ["folder", "output_no"])
    if merged.isEmpty():
        return plan

    rows = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).option("pathGlobFilter", "*.parquet").parquet(folder)
    name = F.regexp_replace("path", "^file:/+", "file:/")
    own = F.regexp_replace(F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B")), "^file:/+", "file:/")
    rows = rows.withColumn("_path", own).join(merged.select(name.alias("_path"), "output"), "_path").drop("_path")
    write_table(rows.repartition("output"), f"{run}/merged", ("output",), mode="error")

    new = layout.list_files(spark, f"{run}/merged", "*.parquet").select("path", F.regexp_extract("path", r"/output=([^/]+)/", 1).alias("output"))
    target = F.concat("folder", F.lit("/merged-"), "output", F.lit(f"-{run.rpartition('/')[2]}-"), F.regexp_extract("path", "[^/]+$", 0))
    came = new.join(shared, "output").select(F.lit(2).alias("step"), F.col("path").alias("source"), target.alias("target"))
    replaced = F.concat(F.lit(f"{run}/replaced/"), F.col("output"), F.lit("/"), F.regexp_extract("path", "[^/]+$", 0))
    went = merged.select(F.lit(1).alias("step"), F.col("path").alias("source"), replaced.alias("target"))
    write_table(went.union(came), f"{run}/moves", mode="error")
    _apply_moves(spark, run)
    return plan
