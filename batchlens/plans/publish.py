"""Timed publishing of job results: write, count the files, and record the run in the ledger."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchlens.sources.ledger import append_run_record
from batchlens.sources.tables import count_data_files, read_table, write_table

log = logging.getLogger("batchlens")


@dataclass(frozen=True)
class RunRecord:
    """What one timed write measured."""

    experiment: str
    variant: str
    elapsed_sec: float
    output_files: int
    target: str
    schema: StructType


def timed_write(
    df: DataFrame,
    target: str,
    experiment: str,
    variant: str,
    ledger_path: str | None = None,
    partition_by: Sequence[str] = (),
    count_rows: bool = False,
) -> RunRecord:
    """Write ``df`` to ``target`` (replacing it), time the write, and append a ledger record.

    With ``count_rows`` the rows are read back and counted into the record's notes.

    The timer covers only the write action, not planning of the inputs, as a run ledger should.
    """
    spark = df.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.perf_counter()
    write_table(df, target, partition_by)
    elapsed = time.perf_counter() - t0
    files = count_data_files(spark, target)
    record = RunRecord(experiment, variant, elapsed, files, target, df.schema)
    log.info("%s/%s wrote %d files to %s in %.3f s", experiment, variant, files, target, elapsed)
    notes = f"output_rows={spark.read.schema(df.schema).parquet(target).count()}" if count_rows else None
    if ledger_path:
        append_run_record(spark, ledger_path, experiment, variant, elapsed, files, notes, started)
    return record


def read_back(spark: SparkSession, target: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """The published table read back, columns in ``columns`` order.

    Give the written DataFrame's ``schema`` (partition columns included) to skip footer inference.
    """
    return read_table(spark, target, schema).select(*columns)
