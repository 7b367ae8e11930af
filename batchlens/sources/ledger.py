"""The timed-run ledger: a CSV folder of one row per timed write, every column text."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_ts_utc", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("elapsed_sec", T.StringType()),
        T.StructField("output_files", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger CSV folder with every column as text, as the ledger stores it."""
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def append_run_record(
    spark: SparkSession,
    ledger_path: str,
    experiment: str,
    variant: str,
    elapsed_sec: float,
    output_files: int,
    notes: str | None = None,
    started_at: dt.datetime | None = None,
) -> None:
    """Append one run record to the ledger CSV folder at ``ledger_path``.

    The record is a single row built on the driver from values it measured itself.  It gets a folder
    of its own below the ledger, so runs that end together cannot disturb each other.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc)
    row = (
        started.astimezone(dt.timezone.utc).isoformat(),
        experiment,
        variant,
        f"{elapsed_sec:.3f}",
        str(int(output_files)),
        notes,
    )
    (
        spark.createDataFrame([row], LEDGER_SCHEMA)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .csv(f"{ledger_path.rstrip('/')}/{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")
    )
