"""Facts that a job reports beside its result, kept as a small table per run."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from batchlens.workspace import work_root

REPORT_SCHEMA = "job string, run string, fact string, value string"


def _folder(spark: SparkSession, job: str) -> str:
    return f"{work_root(spark)}/batchlens/reports/{job}"


def save_report(spark: SparkSession, job: str, **facts: object) -> None:
    """Write one row per fact of this run; values other than text are stored as JSON."""
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    values = {fact: value if isinstance(value, str) else json.dumps(value, default=str) for fact, value in facts.items()}
    rows = spark.createDataFrame([(job, run, *item) for item in values.items()], REPORT_SCHEMA)
    rows.coalesce(1).write.parquet(f"{_folder(spark, job)}/{run}")


def read_reports(spark: SparkSession, job: str) -> DataFrame:
    """The facts of all runs of ``job``; the latest run has the highest ``run``."""
    return spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", True).parquet(_folder(spark, job))
