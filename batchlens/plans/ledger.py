"""Run-ledger jobs over the ``run_ledger`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import ledger as ops
from batchlens.operators import resampling
from batchlens.plans import tables
from batchlens.plans.publish import timed_write
from batchlens.workspace import new_work_dir


def benchmark_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, variant and UTC day: the cold first run apart from the warm repeats."""
    return ops.run_summary(tables.table(spark, data_dir, "run_ledger"))


def benchmark_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-run median per variant and its ratio to the experiment's fastest variant."""
    return ops.variant_comparison(tables.table(spark, data_dir, "run_ledger"))


def benchmark_ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue counts of the ledger; rows with issues other than repetition are quarantined first."""
    ledger = tables.table(spark, data_dir, "run_ledger")
    work = new_work_dir(spark, "benchmark_ledger_validation")
    timed_write(ops.ledger_quarantine(ledger), f"{work}/quarantine", "run_ledger", "quarantine")
    return ops.ledger_validation(ledger)


def variant_time_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratio of the warm run times of each two variants, with its 95% range under resampling."""
    return resampling.variant_time_confidence(tables.table(spark, data_dir, "run_ledger"))
