"""Event-log jobs over the ``spark_event_log`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import broadcasts, concurrency
from batchlens.operators import eventlog as ops
from batchlens.plans import tables
from batchlens.plans.publish import read_back, timed_write
from batchlens.workspace import new_work_dir


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-log line table (log_path, line_no, line)."""
    return tables.table(spark, data_dir, "spark_event_log")


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stage attempt: duration, tasks, task times, shuffle and spill."""
    return ops.stage_metrics(_log_lines(spark, data_dir))


def sql_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SQL execution: join operators and shuffles of the final physical plan."""
    return ops.plan_audit(_log_lines(spark, data_dir))


def adaptive_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SQL execution with adaptive updates: initial and final join operators."""
    return ops.adaptive_join_changes(_log_lines(spark, data_dir))


def failed_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed task attempts and whether a later attempt succeeded."""
    return ops.failed_tasks(ops.task_ends(_log_lines(spark, data_dir)))


def stage_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages with retries or failed attempts."""
    return ops.stage_retries(_log_lines(spark, data_dir))


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per application."""
    return ops.application_summary(_log_lines(spark, data_dir))


def event_log_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file line check; malformed lines are quarantined to a table first."""
    lines = _log_lines(spark, data_dir)
    work = new_work_dir(spark, "event_log_line_check")
    timed_write(ops.malformed_lines(lines), f"{work}/malformed_lines", "event_log", "quarantine")
    return ops.line_check(lines)


def task_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task-end event as a typed row, written as a table and returned read back."""
    work = new_work_dir(spark, "task_end_records")
    rows = ops.task_ends(_log_lines(spark, data_dir)).select(*ops.TASK_END_COLUMNS)
    record = timed_write(rows, f"{work}/task_end_records", "event_log", "task_ends")
    return read_back(spark, f"{work}/task_end_records", ops.TASK_END_COLUMNS, record.schema)


def sql_execution_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SQL execution: description, start, end, wall time, adaptive updates."""
    return ops.sql_durations(_log_lines(spark, data_dir))


def host_task_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and executor host: tasks, failures, busy and longest task time."""
    return ops.host_load(ops.task_ends(_log_lines(spark, data_dir)))


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage attempt: straggler statistics and the slowest task."""
    return ops.task_skew(ops.task_ends(_log_lines(spark, data_dir)))


def execution_shuffle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SQL execution: incurred stages, tasks, shuffle and spill beside planned shuffles."""
    return ops.execution_shuffle_totals(_log_lines(spark, data_dir))


def app_variant_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application name: median duration, task time and shuffle of complete applications."""
    return ops.app_variant_costs(_log_lines(spark, data_dir))


def stage_spill_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage attempts that spilled to disk, beside their shuffle write."""
    return ops.spill_hotspots(_log_lines(spark, data_dir))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and job: submission, completion, wall time, result, stage count, SQL execution."""
    return ops.job_durations(_log_lines(spark, data_dir))


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and executor: host, cores, tasks, busy time and busy share of its core time."""
    return ops.executor_utilization(_log_lines(spark, data_dir))


def app_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the Spark properties that shape its plans and resources."""
    return ops.app_configuration(_log_lines(spark, data_dir))


def optimization_claim_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claimed improvement: enough warm runs, changed joins, and ratios of duration, task time and shuffle."""
    return ops.claim_check(_log_lines(spark, data_dir))


def broadcast_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcast of each SQL execution's final plan: estimated and actual size beside the size limit."""
    return broadcasts.broadcast_sizes(tables.table(spark, data_dir, "plan_event_log"))


def application_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete application: the most tasks running at once, and the time in which none ran."""
    return concurrency.application_concurrency(_log_lines(spark, data_dir))
