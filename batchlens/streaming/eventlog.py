"""Streaming stage metrics over arriving event-log line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.operators.eventlog import STAGE_METRIC_COLUMNS, stage_events, stage_state
from batchlens.sources.eventlog import LOG_LINE_SCHEMA, file_lines
from batchlens.streaming.changelog import arriving_files, compact, current_view, start_changelog

STAGE_KEYS = ("app_id", "stage_id", "stage_attempt")


def arriving_log_lines(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, raw_files: bool = False
) -> DataFrame:
    """Log lines arriving in ``landing`` as a stream of (log_path, line_no, line) rows.

    With ``raw_files`` the landing folder receives event-log files themselves
    (``eventlog_v2_<app id>/events_<n>_<app id>[.zstd]``), read whole and split into lines as they arrive;
    otherwise it receives Parquet files of the line table.
    """
    if raw_files:
        files = arriving_files(spark, max_files_per_trigger)
        return file_lines(files.text(f"{landing.rstrip('/')}/eventlog_v2_*/events_*", wholetext=True))
    return arriving_files(spark, max_files_per_trigger).schema(LOG_LINE_SCHEMA).parquet(landing)


def start_stage_metrics(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    raw_files: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the streaming stage metrics over log lines landing in ``landing`` (see ``arriving_log_lines``).

    Stage-completed and task-end events are de-duplicated on (log_path, line_no) in the state store,
    so a re-delivered file or a replayed batch never counts an event twice, and then combined per
    stage attempt.  A stage's row uses all its task events whenever they arrive, before or after
    its stage-completed event.  The de-duplication state holds one small entry per event seen.
    """
    events = stage_events(arriving_log_lines(spark, landing, max_files_per_trigger, raw_files))
    agg = stage_state(events)
    return start_changelog(agg, "stage_metrics", target, checkpoint, STAGE_KEYS, _STATE_COLUMNS, available_now, interval)


_STATE_COLUMNS = (*STAGE_KEYS, "_stage_events", *[c for c in STAGE_METRIC_COLUMNS if c not in STAGE_KEYS])


def stage_metrics_view(spark: SparkSession, target: str, snapshots: str | None = None) -> DataFrame:
    """Current stage metrics: stage attempts whose stage-completed event has arrived."""
    view = current_view(spark, target, STAGE_KEYS, _STATE_COLUMNS, snapshots)
    return view.where(F.col("_stage_events") > 0).select(*STAGE_METRIC_COLUMNS)


def compact_stage_metrics(spark: SparkSession, target: str, snapshots: str) -> int:
    """Snapshot the current stage state so readers can skip the older changelog batches."""
    return compact(spark, target, STAGE_KEYS, _STATE_COLUMNS, snapshots)
