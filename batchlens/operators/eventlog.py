"""Metrics from Spark event logs: stages, tasks, SQL executions, plans, applications, log files.

All functions take the log-line table (log_path, line_no, line).  Rows sharing (log_path, line_no)
are one event: where a result counts or sums events, the needed fields are extracted first and
only those small rows are de-duplicated; results that only look for a latest or existing event
skip the de-duplication altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.functions.plan_text import plan_summary
from batchlens.functions.stats import lower_median
from batchlens.sources.eventlog import app_id, distinct_events, mentions_any, parse_lines, roll_index

E = "e"


def _f(path: str):
    """Parsed event field; nested names joined with '.' (field names may contain spaces)."""
    col = F.col(E)
    for part in path.split("."):
        col = col.getField(part)
    return col


def _task_duration():
    return _f("Task Info.Finish Time") - _f("Task Info.Launch Time")


def _shuffle_read():
    return _f("Task Metrics.Shuffle Read Metrics.Local Bytes Read") + _f(
        "Task Metrics.Shuffle Read Metrics.Remote Bytes Read"
    )


def _zero(c):
    return F.coalesce(c, F.lit(0)).cast("long")


TASK_FIELDS = ("Stage ID", "Stage Attempt ID", "Task Info", "Task End Reason", "Task Metrics")
PLAN_FIELDS = ("executionId", "physicalPlanDescription")


def task_ends(lines: DataFrame) -> DataFrame:
    """One typed row per task-end event (task attempt), metrics NULL when the event has none."""
    has_metrics = F.col(E).getField("Task Metrics").isNotNull()
    t = distinct_events(
        lines,
        ["SparkListenerTaskEnd"],
        {
            "stage_id": _f("Stage ID"),
            "stage_attempt": _f("Stage Attempt ID"),
            "task_id": _f("Task Info.Task ID"),
            "task_index": _f("Task Info.Index"),
            "task_attempt": _f("Task Info.Attempt"),
            "executor_id": _f("Task Info.Executor ID"),
            "host": _f("Task Info.Host"),
            "launch_ms": _f("Task Info.Launch Time"),
            "finish_ms": _f("Task Info.Finish Time"),
            "failed": _f("Task Info.Failed"),
            "reason": _f("Task End Reason.Reason"),
            "description": _f("Task End Reason.Description"),
            "has_metrics": has_metrics,
            "shuffle_read_bytes": _shuffle_read(),
            "shuffle_write_bytes": _f("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"),
            "memory_spill_bytes": _f("Task Metrics.Memory Bytes Spilled"),
            "disk_spill_bytes": _f("Task Metrics.Disk Bytes Spilled"),
            "input_bytes": _f("Task Metrics.Input Metrics.Bytes Read"),
        },
        TASK_FIELDS,
    )
    return t.withColumn("duration_ms", F.col("finish_ms") - F.col("launch_ms"))


TASK_END_COLUMNS = (
    "app_id", "stage_id", "stage_attempt", "task_id", "task_index", "task_attempt", "executor_id", "host",
    "launch_ms", "finish_ms", "duration_ms", "failed", "reason", "shuffle_read_bytes", "shuffle_write_bytes",
    "memory_spill_bytes", "disk_spill_bytes", "input_bytes",
)


STAGE_METRIC_COLUMNS = (
    "app_id", "stage_id", "stage_attempt", "num_tasks", "duration_ms", "task_count", "failed_tasks",
    "max_task_ms", "median_task_ms", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spill_bytes",
    "disk_spill_bytes",
)


def stage_events(lines: DataFrame) -> DataFrame:
    """De-duplicated stage-completed and task-end events reduced to the fields stage metrics need."""
    ev = distinct_events(
        lines,
        ["SparkListenerTaskEnd", "SparkListenerStageCompleted"],
        {
            "stage_id": F.coalesce(_f("Stage Info.Stage ID"), _f("Stage ID")),
            "stage_attempt": F.coalesce(_f("Stage Info.Stage Attempt ID"), _f("Stage Attempt ID")),
            "num_tasks": _f("Stage Info.Number of Tasks"),
            "duration_ms": _f("Stage Info.Completion Time") - _f("Stage Info.Submission Time"),
            "task_ms": _task_duration(),
            "failed": _f("Task Info.Failed"),
            "read": _shuffle_read(),
            "write": _f("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"),
            "mem_spill": _f("Task Metrics.Memory Bytes Spilled"),
            "disk_spill": _f("Task Metrics.Disk Bytes Spilled"),
        },
        ("Stage Info", "Stage ID", "Stage Attempt ID", "Task Info", "Task Metrics"),
    )
    return ev.withColumn("_is_stage", F.col("event") == "SparkListenerStageCompleted")


def stage_state(ev: DataFrame) -> DataFrame:
    """Per stage attempt: the stage event's task count and duration and the task events' totals.

    ``_stage_events`` counts the stage-completed events seen, so a stage whose task events arrived
    first can be told apart.  Used by both the batch and the streaming stage metrics.
    """
    is_stage, is_task = F.col("_is_stage"), ~F.col("_is_stage")
    return ev.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count_if(is_stage).alias("_stage_events"),
        F.max(F.when(is_stage, F.col("num_tasks"))).alias("num_tasks"),
        F.max(F.when(is_stage, F.col("duration_ms"))).alias("duration_ms"),
        F.count_if(is_task).alias("task_count"),
        F.count_if(is_task & F.coalesce(F.col("failed"), F.lit(False))).alias("failed_tasks"),
        F.max("task_ms").alias("max_task_ms"),
        lower_median("task_ms").cast("long").alias("median_task_ms"),
        _zero(F.sum("read")).alias("shuffle_read_bytes"),
        _zero(F.sum("write")).alias("shuffle_write_bytes"),
        _zero(F.sum("mem_spill")).alias("memory_spill_bytes"),
        _zero(F.sum("disk_spill")).alias("disk_spill_bytes"),
    )


def stage_metrics(lines: DataFrame) -> DataFrame:
    """Per (app, stage, attempt) of a stage-completed event: duration, task counts and times, shuffle, spill.

    Stage and task events are read in one pass and combined by one aggregation keyed by the stage
    attempt (no join): the stage event supplies the task count and duration, the task events the
    rest.  The median task time is the exact lower median.
    """
    agg = stage_state(stage_events(lines))
    return agg.where(F.col("_stage_events") > 0).select(*STAGE_METRIC_COLUMNS)


def _plan_events(lines: DataFrame) -> DataFrame:
    """SQL start and adaptive-update events with the plan summary computed in place (no de-duplication)."""
    names = ("SparkListenerSQLExecutionStart", "SparkListenerSQLAdaptiveExecutionUpdate")
    parsed = parse_lines(lines.where(mentions_any(names)), PLAN_FIELDS).where(F.col("event").isin(*names))
    return parsed.select(
        "app_id",
        _f("executionId").alias("execution_id"),
        (F.col("event") == "SparkListenerSQLExecutionStart").alias("is_start"),
        F.struct("roll_index", "line_no", "log_path").alias("_order"),
        plan_summary(_f("physicalPlanDescription")).alias("plan"),
    )


def plan_audit(lines: DataFrame) -> DataFrame:
    """Per SQL execution: join operators and shuffle count of its final plan (latest start or update)."""
    agg = (
        _plan_events(lines)
        .groupBy("app_id", "execution_id")
        .agg(F.count_if("is_start").alias("_starts"), F.max_by("plan", "_order").alias("p"))
        .where(F.col("_starts") > 0)
    )
    return agg.select(
        "app_id",
        "execution_id",
        F.col("p.is_final").alias("is_final"),
        F.col("p.join_types").alias("join_types"),
        F.col("p.join_count").cast("int").alias("join_count"),
        F.col("p.shuffle_count").cast("int").alias("shuffle_count"),
    )


def adaptive_join_changes(lines: DataFrame) -> DataFrame:
    """Per SQL execution with adaptive updates: join operators of the start and the last update plans."""
    ev = _plan_events(lines)
    agg = ev.groupBy("app_id", "execution_id").agg(
        F.count_distinct(F.when(~F.col("is_start"), F.col("_order"))).alias("updates"),
        F.max_by(F.when(F.col("is_start"), F.col("plan.join_types")), F.when(F.col("is_start"), F.col("_order"))).alias(
            "initial_join_types"
        ),
        F.max_by(
            F.when(~F.col("is_start"), F.col("plan.join_types")), F.when(~F.col("is_start"), F.col("_order"))
        ).alias("final_join_types"),
    )
    return agg.where(F.col("updates") > 0).select(
        "app_id",
        "execution_id",
        F.col("updates").cast("int").alias("updates"),
        "initial_join_types",
        "final_join_types",
        (~F.coalesce(F.col("initial_join_types") == F.col("final_join_types"), F.lit(False))).alias("changed"),
    )


def sql_durations(lines: DataFrame) -> DataFrame:
    """Per SQL execution: description, start and end time, wall time and number of adaptive updates."""
    names = [
        "SparkListenerSQLExecutionStart",
        "SparkListenerSQLExecutionEnd",
        "SparkListenerSQLAdaptiveExecutionUpdate",
    ]
    ev = distinct_events(
        lines,
        names,
        {"execution_id": _f("executionId"), "description": _f("description"), "time": _f("time")},
        ("executionId", "description", "time"),
    )
    is_start = F.col("event") == names[0]
    agg = ev.groupBy("app_id", "execution_id").agg(
        F.count_if(is_start).alias("_starts"),
        F.min_by(F.when(is_start, F.col("description")), F.when(is_start, F.struct("roll_index", "line_no"))).alias(
            "description"
        ),
        F.min(F.when(is_start, F.col("time"))).alias("start_ms"),
        F.max(F.when(F.col("event") == names[1], F.col("time"))).alias("end_ms"),
        F.count_if(F.col("event") == names[2]).cast("int").alias("adaptive_updates"),
    )
    return agg.where(F.col("_starts") > 0).select(
        "app_id", "execution_id", "description", "start_ms", "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), "adaptive_updates",
    )


def failed_tasks(tasks: DataFrame) -> DataFrame:
    """Failed task attempts, with whether a later attempt of the same app, stage and index succeeded.

    The attempts of one task index meet in a window, so the log is read and parsed once.
    """
    failed = F.coalesce(F.col("failed"), F.lit(False))
    attempts = W.partitionBy("app_id", "stage_id", "task_index")
    best = F.max(F.when(~failed, F.col("task_attempt"))).over(attempts)
    return tasks.withColumn("_best_ok", best).where(failed).select(
        "app_id", "stage_id", "stage_attempt", "task_id", "task_index", "task_attempt", "executor_id", "host",
        "reason", "description", "has_metrics",
        F.coalesce(F.col("_best_ok") > F.col("task_attempt"), F.lit(False)).alias("retried_ok"),
    )


def stage_retries(lines: DataFrame) -> DataFrame:
    """Stages with more than one attempt or a failed attempt, with the first failure reason."""
    name = "SparkListenerStageCompleted"
    ev = parse_lines(lines.where(mentions_any([name])), ("Stage Info",)).where(F.col("event") == name).select(
        "app_id",
        _f("Stage Info.Stage ID").alias("stage_id"),
        _f("Stage Info.Stage Attempt ID").alias("attempt"),
        _f("Stage Info.Failure Reason").alias("reason"),
        _f("Stage Info.Number of Tasks").alias("num_tasks"),
    )
    failed = F.col("reason").isNotNull()
    agg = ev.groupBy("app_id", "stage_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.count_distinct(F.when(failed, F.col("attempt"))).cast("int").alias("failed_attempts"),
        F.min_by(F.when(failed, F.col("reason")), F.when(failed, F.col("attempt"))).alias("first_failure_reason"),
        F.max_by("num_tasks", "attempt").alias("last_attempt_tasks"),
    )
    return agg.where((F.col("attempts") >= 2) | (F.col("failed_attempts") > 0))


def ev_is(name: str):
    """True for rows of the event named ``name``."""
    return F.col("event") == name


def application_summary(lines: DataFrame) -> DataFrame:
    """One row per application with a start event: name, times, completeness, work, shuffle, spill, bad lines."""
    parsed = parse_lines(lines, ("App Name", "Timestamp", "executionId", "Task Info", "Task Metrics"))
    ev = parsed.select(
        "log_path", "line_no", "app_id", "event", "is_event",
        _f("App Name").alias("app_name"),
        _f("Timestamp").alias("ts"),
        _f("executionId").alias("execution_id"),
        _f("Task Info.Failed").alias("failed"),
        _f("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written").alias("write"),
        _f("Task Metrics.Disk Bytes Spilled").alias("disk_spill"),
    ).distinct()
    agg = ev.groupBy("app_id").agg(
        F.count_if(ev_is("SparkListenerApplicationStart")).alias("_starts"),
        F.min_by(F.when(ev_is("SparkListenerApplicationStart"), F.col("app_name")),
                 F.when(ev_is("SparkListenerApplicationStart"), F.col("ts"))).alias("app_name"),
        F.min(F.when(ev_is("SparkListenerApplicationStart"), F.col("ts"))).alias("start_ms"),
        F.max(F.when(ev_is("SparkListenerApplicationEnd"), F.col("ts"))).alias("end_ms"),
        F.count_if(ev_is("SparkListenerJobStart")).alias("jobs"),
        F.count_distinct(F.when(ev_is("SparkListenerSQLExecutionStart"), F.col("execution_id"))).alias(
            "sql_executions"
        ),
        F.count_if(ev_is("SparkListenerStageCompleted")).alias("stage_attempts"),
        F.count_if(ev_is("SparkListenerTaskEnd")).alias("tasks"),
        F.count_if(ev_is("SparkListenerTaskEnd") & F.coalesce(F.col("failed"), F.lit(False))).alias("failed_tasks"),
        _zero(F.sum(F.when(ev_is("SparkListenerTaskEnd"), F.col("write")))).alias("shuffle_write_bytes"),
        _zero(F.sum(F.when(ev_is("SparkListenerTaskEnd"), F.col("disk_spill")))).alias("disk_spill_bytes"),
        F.count_if(~F.col("is_event")).alias("malformed_lines"),
    )
    return agg.where(F.col("_starts") > 0).select(
        "app_id", "app_name", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.col("end_ms").isNotNull().alias("complete"), "jobs", "sql_executions", "stage_attempts", "tasks",
        "failed_tasks", "shuffle_write_bytes", "disk_spill_bytes", "malformed_lines",
    )


def line_check(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct lines, repeated rows, malformed lines, first and last event names.

    Rows are first reduced to one per (file, line) with their copy count, then summarized per file.  A line
    delivered both cut off and whole is one valid line.  Only the ``Event`` field is parsed.
    """
    per_line = parse_lines(lines, ()).groupBy("log_path", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("is_event").alias("_valid"), F.max("e.Event").alias("_event")
    )
    valid = F.col("_valid")
    agg = per_line.groupBy("log_path").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("malformed_lines"),
        F.min_by(F.when(valid, F.col("_event")), F.when(valid, F.col("line_no"))).alias("first_event"),
        F.max_by(F.when(valid, F.col("_event")), F.when(valid, F.col("line_no"))).alias("last_event"),
    )
    return agg.select(
        "log_path", app_id().alias("app_id"), roll_index().alias("roll_index"), "rows", "lines",
        (F.col("rows") - F.col("lines")).alias("repeated_rows"), "malformed_lines", "first_event", "last_event",
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The distinct (log_path, line_no, line) rows that are not valid events, for quarantine."""
    return parse_lines(lines, ()).where(~F.col("is_event")).select("log_path", "line_no", "line").distinct()


def host_load(tasks: DataFrame) -> DataFrame:
    """Per (app, executor host): tasks, failures, busy time and longest task."""
    return tasks.groupBy("app_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_tasks"),
        F.sum("duration_ms").alias("busy_ms"),
        F.max("duration_ms").alias("max_task_ms"),
    )


def task_skew(tasks: DataFrame) -> DataFrame:
    """Per stage attempt with two or more task ends: lower-median and longest task, ratio, slowest task."""
    slowest = F.max_by(F.struct("task_id", "host"), F.struct(F.col("duration_ms"), -F.col("task_id")))
    agg = tasks.groupBy("app_id", "stage_id", "stage_attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        lower_median("duration_ms").cast("long").alias("median_task_ms"),
        F.max("duration_ms").alias("max_task_ms"),
        slowest.alias("_slowest"),
    )
    return agg.where(F.col("tasks") >= 2).select(
        "app_id", "stage_id", "stage_attempt", "tasks", "median_task_ms", "max_task_ms",
        F.try_divide(F.col("max_task_ms").cast("double"), F.nullif(F.col("median_task_ms"), F.lit(0)).cast("double"))
        .alias("skew_ratio"),
        F.col("_slowest.task_id").alias("slowest_task_id"),
        F.col("_slowest.host").alias("slowest_host"),
    )


def execution_shuffle_totals(lines: DataFrame) -> DataFrame:
    """Per SQL execution: its stages (through job-start events), their tasks, shuffle and spill, planned shuffles.

    Job and task events come from one parse.  They meet per stage, where the task metrics are summed and
    the executions that used the stage are listed, before the sums go to each execution.
    """
    events = distinct_events(
        lines,
        ["SparkListenerJobStart", "SparkListenerTaskEnd"],
        {
            "stage_ids": F.coalesce(_f("Stage IDs"), F.array(_f("Stage ID"))),
            "exec_prop": _f("Properties").getItem("spark.sql.execution.id"),
            "read": _shuffle_read(),
            "write": _f("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"),
            "spill": _f("Task Metrics.Disk Bytes Spilled"),
            "task_id": _f("Task Info.Task ID"),
        },
        ("Stage IDs", "Properties", *TASK_FIELDS),
    )
    is_task = ev_is("SparkListenerTaskEnd")
    per_stage = (
        events.withColumn("stage_id", F.explode("stage_ids"))
        .groupBy("app_id", "stage_id")
        .agg(
            F.collect_set(F.when(~is_task, F.col("exec_prop").try_cast("long"))).alias("executions"),
            F.count_if(is_task).alias("_tasks"),
            *[F.sum(F.when(is_task, F.col(c))).alias(f"_{c}") for c in ("read", "write", "spill")],
        )
    )
    per_exec = (
        per_stage.withColumn("execution_id", F.explode("executions"))
        .groupBy("app_id", "execution_id")
        .agg(
            F.count(F.lit(1)).alias("stages"),
            F.sum("_tasks").alias("tasks"),
            F.sum("_read").alias("shuffle_read_bytes"),
            F.sum("_write").alias("shuffle_write_bytes"),
            F.sum("_spill").alias("disk_spill_bytes"),
        )
    )
    audit = plan_audit(lines).select("app_id", "execution_id", F.col("shuffle_count").alias("planned_shuffles"))
    sums = ("stages", "tasks", "shuffle_read_bytes", "shuffle_write_bytes", "disk_spill_bytes")
    return audit.join(per_exec, ["app_id", "execution_id"], "left").select(
        "app_id", "execution_id", *[_zero(F.col(c)).alias(c) for c in sums], "planned_shuffles"
    )


def application_costs(lines: DataFrame) -> DataFrame:
    """Per complete application: name, start, duration, task time and shuffle write, from one parse."""
    start, end, task = "SparkListenerApplicationStart", "SparkListenerApplicationEnd", "SparkListenerTaskEnd"
    events = distinct_events(
        lines,
        [start, end, task],
        {
            "app_name": _f("App Name"),
            "ts": _f("Timestamp"),
            "task_id": _f("Task Info.Task ID"),
            "task_ms": _task_duration(),
            "write": _f("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written"),
        },
        ("App Name", "Timestamp", "Task Info", "Task Metrics"),
    )
    costs = events.groupBy("app_id").agg(
        F.min_by(F.when(ev_is(start), F.col("app_name")), F.when(ev_is(start), F.col("ts"))).alias("app_name"),
        F.min(F.when(ev_is(start), F.col("ts"))).alias("start_ms"),
        (F.max(F.when(ev_is(end), F.col("ts"))) - F.min(F.when(ev_is(start), F.col("ts")))).alias("duration_ms"),
        _zero(F.sum("task_ms")).alias("task_ms"),
        _zero(F.sum("write")).alias("shuffle_write_bytes"),
    )
    return costs.where(F.col("duration_ms").isNotNull())


COSTS = ("duration_ms", "task_ms", "shuffle_write_bytes")


def _medians() -> list:
    return [lower_median(c).cast("long").alias(f"median_{c}") for c in COSTS]


def app_variant_costs(lines: DataFrame) -> DataFrame:
    """Per application name over complete applications: count and lower medians of duration, task time, shuffle."""
    return application_costs(lines).groupBy("app_name").agg(F.count(F.lit(1)).alias("apps"), *_medians())


#: Pairs of applications that are said to differ in cost: the one before a change and the one after.
CLAIMS = (
    ("daily-zone-rollup", "daily-zone-rollup-by-month"),
    ("join-strategy-auto", "join-strategy-broadcast"),
    ("join-strategy-auto", "join-strategy-merge"),
    ("small-file-rewrite-small", "small-file-rewrite-compact"),
    ("partition-compare-repartition", "partition-compare-coalesce"),
)


def claim_check(lines: DataFrame, claims=CLAIMS, enough: int = 3) -> DataFrame:
    """Per claimed improvement: warm runs on both sides, whether the joins changed, and ratios of median costs.

    The first complete run of each application name is left out as the cold one.  A ratio is NULL when a
    side has no warm runs or the earlier median is 0.
    """
    run = F.struct("start_ms", "app_id")
    warm = application_costs(lines).withColumn("_first", F.min(run).over(W.partitionBy("app_name"))).where(run != F.col("_first"))
    joins = plan_audit(lines).select("app_id", F.explode("join_types").alias("join")).distinct()
    used = warm.select("app_id", "app_name").join(joins, "app_id").groupBy("app_name")
    used = used.agg(F.array_sort(F.collect_set("join")).alias("joins"))
    stats = warm.groupBy("app_name").agg(F.count(F.lit(1)).alias("runs"), *_medians()).join(used, "app_name", "left")
    facts = F.struct("runs", *[f"median_{c}" for c in COSTS], F.coalesce("joins", F.array().cast("array<string>")).alias("joins"))
    named = stats.select("app_name", facts.alias("facts"))
    pairs = lines.sparkSession.createDataFrame(claims, "before_app string, after_app string")
    for side in ("before", "after"):
        own = named.select(F.col("app_name").alias(f"{side}_app"), F.col("facts").alias(side))
        pairs = pairs.join(own, f"{side}_app", "left")
    runs = {side: _zero(F.col(f"{side}.runs")) for side in ("before", "after")}
    ratios = [
        F.try_divide(F.col(f"after.median_{c}").cast("double"), F.col(f"before.median_{c}").cast("double")).alias(name)
        for c, name in zip(COSTS, ("duration_ratio", "task_ratio", "shuffle_ratio"))
    ]
    return pairs.select(
        "before_app",
        "after_app",
        *[count.alias(f"{side}_runs") for side, count in runs.items()],
        (F.least(*runs.values()) >= enough).alias("enough_runs"),
        (F.col("before.joins") != F.col("after.joins")).alias("joins_changed"),
        *ratios,
    )


def spill_hotspots(lines: DataFrame) -> DataFrame:
    """Stage attempts that spilled to disk, with spill beside shuffle write and their ratio.

    ``disk_spill_to_shuffle_write`` is NULL when the stage wrote no shuffle data.
    """
    m = stage_metrics(lines).where(F.col("disk_spill_bytes") > 0)
    return m.select(
        "app_id", "stage_id", "stage_attempt", "task_count", "memory_spill_bytes", "disk_spill_bytes",
        "shuffle_write_bytes",
        F.try_divide(F.col("disk_spill_bytes").cast("double"), F.nullif(F.col("shuffle_write_bytes"), F.lit(0)).cast("double"))
        .alias("disk_spill_to_shuffle_write"),
    )


def job_durations(lines: DataFrame) -> DataFrame:
    """Per (app, job) of a job-start event: submission, completion, wall time, result, stages, SQL execution.

    Start and end events are combined by one aggregation keyed by the job; a job whose end event
    never arrived keeps NULL completion, duration and result.
    """
    names = ["SparkListenerJobStart", "SparkListenerJobEnd"]
    ev = distinct_events(
        lines,
        names,
        {
            "job_id": _f("Job ID"),
            "submitted": _f("Submission Time"),
            "completed": _f("Completion Time"),
            "result": _f("Job Result.Result"),
            "stages": F.size(_f("Stage IDs")),
            "exec_prop": _f("Properties").getItem("spark.sql.execution.id"),
        },
        ("Job ID", "Submission Time", "Completion Time", "Job Result", "Stage IDs", "Properties"),
    )
    is_start, is_end = ev_is(names[0]), ev_is(names[1])
    agg = ev.groupBy("app_id", "job_id").agg(
        F.count_if(is_start).alias("_starts"),
        F.min(F.when(is_start, F.col("submitted"))).alias("submission_ms"),
        F.max(F.when(is_end, F.col("completed"))).alias("completion_ms"),
        F.max_by(F.when(is_end, F.col("result")), F.when(is_end, F.col("completed"))).alias("result"),
        F.max(F.when(is_start, F.col("stages"))).alias("stages"),
        F.max(F.when(is_start, F.col("exec_prop").try_cast("long"))).alias("execution_id"),
    )
    return agg.where(F.col("_starts") > 0).select(
        "app_id", "job_id", "submission_ms", "completion_ms",
        (F.col("completion_ms") - F.col("submission_ms")).alias("duration_ms"), "result",
        F.col("stages").cast("int").alias("stages"), "execution_id",
    )


def executor_utilization(lines: DataFrame) -> DataFrame:
    """Per (app, executor) of an executor-added event: host, cores, tasks, busy time and busy share.

    ``busy_share`` is the summed task time over the executor's core time from its addition to the
    application end, NULL when the application has no end event or the span is empty.  One aggregation per
    executor takes all events; the end of the application, which names no executor, then reaches the
    application's executors through a window.
    """
    names = ["SparkListenerExecutorAdded", "SparkListenerTaskEnd", "SparkListenerApplicationEnd"]
    ev = distinct_events(
        lines,
        names,
        {
            "executor_id": F.coalesce(_f("Executor ID"), _f("Task Info.Executor ID")),
            "host": _f("Executor Info.Host"),
            "cores": _f("Executor Info.Total Cores"),
            "ts": _f("Timestamp"),
            "task_ms": _task_duration(),
        },
        ("Executor ID", "Executor Info", "Timestamp", "Task Info"),
    )
    added, task = ev_is(names[0]), ev_is(names[1])
    ended = F.max(F.when(ev_is(names[2]), F.col("ts")))
    out = (
        ev.groupBy("app_id", "executor_id")
        .agg(
            ended.alias("_own_end"),
            F.count_if(added).alias("_added"),
            F.min(F.when(added, F.col("ts"))).alias("added_ms"),
            F.min_by(F.when(added, F.col("host")), F.when(added, F.col("ts"))).alias("host"),
            F.min_by(F.when(added, F.col("cores")), F.when(added, F.col("ts"))).alias("cores"),
            F.count_if(task).alias("tasks"),
            _zero(F.sum(F.when(task, F.col("task_ms")))).alias("busy_ms"),
        )
        .withColumn("_end", F.max("_own_end").over(W.partitionBy("app_id")))
        .where(F.col("_added") > 0)
    )
    span = (F.col("_end") - F.col("added_ms")) * F.col("cores")
    return out.select(
        "app_id", "executor_id", "host", "cores", "added_ms", "tasks", "busy_ms",
        F.try_divide(F.col("busy_ms").cast("double"), F.when(span > 0, span.cast("double"))).alias("busy_share"),
    )


# Spark properties that shape physical plans and resources, reported per application.
CONFIG_PROPERTIES = {
    "app_name": "spark.app.name",
    "master": "spark.master",
    "adaptive_enabled": "spark.sql.adaptive.enabled",
    "shuffle_partitions": "spark.sql.shuffle.partitions",
    "broadcast_threshold": "spark.sql.autoBroadcastJoinThreshold",
    "executor_memory": "spark.executor.memory",
    "driver_memory": "spark.driver.memory",
    "session_time_zone": "spark.sql.session.timeZone",
}


def app_configuration(lines: DataFrame) -> DataFrame:
    """Per application: the plan- and resource-shaping Spark properties of its latest environment update.

    Properties are returned as logged text, except ``shuffle_partitions`` as a number (NULL when absent
    or not numeric); a property the application did not set is NULL.
    """
    parsed = parse_lines(lines.where(mentions_any(["SparkListenerEnvironmentUpdate"])), ("Spark Properties",)).where(
        F.col("event") == "SparkListenerEnvironmentUpdate"
    )
    props = parsed.select(
        "app_id",
        F.struct("roll_index", "line_no", "log_path").alias("_order"),
        F.struct(*[_f("Spark Properties").getItem(k).alias(n) for n, k in CONFIG_PROPERTIES.items()]).alias("p"),
    )
    latest = props.groupBy("app_id").agg(F.max_by("p", "_order").alias("p"))
    cols = [F.col(f"p.{n}").alias(n) for n in CONFIG_PROPERTIES]
    return latest.select("app_id", *cols).withColumn(
        "shuffle_partitions", F.col("shuffle_partitions").try_cast("int")
    )
