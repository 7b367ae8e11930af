"""Event-log rules on hand-built log lines (all events made up for the test)."""

from __future__ import annotations

import json

from batchlens.operators import eventlog as ops
from batchlens.sources.eventlog import LOG_LINE_SCHEMA

APP = "app-20250101000000-0001"
START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
UPDATE = "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"


def path(n):
    return f"eventlog_v2_{APP}/events_{n}_{APP}.zstd"


def plan(body):
    return "== Parsed Logical Plan ==\nx\n== Physical Plan ==\n" + body


ADAPTIVE_INITIAL = plan(
    "AdaptiveSparkPlan isFinalPlan=false\n+- HashAggregate\n   +- Exchange hashpartitioning(k, 8)\n"
    "      +- SortMergeJoin [k], [k], Inner\n         :- Sort\n         :  +- Exchange hashpartitioning(k, 8)\n"
    "         +- Sort\n            +- Exchange hashpartitioning(k, 8)\n"
)
ADAPTIVE_FINAL = plan(
    "AdaptiveSparkPlan isFinalPlan=true\n+- == Final Plan ==\n   *(3) HashAggregate\n"
    "   +- AQEShuffleRead\n      +- ShuffleQueryStage 2\n         +- Exchange hashpartitioning(k, 8)\n"
    "            +- *(2) BroadcastHashJoin [k], [k], Inner, BuildRight\n"
    "+- == Initial Plan ==\n   HashAggregate\n   +- SortMergeJoin [k], [k], Inner\n      :- Exchange x\n      +- Exchange y\n"
)
FORMATTED_CURRENT = plan(
    "AdaptiveSparkPlan (9)\n+- == Current Plan ==\n   * HashAggregate (4)\n   +- * SortMergeJoin Inner (3)\n"
    "      :- ShuffleQueryStage (1)\n      :  +- Exchange (0)\n      +- ReusedExchange (2)\n+- == Initial Plan ==\n"
    "   BroadcastHashJoin (8)\n\n(0) Exchange\nInput [1]\n"
)
PLAIN = plan("*(2) HashAggregate\n+- Exchange SinglePartition\n   +- *(1) BroadcastNestedLoopJoin BuildRight, Cross\n")


def lines_df(spark, rows):
    return spark.createDataFrame([(p, n, json.dumps(e) if isinstance(e, dict) else e) for p, n, e in rows], LOG_LINE_SCHEMA)


def test_final_plan_is_the_latest_across_rolled_files(spark):
    rows = [
        (path(1), 5, {"Event": START, "executionId": 0, "physicalPlanDescription": ADAPTIVE_INITIAL, "time": 1}),
        (path(1), 90, {"Event": UPDATE, "executionId": 0, "physicalPlanDescription": FORMATTED_CURRENT}),
        (path(2), 3, {"Event": UPDATE, "executionId": 0, "physicalPlanDescription": ADAPTIVE_FINAL}),
        (path(2), 3, {"Event": UPDATE, "executionId": 0, "physicalPlanDescription": ADAPTIVE_FINAL}),
        (path(1), 7, {"Event": START, "executionId": 1, "physicalPlanDescription": PLAIN, "time": 2}),
        (path(2), 4, '{"Event":"org.apache.spark.sql.execution.ui.SparkListen'),
    ]
    df = lines_df(spark, rows)
    audit = {r.execution_id: r for r in ops.plan_audit(df).collect()}
    assert (audit[0].is_final, audit[0].join_types, audit[0].join_count, audit[0].shuffle_count) == (
        True, ["BroadcastHashJoin"], 1, 1,
    )
    assert (audit[1].is_final, audit[1].join_types, audit[1].shuffle_count) == (False, ["BroadcastNestedLoopJoin"], 1)
    changes = {r.execution_id: r for r in ops.adaptive_join_changes(df).collect()}
    assert set(changes) == {0}
    c = changes[0]
    assert (c.updates, c.initial_join_types, c.final_join_types, c.changed) == (2, ["SortMergeJoin"], ["BroadcastHashJoin"], True)


def test_formatted_current_plan_reads_bare_codegen_marker(spark):
    df = lines_df(spark, [(path(1), 1, {"Event": START, "executionId": 4, "physicalPlanDescription": FORMATTED_CURRENT})])
    r = ops.plan_audit(df).first()
    assert (r.is_final, r.join_types, r.join_count, r.shuffle_count) == (False, ["SortMergeJoin"], 1, 1)


def task(stage, attempt, tid, index, tattempt, launch, finish, failed, host="h1", metrics=True):
    e = {
        "Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": attempt,
        "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success", "Description": "boom" if failed else None},
        "Task Info": {"Task ID": tid, "Index": index, "Attempt": tattempt, "Launch Time": launch, "Finish Time": finish,
                      "Executor ID": "1", "Host": host, "Failed": failed},
    }
    if metrics:
        e["Task Metrics"] = {"Memory Bytes Spilled": 0, "Disk Bytes Spilled": 5,
                             "Shuffle Read Metrics": {"Local Bytes Read": 1, "Remote Bytes Read": 2},
                             "Shuffle Write Metrics": {"Shuffle Bytes Written": 10}, "Input Metrics": {"Bytes Read": 100}}
    return e


def test_stage_metrics_retries_and_skew(spark):
    stage = {"Event": "SparkListenerStageCompleted",
             "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0, "Number of Tasks": 3, "Submission Time": 100, "Completion Time": 400}}
    rows = [
        (path(1), 1, task(0, 0, 1, 0, 0, 100, 110, False)),
        (path(1), 2, task(0, 0, 2, 1, 0, 100, 200, True, metrics=False)),
        (path(1), 3, task(0, 0, 3, 1, 1, 210, 240, False, host="h2")),
        (path(1), 3, task(0, 0, 3, 1, 1, 210, 240, False, host="h2")),
        (path(1), 4, task(0, 0, 4, 2, 0, 100, 200, False, host="h3")),
        (path(1), 5, stage),
        (path(1), 6, task(1, 0, 5, 0, 0, 300, 305, False)),
    ]
    df = lines_df(spark, rows)
    m = {r.stage_id: r for r in ops.stage_metrics(df).collect()}
    assert set(m) == {0}
    r = m[0]
    assert (r.num_tasks, r.duration_ms, r.task_count, r.failed_tasks, r.max_task_ms, r.median_task_ms) == (3, 300, 4, 1, 100, 30)
    assert (r.shuffle_read_bytes, r.shuffle_write_bytes, r.disk_spill_bytes) == (9, 30, 15)
    failed = ops.failed_tasks(ops.task_ends(df)).collect()
    assert [(f.task_id, f.retried_ok, f.has_metrics, f.description) for f in failed] == [(2, True, False, "boom")]
    skew = {r.stage_id: r for r in ops.task_skew(ops.task_ends(df)).collect()}
    assert (skew[0].tasks, skew[0].median_task_ms, skew[0].max_task_ms, skew[0].slowest_task_id, skew[0].slowest_host) == (4, 30, 100, 2, "h1")
    assert 1 not in skew


def test_lines_with_text_after_the_event_are_not_events(spark):
    event = '{"Event":"SparkListenerLogStart"}'
    bad = [event + tail for tail in ("]", "] junk", "}", "} junk", ",", " junk", "," + event, "]}")] + ["[" + event + "]", "", "1", event[:-1]]
    rows = [(path(1), n, line) for n, line in enumerate([event, f" {event} ", *bad])]
    assert {r.line_no for r in ops.malformed_lines(lines_df(spark, rows)).collect()} == set(range(2, len(rows)))


def test_a_line_delivered_cut_off_and_whole_is_one_valid_line(spark):
    event = '{"Event":"SparkListenerLogStart"}'
    check = ops.line_check(lines_df(spark, [(path(1), 1, event[:9]), (path(1), 1, event), (path(1), 2, event[:5])])).first()
    assert (check.rows, check.lines, check.repeated_rows, check.malformed_lines) == (3, 2, 1, 1)
    assert check.first_event == check.last_event == "SparkListenerLogStart"
