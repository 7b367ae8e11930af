"""Results worked out by hand from small tables and a short event log, all made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchlens.operators import broadcasts, layout, profile, summarize
from batchlens.operators import eventlog as ops
from batchlens.plans import session, trips
from batchlens.sources.ledger import read_ledger_csv
from batchlens.sources.trips import TRIP_SCHEMA
from tests.fixtures import trip_row
from tests.test_eventlog_rules import APP, PLAIN, START, lines_df, path, task

SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"


def stage(attempt, tasks, reason=None):
    info = {"Stage ID": 0, "Stage Attempt ID": attempt, "Number of Tasks": tasks, "Submission Time": 1200, "Completion Time": 1400}
    return {"Event": "SparkListenerStageCompleted", "Stage Info": info | ({"Failure Reason": reason} if reason else {})}


EVENTS = [
    {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {"spark.app.name": "job-a", "spark.sql.shuffle.partitions": "64"}},
    {"Event": "SparkListenerApplicationStart", "App Name": "job-a", "Timestamp": 1000},
    {"Event": "SparkListenerExecutorAdded", "Timestamp": 1100, "Executor ID": "1", "Executor Info": {"Host": "h1", "Total Cores": 2}},
    {"Event": START, "executionId": 7, "description": "d", "time": 1190, "physicalPlanDescription": PLAIN},
    {"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": 1200, "Stage IDs": [0, 1], "Properties": {"spark.sql.execution.id": "7"}},
    task(0, 0, 1, 0, 0, 1200, 1300, False),
    task(0, 0, 2, 1, 0, 1200, 1250, True, metrics=False),
    task(0, 0, 3, 1, 1, 1300, 1400, False),
    stage(0, 2, "lost"),
    stage(1, 1),
    {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": 1500, "Job Result": {"Result": "JobSucceeded"}},
    {"Event": SQL_END, "executionId": 7, "time": 1600},
    {"Event": "SparkListenerApplicationEnd", "Timestamp": 2100},
]


@pytest.fixture(scope="module")
def log(spark):
    """Every line is there twice, as in a log folder that was taken in twice."""
    return lines_df(spark, [(path(1), n, event) for n, event in enumerate(EVENTS, 1)] * 2)


@pytest.mark.parametrize(
    ("result", "expected"),
    [
        (lambda log: ops.sql_durations(log), (APP, 7, "d", 1190, 1600, 410, 0)),
        (lambda log: ops.host_load(ops.task_ends(log)), (APP, "h1", 3, 1, 250, 100)),
        (lambda log: ops.stage_retries(log), (APP, 0, 2, 1, "lost", 1)),
        (lambda log: ops.job_durations(log), (APP, 0, 1200, 1500, 300, "JobSucceeded", 2, 7)),
        (lambda log: ops.executor_utilization(log), (APP, "1", "h1", 2, 1100, 3, 250, 0.125)),
        (lambda log: ops.spill_hotspots(log), (APP, 0, 0, 3, 0, 10, 20, 0.5)),
        (lambda log: ops.app_variant_costs(log), ("job-a", 1, 1100, 250, 20)),
        (lambda log: ops.execution_shuffle_totals(log), (APP, 7, 2, 3, 6, 20, 10, 1)),
        (lambda log: ops.app_configuration(log).select("app_id", "app_name", "shuffle_partitions", "master"), (APP, "job-a", 64, None)),
    ],
)
def test_event_log_reports(log, result, expected):
    assert [tuple(row) for row in result(log).collect()] == [expected]


def test_only_whole_json_objects_are_events(spark):
    lines = ['{"Event":"A"}', '{"Event":"X"} trailing', '{"Event":"X"}{"Event":"Y"}', '{"Event":"X"},{"Event":"Y"}', '{"Event":"X', "[]", "", '{"Event":"B"} ']
    df = lines_df(spark, [(path(1), n, line) for n, line in enumerate(lines, 1)] + [(path(1), 1, lines[0])])
    assert [tuple(r)[3:] for r in ops.line_check(df).collect()] == [(9, 8, 1, 6, "A", "B")]
    assert sorted(r.line_no for r in ops.malformed_lines(df).collect()) == [2, 3, 4, 5, 6, 7]


def test_claims_leave_out_the_cold_run(spark):
    rows = []
    for name, times in {"join-strategy-auto": [900, 100, 200, 300], "join-strategy-merge": [800, 50, 50, 60]}.items():
        for n, time in enumerate(times):
            app = f"app-{name}-{n}"
            log_path = f"eventlog_v2_{app}/events_1_{app}"
            plan = f"== Physical Plan ==\n{'SortMergeJoin' if 'merge' in name else 'BroadcastHashJoin'} [k]\n"
            events = [
                {"Event": "SparkListenerApplicationStart", "App Name": name, "Timestamp": n * 1000},
                {"Event": START, "executionId": 0, "physicalPlanDescription": plan},
                {"Event": "SparkListenerApplicationEnd", "Timestamp": n * 1000 + time},
            ]
            rows += [(log_path, i, event) for i, event in enumerate(events, 1)]
    found = {(r.before_app, r.after_app): tuple(r)[2:] for r in ops.claim_check(lines_df(spark, rows)).collect()}
    assert len(found) == 5
    assert found["join-strategy-auto", "join-strategy-merge"] == (3, 3, True, True, 0.25, None, None)
    assert found["join-strategy-auto", "join-strategy-broadcast"] == (3, 0, False, None, None, None, None)


def _node(name, *children, metric=None, text=""):
    metrics = [{"name": "data size", "accumulatorId": metric}] if metric else []
    return {"nodeName": name, "simpleString": f"{name} {text}", "children": list(children), "metrics": metrics}


def test_broadcast_sizes(spark):
    logical = (
        "== Optimized Logical Plan ==\nJoin Inner, Statistics(sizeInBytes=9.0 MiB)\n:- Join Inner, Statistics(sizeInBytes=8.0 MiB)\n"
        ":  :- Relation a, Statistics(sizeInBytes=2.0 KiB)\n:  +- Relation b, Statistics(sizeInBytes=7.0 MiB)\n"
        "+- Relation c, Statistics(sizeInBytes=512.0 B, rowCount=3)\n\n== Physical Plan ==\nx"
    )
    inner = _node("BroadcastHashJoin", _node("BroadcastExchange", metric=11), _node("Scan"), text="BuildLeft")
    reused = _node("ReusedExchange", _node("BroadcastExchange", metric=11))
    tree = _node("BroadcastHashJoin", inner, _node("BroadcastExchange", reused, metric=12), text="BuildRight")
    threshold = {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    rows = [
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": threshold},
        {"Event": START, "executionId": 0, "physicalPlanDescription": logical, "sparkPlanInfo": tree, "modifiedConfigs": {}},
        {"Event": "org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates", "executionId": 0, "accumUpdates": [[11, 1500], [9, 1]]},
    ]
    found = broadcasts.broadcast_sizes(lines_df(spark, [(path(1), n, event) for n, event in enumerate(rows, 1)] * 2))
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(11, 2048.0, 1500, 1000, True), (12, 512.0, None, 1000, None)]


def test_trip_reports(spark):
    rows = [
        (*trip_row("2025-01-01 10:00:00", 1, 1, 1, 0, 5)[:2], dt.datetime(2025, 1, 1, 9, 59, 30), *trip_row("2025-01-01 10:00:00", 1, 1, 1, 0, 5)[3:]),
        trip_row("2025-01-01 11:00:00", 1, 1, 1, 0, 7),
        trip_row("2025-01-02 00:00:00", None, 1, 1, 0, -2),
        trip_row(None, 1, 1, 1, 0, None),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert [tuple(r) for r in profile.dropoff_before_pickup(df).collect()] == [("2025-01", 1, 30)]
    revenue = {tuple(r)[:2]: tuple(r)[2:] for r in summarize.daily_key_revenue(df).collect()}
    assert revenue == {(dt.date(2025, 1, 1), 1): (2, 12.0), (dt.date(2025, 1, 2), None): (1, -2.0), (None, 1): (1, None)}
    sample = spark.createDataFrame([(3, "a"), (None, "b"), (1, "d"), (1, "c")], "k int, v string")
    assert [tuple(r) for r in profile.ordered_sample(sample, ("k", "v"), 3).collect()] == [(None, "b"), (1, "c"), (1, "d")]


def test_small_file_folders(spark):
    now = dt.datetime(2025, 1, 1)
    files = [(f"file:/lake/a/part-{i}.parquet", now, 1000) for i in range(3)] + [("file:/lake/b/part-0.parquet", now, 10), ("file:/lake/a/_SUCCESS", now, 0)]
    df = layout.small_file_folders(spark.createDataFrame(files, "path string, modification_time timestamp, length long"))
    row = df.first().asDict()
    assert df.count() == 1
    assert (row["folder"], row["data_files"], row["total_bytes"], row["removable_files"]) == ("file:/lake/a", 3, 3000, 2)


DAILY = "trip_date date, Borough string, Zone string, trip_count long, total_revenue double, avg_fare double, avg_tip double, avg_trip_distance double"


def test_changed_performance(spark):
    day = dt.date(2025, 1, 1)
    old = [(day, "A", "x", 1, 10.0, 1.0, None, 1.0), (day, None, None, 2, 5.0, 1.0, 1.0, 1.0), (day, "A", "gone", 1, 1.0, 1.0, 1.0, 1.0)]
    new = [(day, "A", "x", 1, 10.0 + 1e-12, 1.0, 0.0, 1.0), (day, None, None, 2, 5.0 + 1e-12, 1.0, 1.0, 1.0), (day, "A", "came", 3, 2.0, 1.0, 1.0, 1.0)]
    a, b = (spark.createDataFrame(rows, DAILY) for rows in (old, new))
    found = {r.Zone: tuple(r)[3:6] for r in summarize.changed_performance(a, b).collect()}
    assert found == {"x": ("changed", 1, 1), "gone": ("removed", 1, None), "came": ("added", None, 3)}
    back = {r.Zone: r.change for r in summarize.changed_performance(b, a).collect()}
    assert back == {"x": "changed", "gone": "added", "came": "removed"}
    assert summarize.changed_performance(a, a).count() == 0


def test_zone_month_trend(spark):
    rows = [("2024-12", "A", "x", 5), ("2025-01", "A", "x", 3), ("2025-01", "A", "x", 4), ("2025-01", "A", "y", 7), ("2025-03", "A", "x", 1), ("2025-01", None, None, 2)]
    monthly = spark.createDataFrame(rows, "trip_month string, Borough string, Zone string, trip_count long").withColumn("total_revenue", F.lit(1.0))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in summarize.zone_month_trend(monthly).collect()}
    assert found["2025-01", "A", "x"] == (7, 2.0, 5, 2, 1) and found["2025-01", "A", "y"] == (7, 1.0, None, None, 1)
    assert found["2025-03", "A", "x"] == (1, 1.0, None, None, 1) and found["2025-01", None, None] == (2, 1.0, None, None, 1)


def test_trip_files_of_several_years(spark, tmp_path):
    new = spark.createDataFrame([trip_row("2025-08-01 00:00:00", 5, 1, 1, 1, 3)], TRIP_SCHEMA)
    wide = {c: F.col(c).cast("long") for c in ("VendorID", "PULocationID", "DOLocationID")}
    old = new.withColumns(wide).withColumnRenamed("Airport_fee", "airport_fee").drop("cbd_congestion_fee")
    old.union(old.withColumn("PULocationID", F.lit(3_000_000_000))).write.parquet(str(tmp_path / "in" / "old"))
    new.write.parquet(str(tmp_path / "in" / "new"))
    taken = trips.take_in_trip_years(spark, str(tmp_path / "in" / "*"), str(tmp_path / "misfits"))
    assert taken.schema == TRIP_SCHEMA and taken.exceptAll(new.union(new)).count() == 0 and taken.count() == 2
    assert [r.PULocationID for r in spark.read.parquet(str(tmp_path / "misfits")).collect()] == [3_000_000_000]


def test_benchmark_sessions_share_a_ledger(spark, sf01, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = session.benchmark_session(spark, sf01, runs=1, small_files=6, ledger=ledger).collect()
    second = session.benchmark_session(spark, sf01, runs=1, small_files=6, ledger=ledger).collect()
    assert len(first) == 4 and len(second) == 8 == read_ledger_csv(spark, ledger).count()
    rows = {(r.variant, r.run_no): r for r in second}
    assert rows["small", 2].output_files == 6 and rows["small", 1].output_rows == rows["compact", 2].output_rows
    assert rows["baseline", 1].output_rows == rows["optimized", 1].output_rows > 0
    assert all(r.elapsed_sec > 0 for r in second)
