"""Every job with reference SQL agrees with DuckDB on a small folder of hand-built, awkward tables.

All rows are made up for the test: NaN and NULL amounts, repeated rows, stray dates, dropoffs before
pickups, repeated and padded zone ids, uncommitted files, malformed and repeated log lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from batchlens.plans import eventlog, layout, ledger, profiles, trips
from batchlens.plans.sql import reference_sql
from batchlens.sources.ledger import LEDGER_SCHEMA
from tests.fixtures import EDGE_TRIPS, NAN, ZONE_SCHEMA, trip_row
from tests.helpers import assert_matches_sql, duck
from tests.test_eventlog_rules import ADAPTIVE_FINAL, ADAPTIVE_INITIAL, PLAIN, START, UPDATE, lines_df, path, task
from tests.test_ledger import ROWS as LEDGER_ROWS

MODULES = (trips, profiles, layout, eventlog, ledger)
SQL = reference_sql()


def _with_dropoff(row, dropoff):
    values = list(row)
    values[2] = dropoff
    return tuple(values)


def edge_trip_rows():
    rows = list(EDGE_TRIPS)
    rows += [EDGE_TRIPS[0], EDGE_TRIPS[0], EDGE_TRIPS[8]]
    rows += [trip_row("2025-03-01 00:00:00", 4, NAN, 1, 1, NAN), trip_row("2025-03-01 00:00:00", 4, NAN, 1, 1, NAN)]
    rows += [trip_row("2026-01-01 00:04:00", 2, 1, 1, 1, 1, dropoff_zone=3)]
    rows.append(_with_dropoff(trip_row("2025-03-02 10:00:00", 3, 1, 1, 1, 1), dt.datetime(2025, 3, 2, 9, 0)))
    return rows


EDGE_ZONE_ROWS = [
    (1, "North", "Alpha", "Core"),
    (2, "North", "Alpha", "Core"),
    (3, "South", "Beta", "Outer"),
    (3, "South", "Beta Two", "Outer"),
    (4, " South", "Gamma ", None),
    (264, "Unknown", None, "N/A"),
    (265, "N/A", "Outside", "N/A"),
]

STORAGE_ROWS = [
    ("file:/lake/raw/trips/yellow_2025-01.parquet", 5_000_000),
    ("file:/lake/raw/trips/yellow_2025-02.parquet", 4_000_000),
    ("file:/lake/raw/trips/_SUCCESS", 0),
    ("file:/lake/curated/daily/trip_month=2025-01/part-0.parquet", 1_000),
    ("file:/lake/curated/daily/trip_month=2025-01/.part-0.parquet.crc", 12),
    ("file:/lake/curated/daily/trip_month=2009-01/part-0.parquet", 0),
    ("file:/lake/prepared/small/_temporary/0/task_1/part-9.parquet", 300),
    ("file:/lake/prepared/small/_temporary/0/task_2/part-8.parquet", 200),
    ("file:/lake/prepared/small/part-1.parquet", 2_000_000),
    ("file:/lake/prepared/small/part-2.parquet", 100),
    ("file:/lake/prepared/small/part-3.parquet", 100),
    ("file:/lake/logs/eventlog_v2_app-1/events_1_app-1.zstd", 9_000),
]


def edge_log_rows():
    stage = {"Event": "SparkListenerStageCompleted",
             "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0, "Number of Tasks": 2, "Submission Time": 100,
                            "Completion Time": 400, "Failure Reason": "fetch failed"}}
    retry = {"Event": "SparkListenerStageCompleted",
             "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 1, "Number of Tasks": 1, "Submission Time": 500,
                            "Completion Time": 600}}
    job = {"Event": "SparkListenerJobStart", "Job ID": 0, "Submission Time": 90, "Stage IDs": [0, 1],
           "Properties": {"spark.sql.execution.id": "0"}}
    job_end = {"Event": "SparkListenerJobEnd", "Job ID": 0, "Completion Time": 700, "Job Result": {"Result": "JobSucceeded"}}
    return [
        (path(1), 1, {"Event": "SparkListenerApplicationStart", "App Name": "daily-zone", "App ID": "x", "Timestamp": 50}),
        (path(1), 2, {"Event": START, "executionId": 0, "description": "daily", "physicalPlanDescription": ADAPTIVE_INITIAL, "time": 80}),
        (path(1), 3, job),
        (path(1), 4, task(0, 0, 1, 0, 0, 100, 110, False)),
        (path(1), 5, task(0, 0, 2, 1, 0, 100, 200, True, metrics=False)),
        (path(1), 5, task(0, 0, 2, 1, 0, 100, 200, True, metrics=False)),
        (path(1), 6, stage),
        (path(1), 7, task(0, 1, 3, 1, 1, 510, 590, False, host="h2")),
        (path(1), 8, retry),
        (path(2), 1, {"Event": UPDATE, "executionId": 0, "physicalPlanDescription": ADAPTIVE_FINAL}),
        (path(2), 2, {"Event": START, "executionId": 1, "description": "plain", "physicalPlanDescription": PLAIN, "time": 650}),
        (path(2), 3, job_end),
        (path(2), 4, {"Event": "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd", "executionId": 0, "time": 690}),
        (path(2), 5, {"Event": "SparkListenerApplicationEnd", "Timestamp": 800}),
        (path(2), 6, '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Att'),
        (path(2), 7, '["not", "an", "object"]'),
        (path(2), 8, '{"no_event": true}'),
    ]


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    from batchlens.sources.trips import TRIP_SCHEMA

    folder = tmp_path_factory.mktemp("edge")
    spark.createDataFrame(edge_trip_rows(), TRIP_SCHEMA).coalesce(1).write.parquet(str(folder / "trip_records.parquet"))
    spark.createDataFrame(EDGE_ZONE_ROWS, ZONE_SCHEMA).coalesce(1).write.parquet(str(folder / "zone_lookup.parquet"))
    mtime = dt.datetime(2025, 6, 1, 12, 0)
    spark.createDataFrame([(p, mtime, n) for p, n in STORAGE_ROWS], "path string, modification_time timestamp_ntz, length long").coalesce(
        1
    ).write.parquet(str(folder / "storage_files.parquet"))
    lines_df(spark, edge_log_rows()).coalesce(1).write.parquet(str(folder / "spark_event_log.parquet"))
    lines_df(spark, edge_log_rows()).coalesce(1).write.parquet(str(folder / "plan_event_log.parquet"))
    spark.createDataFrame(LEDGER_ROWS, LEDGER_SCHEMA).coalesce(1).write.parquet(str(folder / "run_ledger.parquet"))
    return str(folder)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_edge_folder_matches_reference_sql(spark, edge_dir, name):
    assert_matches_sql(job(name)(spark, edge_dir), duck(edge_dir), SQL[name], name)


def _runnable_jobs():
    from batchlens.__main__ import jobs

    return sorted(jobs())


@pytest.mark.parametrize("name", _runnable_jobs())
def test_every_job_runs_on_awkward_tables(spark, edge_dir, name):
    from batchlens.__main__ import jobs

    df = jobs()[name](spark, edge_dir)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
