"""Run-ledger reports on a small hand-built ledger (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from batchlens.operators import ledger
from batchlens.sources.ledger import LEDGER_SCHEMA, append_run_record, read_ledger_csv

ROWS = [
    ("run_ts_utc", "experiment", "variant", "elapsed_sec", "output_files", "notes"),
    ("2025-01-01T10:00:00.000000+00:00", "join", "auto", "30.000", "4", "cold"),
    ("2025-01-01T10:05:00.000000+00:00", "join", "auto", "20.000", "4", None),
    ("2025-01-01T10:05:00.000000+00:00", "join", "auto", "20.000", "4", None),
    ("2025-01-01T10:10:00.000000+00:00", "join", "auto", "22.000", "4", "a, \"quoted\" note"),
    ("2025-01-02T01:00:00.000000+02:00", "join", "auto", "25.000", "7", None),
    ("2025-01-01T11:00:00.000000+00:00", "join", "broadcast", "15.000", "2", None),
    ("2025-01-01T11:01:00.000000+00:00", "join", "broadcast", "10.000", "2", None),
    ("2025-01-01T11:02:00.000000+00:00", "join", "broadcast", "11.000", "3", None),
    ("2025-01-01T12:00:00.000000+00:00", "join", "shuffle", None, "3", None),
    ("2025-01-01T12:01:00.000000+00:00", "join", "shuffle", "12,5", "3", None),
    ("2025-01-01 12:02:00", "join", "shuffle", "9.000", "3", None),
]


@pytest.fixture()
def runs(spark):
    return spark.createDataFrame(ROWS, LEDGER_SCHEMA)


def test_run_summary_series(runs):
    got = {(r.variant, r.run_date): r for r in ledger.run_summary(runs).collect()}
    auto = got[("auto", dt.date(2025, 1, 1))]
    assert (auto.runs, auto.first_run_sec, auto.later_runs) == (4, 30.0, 3)
    assert (auto.later_median_sec, auto.later_min_sec, auto.later_max_sec, auto.last_output_files) == (22.0, 20.0, 25.0, 7)
    bc = got[("broadcast", dt.date(2025, 1, 1))]
    assert (bc.runs, bc.first_run_sec, bc.later_median_sec, bc.last_output_files) == (3, 15.0, 10.0, 3)


def test_single_run_series_has_no_warm_runs(spark):
    one = spark.createDataFrame([ROWS[1]], LEDGER_SCHEMA)
    r = ledger.run_summary(one).first()
    assert (r.runs, r.later_runs, r.later_median_sec, r.later_min_sec) == (1, 0, None, None)


def test_variant_comparison(runs):
    got = {r.variant: r for r in ledger.variant_comparison(runs).collect()}
    assert got["broadcast"].median_sec == 10.0 and got["broadcast"].ratio_to_fastest == 1.0
    assert got["auto"].median_sec == 22.0 and got["auto"].ratio_to_fastest == pytest.approx(2.2)


def test_validation_counts(runs):
    got = {r.issue: r.rows for r in ledger.ledger_validation(runs).collect()}
    assert got == {"header_row": 1, "repeated_row": 1, "missing_elapsed": 1, "bad_number": 1, "bad_timestamp": 1}
    quarantined = ledger.ledger_quarantine(runs).collect()
    assert len(quarantined) == 4


def test_append_and_read_back(spark, tmp_path):
    path = str(tmp_path / "ledger")
    append_run_record(spark, path, "daily_zone", "baseline", 1.23456, 12, notes='a, "b"')
    append_run_record(spark, path, "daily_zone", "optimized", 2.0, 3)
    rows = sorted(read_ledger_csv(spark, path).collect(), key=lambda r: r.variant)
    assert [(r.variant, r.elapsed_sec, r.output_files, r.notes) for r in rows] == [
        ("baseline", "1.235", "12", 'a, "b"'),
        ("optimized", "2.000", "3", None),
    ]
    assert ledger.ledger_validation(read_ledger_csv(spark, path)).where("rows > 0").count() == 0


def test_unparsable_times_form_one_series(spark):
    rows = [
        ("yesterday", "join", "auto", "5.000", "1", None),
        ("last week", "join", "auto", "7.000", "1", None),
        ("2025-13-45T00:00:00+00:00", "join", "auto", "9.000", "1", None),
    ]
    r = ledger.run_summary(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    assert len(r) == 1 and r[0].run_date is None
    assert (r[0].runs, r[0].later_runs) == (3, 2)


def test_reference_sql_agrees_on_hand_built_ledger(spark, tmp_path):
    from batchlens.plans import ledger as ledger_jobs
    from batchlens.plans.sql import reference_sql
    from tests.helpers import assert_matches_sql, duck

    rows = ROWS + [
        ("yesterday", "join", "auto", "5.000", "1", None),
        ("last week", "join", "auto", "7.000", "x", None),
    ]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "run_ledger.parquet"))
    sql = reference_sql()
    for name in ("benchmark_run_summary", "benchmark_variant_comparison", "benchmark_ledger_validation"):
        job = getattr(ledger_jobs, name)
        assert_matches_sql(job(spark, str(tmp_path)), duck(tmp_path), sql[name], name)
