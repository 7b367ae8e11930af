"""Jobs that quarantine rows write them as tables beside their results."""

from __future__ import annotations

from pathlib import Path

from batchlens.plans import eventlog, ledger, tables, trips
from batchlens.workspace import work_root


def latest_run(spark, name) -> Path:
    root = work_root(spark)
    base = Path(root[len("file:"):] if root.startswith("file:") else root) / "batchlens" / name
    return max(base.iterdir(), key=lambda p: p.stat().st_mtime)


def test_trip_rejects_are_quarantined_next_to_clean_trips(spark, sf01):
    rejects = trips.trip_rejects(spark, sf01)
    run = latest_run(spark, "trip_rejects")
    clean = spark.read.parquet(str(run / "clean_trips"))
    quarantine = spark.read.parquet(str(run / "trip_rejects"))
    total = tables.trips(spark, sf01).count()
    assert clean.count() + quarantine.count() == total
    assert rejects.count() == quarantine.count() and "reject_reason" in quarantine.columns


def test_malformed_log_lines_are_quarantined(spark, root):
    check = eventlog.event_log_line_check(spark, str(root / "sf0.1"))
    run = latest_run(spark, "event_log_line_check")
    bad = spark.read.parquet(str(run / "malformed_lines"))
    assert bad.columns == ["log_path", "line_no", "line"]
    assert bad.count() == sum(r.malformed_lines for r in check.collect()) > 0


def test_ledger_rows_with_issues_are_quarantined(spark, root):
    data_dir = str(root / "sf0.1")
    counts = {r.issue: r.rows for r in ledger.benchmark_ledger_validation(spark, data_dir).collect()}
    run = latest_run(spark, "benchmark_ledger_validation")
    bad = spark.read.parquet(str(run / "quarantine"))
    assert "issues" in bad.columns and bad.count() >= counts["header_row"] > 0
