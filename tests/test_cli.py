"""The job runner lists and runs jobs by name."""

from __future__ import annotations

from batchlens.__main__ import jobs, main


def test_run_job_to_parquet(spark, sf01, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["pickup_zone_counts", sf01, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_settings_reach_the_job(spark, sf01, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "prepared_trips_small_files files=200" in capsys.readouterr().out
    assert main(["prepared_trips_rebalanced", sf01, "--set", "partitions=3", "--out", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).first().partitions == 3
