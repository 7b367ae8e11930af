"""Reading event-log files: a zstd round trip of the log table, and a real log written by Spark."""

from __future__ import annotations

import subprocess
import sys
import textwrap
from collections import defaultdict
from pathlib import Path

import pytest
import zstandard

from batchlens.operators import eventlog as ops
from batchlens.plans import tables
from batchlens.sources.eventlog import read_log_files
from tests.helpers import assert_same_rows, rows_of_spark


def test_zstd_files_read_back_as_the_line_table(spark, sf01, tmp_path):
    lines = tables.table(spark, sf01, "spark_event_log").distinct()
    by_file = defaultdict(dict)
    for r in lines.collect():
        by_file[r.log_path][r.line_no] = r.line
    for log_path, numbered in by_file.items():
        path = tmp_path / log_path
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "\n".join(numbered[i] for i in sorted(numbered)) + "\n"
        path.write_bytes(zstandard.ZstdCompressor().compress(text.encode("utf-8")))
    read = read_log_files(spark, str(tmp_path))
    assert_same_rows(rows_of_spark(read), rows_of_spark(lines), "zstd round trip")
    assert_same_rows(rows_of_spark(ops.stage_metrics(read)), rows_of_spark(ops.stage_metrics(lines)), "stage metrics")


JOB = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").appName("eventlog-probe")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1])
             .config("spark.eventLog.rolling.enabled", "true")
             .config("spark.eventLog.compress", "true")
             .config("spark.eventLog.compression.codec", "zstd")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.sql.autoBroadcastJoinThreshold", "-1")
             .getOrCreate())
    a = spark.range(20000).withColumn("k", F.col("id") % 97)
    b = spark.range(97).withColumnRenamed("id", "k")
    a.join(b, "k").groupBy("k").count().collect()
    spark.stop()
    """
)


@pytest.fixture(scope="module")
def real_log(tmp_path_factory):
    folder = tmp_path_factory.mktemp("eventlogs")
    script = folder / "job.py"
    script.write_text(JOB)
    subprocess.run([sys.executable, str(script), str(folder)], check=True, timeout=600, capture_output=True)
    return folder


def test_real_event_log(spark, real_log):
    logs = [str(p) for p in Path(real_log).glob("eventlog_v2_*")]
    assert logs, "Spark wrote no rolled event log"
    lines = read_log_files(spark, *logs)
    app = ops.application_summary(lines).collect()
    assert len(app) == 1 and app[0].complete and app[0].app_name == "eventlog-probe" and app[0].tasks > 0
    stages = ops.stage_metrics(lines).collect()
    assert stages and all(s.task_count == s.num_tasks for s in stages if s.task_count)
    audit = ops.plan_audit(lines).collect()
    joins = {j for r in audit for j in r.join_types}
    assert "SortMergeJoin" in joins
    totals = ops.execution_shuffle_totals(lines).collect()
    assert any(r.shuffle_write_bytes > 0 and r.planned_shuffles >= 1 for r in totals)
