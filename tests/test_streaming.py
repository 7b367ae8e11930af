"""Streaming jobs: results after restarts equal the batch results; re-delivered lines count once."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from batchlens.operators import eventlog as log_ops
from batchlens.operators import profile, summarize
from batchlens.plans import tables
from batchlens.streaming import changelog
from batchlens.streaming import eventlog as stream_log
from batchlens.streaming import trips as stream_trips
from tests.fixtures import EXPECTED_DAILY, trips_df, zones_df
from tests.helpers import assert_same_rows, rows_of_spark


def land(df, folder):
    df.write.mode("append").parquet(folder)


def test_pickup_counts_survive_restarts(spark, sf01, tmp_path):
    trips = tables.trips(spark, sf01)
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    waves = [trips.where(F.col("PULocationID") < 100), trips.where(~(F.col("PULocationID") < 100) | F.col("PULocationID").isNull())]
    for wave in waves:
        land(wave.repartition(2), landing)
        stream_trips.start_pickup_counts(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    stream_trips.start_pickup_counts(spark, landing, target, ckpt).awaitTermination()
    expected = rows_of_spark(profile.key_counts(trips, "PULocationID", "count"))
    assert_same_rows(rows_of_spark(stream_trips.pickup_counts_view(spark, target)), expected, "pickup counts")


def test_daily_rollup_counts_late_rows_in_their_day(spark, tmp_path):
    trips, zones = trips_df(spark), zones_df(spark)
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    late = F.col("tpep_pickup_datetime") < F.lit("2020-01-01").cast("timestamp_ntz")
    land(trips.where(~late | F.col("tpep_pickup_datetime").isNull()), landing)
    stream_trips.start_daily_zone_rollup(spark, landing, zones, target, ckpt).awaitTermination()
    land(trips.where(late), landing)
    stream_trips.start_daily_zone_rollup(spark, landing, zones, target, ckpt).awaitTermination()
    assert_same_rows(rows_of_spark(stream_trips.daily_zone_rollup_view(spark, target)), EXPECTED_DAILY, "rollup")
    batch = summarize.daily_zone_performance(trips, zones)
    assert_same_rows(rows_of_spark(stream_trips.daily_zone_rollup_view(spark, target)), rows_of_spark(batch))


def test_stage_metrics_stream_counts_redelivered_lines_once(spark, sf01, tmp_path):
    lines = tables.table(spark, sf01, "spark_event_log")
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(lines.where(F.col("line_no") > 30), landing)
    stream_log.start_stage_metrics(spark, landing, target, ckpt).awaitTermination()
    land(lines, landing)
    stream_log.start_stage_metrics(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = rows_of_spark(log_ops.stage_metrics(lines))
    assert_same_rows(rows_of_spark(stream_log.stage_metrics_view(spark, target)), expected, "stream stage metrics")


def test_compacted_view_equals_full_view(spark, sf01, tmp_path):
    trips = tables.trips(spark, sf01)
    landing, target, ckpt, snaps = (str(tmp_path / n) for n in ("in", "out", "ckpt", "snap"))
    early = F.coalesce(F.col("tpep_pickup_datetime") < F.lit("2025-05-01").cast("timestamp_ntz"), F.lit(False))
    land(trips.where(early).repartition(2), landing)
    stream_trips.start_pickup_counts(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    first = stream_trips.compact_pickup_counts(spark, target, snaps)
    land(trips.where(~early).repartition(2), landing)
    stream_trips.start_pickup_counts(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = rows_of_spark(profile.key_counts(trips, "PULocationID", "count"))
    assert_same_rows(rows_of_spark(stream_trips.pickup_counts_view(spark, target, snaps)), expected, "after one snapshot")
    second = stream_trips.compact_pickup_counts(spark, target, snaps)
    assert second > first
    assert_same_rows(rows_of_spark(stream_trips.pickup_counts_view(spark, target, snaps)), expected, "after two snapshots")


def test_stage_metrics_stream_over_arriving_zstd_files(spark, sf01, tmp_path):
    import zstandard
    from collections import defaultdict

    lines = tables.table(spark, sf01, "spark_event_log").distinct()
    by_file = defaultdict(dict)
    for r in lines.collect():
        by_file[r.log_path][r.line_no] = r.line
    files = sorted(by_file)
    landing, target, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")

    def drop(names):
        for log_path in names:
            path = landing / log_path
            path.parent.mkdir(parents=True, exist_ok=True)
            numbered = by_file[log_path]
            text = "\n".join(numbered[i] for i in sorted(numbered)) + "\n"
            path.write_bytes(zstandard.ZstdCompressor().compress(text.encode("utf-8")))

    half = len(files) // 2
    drop(files[:half])
    stream_log.start_stage_metrics(spark, str(landing), target, ckpt, raw_files=True).awaitTermination()
    drop(files[half:])
    stream_log.start_stage_metrics(spark, str(landing), target, ckpt, raw_files=True).awaitTermination()
    expected = rows_of_spark(log_ops.stage_metrics(lines))
    assert_same_rows(rows_of_spark(stream_log.stage_metrics_view(spark, target)), expected, "zstd stream")


def test_continuous_trigger_publishes_as_files_arrive(spark, tmp_path):
    trips = trips_df(spark)
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(trips, landing)
    query = stream_trips.start_pickup_counts(spark, landing, target, ckpt, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        land(trips, landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.PULocationID: r["count"] for r in stream_trips.pickup_counts_view(spark, target).collect()}
    expected = {r.PULocationID: 2 * r["count"] for r in profile.key_counts(trips, "PULocationID", "count").collect()}
    assert got == expected


def test_files_with_old_modification_times_count(spark, sf01, tmp_path):
    trips, lines = tables.trips(spark, sf01).limit(100), tables.table(spark, sf01, "spark_event_log")
    log = tmp_path / "raw" / "eventlog_v2_app-1"
    log.mkdir(parents=True)

    def count(kind):
        stream = {
            "trips": lambda: stream_trips.arriving_trips(spark, str(tmp_path / "trips")),
            "lines": lambda: stream_log.arriving_log_lines(spark, str(tmp_path / "lines")),
            "raw": lambda: stream_log.arriving_log_lines(spark, str(tmp_path / "raw"), raw_files=True),
        }[kind]()
        writer = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / f"{kind}-at"))
        writer.format("parquet").option("path", str(tmp_path / f"{kind}-out")).start().awaitTermination()
        return spark.read.parquet(str(tmp_path / f"{kind}-out")).count()

    land(trips, str(tmp_path / "trips"))
    land(lines.limit(50), str(tmp_path / "lines"))
    (log / "events_1_app-1").write_text('{"Event":"A"}\n{"Event":"B"}\n')
    first = {kind: count(kind) for kind in ("trips", "lines", "raw")}
    assert first == {"trips": 100, "lines": 50, "raw": 2}
    known = {path for folder in ("trips", "lines", "raw") for path in (tmp_path / folder).rglob("*")}
    land(trips, str(tmp_path / "trips"))
    land(lines.limit(50), str(tmp_path / "lines"))
    (log / "events_2_app-1").write_text('{"Event":"C"}\n')
    old = time.time() - 10 * 86_400
    for folder in ("trips", "lines", "raw"):
        for path in set((tmp_path / folder).rglob("*")) - known:
            os.utime(path, (old, old))
    assert {kind: count(kind) for kind in first} == {"trips": 200, "lines": 100, "raw": 3}


def test_batches_write_few_files_and_snapshots_follow(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    trips, target = tables.trips(spark, sf01), str(tmp_path / "out")
    land(trips.repartition(5), str(tmp_path / "in"))
    stream_trips.start_pickup_counts(spark, str(tmp_path / "in"), target, str(tmp_path / "at"), max_files_per_trigger=1).awaitTermination()
    batches = list((tmp_path / "out").glob("_batch=*"))
    assert len(batches) == 5 and all(len(list(b.glob("*.parquet"))) <= changelog.FILES_PER_BATCH for b in batches)
    assert sorted(p.name for p in (tmp_path / "out_snapshots").glob("_upto=*")) == ["_upto=1", "_upto=3"]
    expected = rows_of_spark(profile.key_counts(trips, "PULocationID", "count"))
    assert_same_rows(rows_of_spark(stream_trips.pickup_counts_view(spark, target)), expected, "view from a snapshot")
