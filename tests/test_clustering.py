"""Rows laid out by two columns: nothing is lost, files are even, and filters skip most of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.operators.clustering import cluster_by_two
from batchlens.plans import layout, tables


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reads_by_time_and_zone_skip_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reads = {r["filter"]: r for r in layout.time_zone_trip_layout(spark, data_dir).collect()}
    trips = tables.trips(spark, data_dir)
    day, zone = F.to_date("tpep_pickup_datetime") == "2025-06-15", F.col("PULocationID") == 142
    kept = {"all": F.lit(True), "day": day, "zone": zone, "both": day & zone}
    assert {name: r.matching_rows for name, r in reads.items()} == {name: trips.where(c).count() for name, c in kept.items()}
    assert {r.files_total for r in reads.values()} == {64} and reads["all"].files_read == 64
    assert reads["day"].files_read <= 32 and reads["zone"].files_read <= 32 and reads["both"].files_read <= 16


@pytest.mark.parametrize("files", [1, 2, 7, 12])
def test_any_number_of_files_gets_even_shares(spark, files):
    """Half of the rows share one value, and some have none."""
    rows = spark.range(20_000).selectExpr("id", "IF(id % 90 = 0, NULL, id % 1000) AS a", "IF(id % 2 = 0, 5, id % 77) AS b")
    dealt = cluster_by_two(rows, F.col("a"), F.col("b"), files).withColumn("file", F.spark_partition_id())
    sizes = [r["count"] for r in dealt.groupBy("file").count().collect()]
    assert len(sizes) == files and sum(sizes) == 20_000 and max(sizes) < 1.3 * 20_000 / files
    assert dealt.select("id").distinct().count() == 20_000


def test_few_rows(spark):
    rows = spark.range(3).selectExpr("id", "id AS a")
    assert cluster_by_two(rows, F.col("a"), F.col("a"), 9).count() == 3
    assert cluster_by_two(rows.where("false"), F.col("a"), F.col("a"), 9).count() == 0
