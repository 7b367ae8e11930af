"""Safety nets: no overwrite of a job's own input; no broadcast above its size bound."""

from __future__ import annotations

import pytest

from batchlens.operators.enrich import fits_broadcast, lookup
from batchlens.plans import tables
from batchlens.sources.tables import count_data_files, path_exists, write_table


def test_overwriting_the_input_folder_is_refused(spark, tmp_path):
    src = str(tmp_path / "data" / "t")
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        write_table(df, src)
    with pytest.raises(ValueError):
        write_table(df, str(tmp_path / "data"))
    write_table(df, str(tmp_path / "data" / "t2"))
    write_table(df, str(tmp_path / "elsewhere"))
    assert spark.read.parquet(str(tmp_path / "elsewhere")).count() == 10


def test_guard_sees_spaces_and_other_spellings_of_a_path(spark, tmp_path):
    source = tmp_path / "lake of tables" / "t"
    spark.range(10).write.parquet(str(source))
    df = spark.read.parquet(f"file://{source}")
    for target in (str(source), f"file:{source}", f"{source}/", str(source.parent), f"{source}/part=1"):
        with pytest.raises(ValueError, match="refusing"):
            write_table(df, target)
    write_table(df, f"{source} copy")
    assert spark.read.parquet(str(source)).count() == spark.read.parquet(f"{source} copy").count() == 10


def test_only_a_missing_path_counts_as_missing(spark, tmp_path):
    assert not path_exists(spark, str(tmp_path / "nothing")) and count_data_files(spark, str(tmp_path / "nothing")) == 0
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "t"))
    assert path_exists(spark, str(tmp_path / "t")) and count_data_files(spark, str(tmp_path / "t")) == 3
    with pytest.raises(Exception, match="unknown"):
        path_exists(spark, "unknown://host/t")


def test_broadcast_of_a_large_lookup_is_refused(spark, sf01):
    trips, zones = tables.trips(spark, sf01), tables.zones(spark, sf01)
    assert fits_broadcast(zones, 1000) and not fits_broadcast(zones, 100)
    small = lookup(trips, zones, "PULocationID", "LocationID", "broadcast", max_broadcast_rows=1000)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="over 100 rows"):
        lookup(trips, zones, "PULocationID", "LocationID", "broadcast", max_broadcast_rows=100)


def test_unknown_strategy_is_rejected(spark, sf01):
    with pytest.raises(ValueError):
        lookup(tables.trips(spark, sf01), tables.zones(spark, sf01), "PULocationID", "LocationID", "nested")
