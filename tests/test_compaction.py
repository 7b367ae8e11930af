"""Compaction: the laws of the plan, and merges in real folders, also after a stop."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest

from batchlens.operators.compaction import best_fit, plan_compaction
from batchlens.plans import folders


def outputs(plan):
    found = defaultdict(lambda: defaultdict(list))
    for row in plan.collect():
        found[row.folder][row.output_no].append((row.path, row.length, row.output_bytes))
    return found


def test_best_fit_takes_the_fullest_bin_with_room():
    assert best_fit([60, 50, 45, 40, 5, 100], 100) == [0, 1, 1, 0, 1, 2]
    assert best_fit([], 100) == []


@pytest.mark.parametrize("part_files", [10_000, 5])
def test_outputs_are_full_enough(spark, part_files):
    files = [(f"file:/lake/{'ab'[i % 2]}/{i}.parquet", i * 7919 % 1000) for i in range(300)]
    left_out = [("file:/lake/a/_temporary/0/x.parquet", 5), ("file:/lake/a/large.parquet", 1000), ("file:/lake/a/notes.txt", 5)]
    found = outputs(plan_compaction(spark.createDataFrame(files + left_out, "path string, length long"), 1000, part_files))
    assert sorted((p, n) for folder in found.values() for output in folder.values() for p, n, _ in output) == sorted(files)
    for folder in found.values():
        sizes = sorted(sum(n for _, n, _ in output) for output in folder.values())
        assert sorted(folder) == list(range(1, len(folder) + 1))
        assert sizes[-1] <= 1000 < sizes[0] + sizes[1]
        assert all({total for _, _, total in output} == {sum(n for _, n, _ in output)} for output in folder.values())


def rows_of(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


@pytest.fixture
def lake(spark, tmp_path):
    """A table of two partitions in many files, with repeated rows and a partition name that needs escaping."""
    path = str(tmp_path / "a table")
    rows = spark.range(400).selectExpr("id % 150 AS id", "IF(id % 2 = 0, 'a b/+%', 'c') AS part", "CAST(NULL AS STRING) AS none")
    rows.repartition(12).write.partitionBy("part").parquet(path)
    return path


def parquet_files(path):
    return [p for p in Path(path).rglob("*.parquet") if folders.COMPACTION_FOLDER not in p.parts]


def test_a_folder_keeps_its_rows(spark, lake):
    before = rows_of(spark, lake)
    assert len(parquet_files(lake)) == 24
    folders.compact_folder(spark, lake)
    assert len(parquet_files(lake)) == 2 and rows_of(spark, lake) == before
    folders.compact_folder(spark, lake)
    assert len(parquet_files(lake)) == 2 and rows_of(spark, lake) == before


@pytest.mark.parametrize("moves", [0, 1, 13, 24, 25])
def test_a_stopped_run_is_finished_by_the_next(spark, lake, monkeypatch, moves):
    before = rows_of(spark, lake)
    done = []

    def stop_after(session, source, target, move=folders.move_file):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(source)
        move(session, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(folders, "move_file", stop_after)
        with pytest.raises(KeyboardInterrupt):
            folders.compact_folder(spark, lake)
    folders.compact_folder(spark, lake)
    assert len(parquet_files(lake)) == 2 and rows_of(spark, lake) == before


def test_folder_reports(spark, lake):
    report = {row.folder.rpartition("/")[2]: row.data_files for row in folders.folder_files(spark, lake).collect()}
    assert report["a table"] == 24
