"""Which small files of a lake to merge into which output: bin packing per folder, in pieces of bounded size."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.operators.layout import COMPACT_FILE_BYTES, data_files

#: Files of one folder that are packed together; a folder with more is packed in several parts.
PART_FILES = 10_000


def best_fit(lengths: list[int], limit: int) -> list[int]:
    """The bin of each length in turn: the fullest one with room for it, or else a new one.

    A new bin is opened only when nothing else has room, so no two bins would fit into ``limit`` together.
    """
    room: list[tuple[int, int]] = []
    bins = []
    for length in lengths:
        at = bisect_left(room, (length, -1))
        left, number = room.pop(at) if at < len(room) else (limit, len(room))
        insort(room, (left - length, number))
        bins.append(number)
    return bins


def _bins(lengths: Column, limit: int) -> Column:
    @F.arrow_udf("array<int>")
    def pack(parts: pa.Array) -> pa.Array:
        return pa.array([best_fit(part, limit) for part in parts.to_pylist()], pa.list_(pa.int32()))

    return pack(lengths)


def plan_compaction(files: DataFrame, limit: int = COMPACT_FILE_BYTES, part_files: int = PART_FILES) -> DataFrame:
    """One row per small Parquet file: ``path``, ``folder``, ``length``, ``output_no`` and ``output_bytes``.

    A file is small when it is shorter than ``limit`` bytes; files below a ``_temporary`` folder are left out.
    Each goes to one output of its own folder.  Outputs hold at most ``limit`` bytes, and no two outputs of a
    folder would fit into one, so no folder gets twice the outputs that it needs.  They are numbered from 1.

    A folder's files are packed in parts of about ``part_files``.  Each part leaves one bin that is at most
    half full; only these can still be merged, with each other and the last one with the folder's emptiest
    other bin.  So no task sees all files of a folder with very many.
    """
    small = data_files(files).where((F.col("length") < limit) & ~F.col("path").contains("/_temporary/"))
    small = small.select("path", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("folder"), "length")
    parts = small.groupBy("folder").agg(F.ceil(F.count("*") / part_files).alias("_parts"))
    part = F.pmod(F.xxhash64("path"), F.col("_parts"))
    members = F.sort_array(F.collect_list(F.struct("length", "path")), asc=False)
    packed = small.join(parts, "folder").groupBy("folder", part.alias("_part")).agg(members.alias("_files"))
    placed = packed.select("folder", "_part", F.explode(F.arrays_zip("_files", _bins(F.col("_files.length"), limit).alias("_bin"))).alias("_f"))
    placed = placed.select("folder", "_part", F.col("_f._files.path").alias("path"), F.col("_f._files.length").alias("length"), F.col("_f._bin").alias("_bin"))

    bins = placed.groupBy("folder", "_part", "_bin").agg(F.sum("length").alias("_bytes"))
    light = F.col("_bytes") * 2 <= limit
    one = F.struct(F.col("_bytes").alias("bytes"), F.col("_part").alias("part"), F.col("_bin").alias("bin"))
    merged = bins.groupBy("folder").agg(F.array_sort(F.collect_list(F.when(light, one))).alias("_light"), F.min(F.when(~light, one)).alias("_next"))
    merged = merged.withColumn("_open", F.concat("_light", F.filter(F.array("_next"), lambda x: x.isNotNull())))
    merged = merged.select("folder", F.explode(F.arrays_zip("_open", _bins(F.col("_open.bytes"), limit).alias("_joint"))).alias("_m"))
    merged = merged.select("folder", F.col("_m._open.part").alias("_part"), F.col("_m._open.bin").alias("_bin"), F.col("_m._joint").alias("_joint"))

    own = F.struct(F.when(F.col("_joint").isNull(), F.col("_part")), F.coalesce("_joint", "_bin"))
    bins = bins.join(merged, ["folder", "_part", "_bin"], "left").withColumn("_output", own)
    outputs = bins.groupBy("folder", "_output").agg(F.sum("_bytes").alias("output_bytes"))
    number = F.row_number().over(W.partitionBy("folder").orderBy("_output")).cast("long")
    outputs = outputs.withColumn("output_no", number)
    bins = bins.alias("b").join(outputs.alias("o"), (F.col("b.folder") == F.col("o.folder")) & F.col("b._output").eqNullSafe(F.col("o._output")))
    bins = bins.select("b.folder", "_part", "_bin", "output_no", "output_bytes")
    return placed.join(bins, ["folder", "_part", "_bin"]).select("path", "folder", "length", "output_no", "output_bytes")
