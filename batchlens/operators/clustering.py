"""Rows laid out in files by two columns, so that filters on either one skip most files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bounds between files are quantiles that are off by at most one in this many rows.
ACCURACY = 20_000


def _shares(sizes: list[int]) -> list[float]:
    """Where parts of the given relative sizes end, without the last."""
    return [sum(sizes[: i + 1]) / sum(sizes) for i in range(len(sizes) - 1)]


def _quantiles(column: str, parts: list[int]) -> Column:
    if len(parts) < 2:
        return F.array().cast("array<double>")
    return F.percentile_approx(column, _shares(parts), ACCURACY)


def _part(bounds: Column, key: str) -> Column:
    """How many of the bounds a key has reached."""
    return F.size(F.filter(bounds, lambda bound: bound <= F.col(key)))


def cluster_by_two(rows: DataFrame, first: Column, second: Column, files: int) -> DataFrame:
    """Deal rows to ``files`` partitions of about equal size, each with a narrow range of both numbers.

    The rows are cut into slices by ``first``, as many as the square root of ``files``, and each slice by
    ``second``.  Rows of equal value are spread by a hash, so a frequent value fills several partitions
    instead of one; NULL comes before every number.  Only the bounds pass through the driver.  Very few
    rows, or very many with both values equal, leave partitions empty.
    """
    names = ["_first", "_second", "_slice", "_bounds", "_start"]
    spread = F.pmod(F.xxhash64(first, second), F.lit(1 << 20)) / (1 << 20)
    keyed = rows.withColumns({name: F.coalesce(c.cast("double"), F.lit(-1e12)) + spread for name, c in zip(names, (first, second))})

    slices = max(1, round(math.sqrt(files)))
    per_slice = [files // slices + (i < files % slices) for i in range(slices)]
    cuts = keyed.agg(_quantiles("_first", per_slice)).first()[0] or []
    keyed = keyed.withColumn("_slice", _part(F.array(*map(F.lit, cuts)).cast("array<double>"), "_first"))

    # Slices have one of two numbers of files.
    wide, narrow = (_quantiles("_second", [1] * n) for n in (per_slice[0], per_slice[-1]))
    starts = F.array(*[F.lit(sum(per_slice[:i])) for i in range(slices)])
    bounds = keyed.groupBy("_slice").agg(F.when(F.col("_slice") < files % slices, wide).otherwise(narrow).alias("_bounds"))
    bounds = bounds.withColumn("_start", F.get(starts, F.col("_slice")))
    placed = keyed.join(F.broadcast(bounds), "_slice")
    return placed.repartitionById(files, _part(F.col("_bounds"), "_second") + F.col("_start")).drop(*names)
