"""Aggregate expressions for size and timing statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lower_median(column: str) -> Column:
    """Exact lower median of a numeric column: the smallest value v with at least half the values <= v.

    ``percentile_disc`` keeps a map of distinct values to their counts, merged partially on the
    map side, so its memory grows with the number of distinct values, not with the row count.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {_quote(column)})")


def lower_quantile(column: str, q: float) -> Column:
    """Exact discrete q-quantile: the smallest value v with at least a fraction q of values <= v."""
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY {_quote(column)})")


def ratio(numerator: Column, denominator: Column, decimals: int | None = None) -> Column:
    """numerator / denominator as a double, NULL when the denominator is NULL or zero, optionally rounded half up."""
    r = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.round(r, decimals) if decimals is not None else r


def bucket(column: Column | str, n: int) -> Column:
    """Non-negative modulo bucket ``column mod n`` (``pmod``, so negative inputs also land in 0..n-1)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.pmod(c, F.lit(n))


def row_salt(buckets: int) -> Column:
    """A number from 0 to ``buckets`` - 1 from a hash of a trip's values, the same in a retried task."""
    return F.pmod(F.xxhash64("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount"), F.lit(buckets))
