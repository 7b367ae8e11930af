"""Fact-to-dimension lookups under a chosen join strategy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("auto", "broadcast", "merge", "broadcast_or_merge")

# Largest dimension, in rows, that a "broadcast" lookup ships to every task; a larger one is refused.
MAX_BROADCAST_ROWS = 100_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` rows to tell."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    strategy: str = "auto",
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join every ``fact`` row to the ``dim`` rows whose ``dim_key`` equals its ``fact_key``.

    With ``how="left"`` an unmatched fact row, NULL key included, survives once with NULL dimension
    columns, and a key listed twice in ``dim`` yields two rows.  Both key columns are kept.

    ``strategy``:

    * ``auto``: Spark chooses from its size estimates, and adaptive execution can switch a
      sort-merge join to a broadcast at run time once the dimension's real size is known.
    * ``broadcast``: the dimension is sent whole to every task so the fact side is never shuffled.
      One of more than ``max_broadcast_rows`` rows raises an error; ``auto`` and ``merge`` take any size.
    * ``merge``: both sides are hinted, so both are shuffled and sorted on the key (sort-merge join).
    * ``broadcast_or_merge``: ``broadcast`` for a dimension within the limit, ``merge`` for a larger one.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    if strategy == "broadcast_or_merge":
        strategy = "broadcast" if fits_broadcast(dim, max_broadcast_rows) else "merge"
    elif strategy == "broadcast" and not fits_broadcast(dim, max_broadcast_rows):
        raise ValueError(f"lookup has over {max_broadcast_rows} rows; use the auto or merge strategy instead of broadcast")
    left, right = fact, dim
    if strategy == "broadcast":
        right = F.broadcast(dim)
    elif strategy == "merge":
        left, right = fact.hint("merge"), dim.hint("merge")
    cond: Column = left[fact_key] == right[dim_key]
    return left.join(right, cond, how)


def salted_merge_lookup(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, salt: Column, buckets: int = 16, how: str = "left"
) -> DataFrame:
    """A sort-merge lookup whose fact rows of one key, NULL included, are spread over ``buckets`` partitions.

    ``salt`` is a number from 0 to ``buckets`` - 1 for each fact row; every dimension row is repeated once
    per salt.  The result equals ``lookup`` with the ``merge`` strategy.
    """
    left = fact.withColumn("_salt", salt.cast("int")).hint("merge")
    salts = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    right = dim.withColumn("_dim_salt", salts).hint("merge")
    on = (left[fact_key] == right[dim_key]) & (left["_salt"] == right["_dim_salt"])
    return left.join(right, on, how).drop("_salt", "_dim_salt")
