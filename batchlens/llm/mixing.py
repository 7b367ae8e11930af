"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.stored import stored

#: A source's shuffled documents are summed in 2**14 blocks first, so that no task orders a whole source.
BLOCK_SHIFT = 64 - 14
#: Virtual time runs in ticks of 1/2**24; the cut is found among 2**12 coarse steps, then within one.
TICKS = 1 << 24
STEP = 1 << 12


def source_targets(sizes: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share ``budget_share`` of all sizes by weight.  None may exceed ``max_repeats`` times its
    source's size; what is above goes to the other sources by weight until none is above.  With the
    sources in the order in which they fill up, that level follows from two running sums.
    """
    cap = F.lit(max_repeats) * F.col("source_size")
    order = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    later = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)
    fits = F.when(level <= cap / F.col("weight"), level)
    return (
        sizes.withColumn("fits", fits)
        .withColumn("level", F.max("fits").over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)))
        .drop("fits", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    shuffle_key: Column,
    source: str = "source",
    column: str = "mix",
    budget_share: float = 1.0,
    max_repeats: int = 2,
) -> DataFrame:
    """Add a struct column saying how often the mix takes each document.

    ``weights`` has one row per source (``source``, ``weight`` above 0).  Each source passes over its
    documents up to ``max_repeats`` times in the order of ``shuffle_key``, a 64-bit hash.  A copy
    finishes at virtual time (words of the source so far) / (the source's target).  All copies are
    ranged by that time and cut where their words reach the budget, so every source comes within
    about one document of its target.  Reruns agree, since nothing depends on partitioning.

    The struct has ``size``, ``source_size``, ``target`` and ``copies``.  A null source is a source of
    its own.  Rows with equal source and shuffle key are taken together.  A source without words has
    target 0 and gives no copies, and a source missing from ``weights`` likewise.  An existing column
    named ``column`` is replaced.
    """
    docs = docs.withColumn(column, F.struct(size.cast("long").alias("size"), shuffle_key.alias("key")))
    queue = stored(
        docs.select(F.col(source).alias("source"), f"{column}.size", f"{column}.key").withColumn(
            "block", F.shiftright("key", BLOCK_SHIFT)
        ),
        "mix_queue",
    )
    blocks = queue.groupBy("source", "block").agg(F.sum("size").alias("words"))
    before = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("source").alias("s"), F.col("block").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")
    )
    weights = weights.select(F.col("source").alias("s"), F.col("weight").cast("double").alias("weight"))
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = stored(source_targets(sizes, budget_share, max_repeats), "mix_targets")

    in_block = W.partitionBy("source", "block").orderBy("key")
    timed = (
        queue.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .withColumn("reached", F.col("start") + F.sum("size").over(in_block))
        .select("source", "key", "size", "reached")
    )
    known = targets.select(F.col("source").alias("s"), "source_size", "target").where("target > 0")
    tick = F.floor((F.col("pass") * F.col("source_size") + F.col("reached")) / F.col("target") * TICKS)
    copies = stored(
        timed.join(known, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("source", "key", "size", "pass", tick.alias("tick")),
        "mix_copies",
    )
    cut = _cut_tick(copies, targets.agg(F.sum("target")).first()[0] or 0.0)
    last = copies.where(F.col("tick") < cut).groupBy("source").agg(F.max(F.struct("pass", "key")).alias("last"))
    last = last.select(F.col("source").alias("s"), "last")
    chosen = stored(targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left"), "mix_cuts").select(
        F.col("source").alias("_mix_source"), F.struct("source_size", "target", "last").alias("_mix_cut")
    )
    cut_at = F.col("_mix_cut.last")
    taken = F.coalesce(cut_at["pass"] + F.when(F.col(f"{column}.key") <= cut_at["key"], 1).otherwise(0), F.lit(0))
    return (
        docs.join(chosen, docs[source].eqNullSafe(F.col("_mix_source")), "left")
        .withColumn(
            column,
            F.struct(
                F.col(f"{column}.size").alias("size"),
                F.col("_mix_cut.source_size").alias("source_size"),
                F.col("_mix_cut.target").alias("target"),
                taken.cast("int").alias("copies"),
            ),
        )
        .drop("_mix_source", "_mix_cut")
    )


def _cut_tick(copies: DataFrame, budget: float) -> int:
    """The first tick whose copies would take the mix over the budget."""

    def passed(rows: DataFrame, slot: Column, spent: float) -> tuple[int, float] | None:
        slots = rows.groupBy(slot.alias("slot")).agg(F.sum("size").alias("words"))
        slots = slots.withColumn("total", F.sum("words").over(W.orderBy("slot")) + F.lit(spent))
        found = slots.where(F.col("total") > budget).orderBy("slot").select("slot", F.col("total") - F.col("words")).first()
        return found and (found[0], found[1])

    # Two times the targets' common finishing time is beyond the cut unless one document outweighs them all.
    coarse = F.least(F.floor(F.col("tick") / STEP), F.lit(4 * TICKS // STEP))
    step = passed(copies, coarse, 0.0)
    if step is None:
        return (1 << 63) - 1
    within = copies.where(coarse == step[0])
    fine = passed(within, F.col("tick"), step[1])
    return fine[0]
