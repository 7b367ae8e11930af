"""Sharding by sampled splitters: ranges of near equal bytes, cut into shards at exact positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.stored import stored

#: Ranges per shard, and expected sample rows per range.
RANGES_PER_SHARD = 64
SAMPLE_PER_RANGE = 20
#: Splitters are found through the leading bits of the key, so that each row meets few of them.
PREFIX_SHIFT = 64 - 12
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _splitters(keys: DataFrame, ranges: int) -> DataFrame:
    """Lower bounds (``low``, a text hash) of about ``ranges`` ranges of near equal size; ``single``: of one text only.

    Rows enter the sample with a chance in proportion to their size, which a hash decides; a row larger
    than the sampling step always enters, with its own weight.  A text whose copies fill over half a range has
    a range of its own; there are at most twice as many such texts as ranges.
    """
    size = F.col("_size")
    total = keys.agg(F.sum(size)).first()[0] or 1
    step = max(total / (ranges * SAMPLE_PER_RANGE), 1.0)
    chance = F.pmod(F.xxhash64("_text_hash", "_row_hash", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = keys.where(chance < size / step).withColumn("weight", F.greatest(size / step, F.lit(1.0)))
    so_far = W.orderBy("_text_hash", "_row_hash").rowsBetween(W.unboundedPreceding, W.currentRow)
    quantile = F.floor(F.sum("weight").over(so_far) / SAMPLE_PER_RANGE)
    bounds = sample.withColumn("n", quantile).groupBy("n").agg(F.min("_text_hash").alias("low"))
    lowest = F.row_number().over(W.orderBy("n")) == 1
    bounds = bounds.select(F.when(lowest, LOWEST).otherwise(F.col("low")).alias("low"), F.lit(False).alias("single"))

    large = keys.groupBy("_text_hash").agg(F.sum(size).alias("bytes")).where(F.col("bytes") > total / (2 * ranges))
    own = F.struct(F.col("_text_hash").alias("low"), F.lit(True).alias("single"))
    after = F.when(F.col("_text_hash") < HIGHEST, F.struct((F.col("_text_hash") + 1).alias("low"), F.lit(False).alias("single")))
    large = large.select(F.explode(F.array_compact(F.array(own, after))).alias("bound")).select("bound.*")
    return bounds.union(large).groupBy("low").agg(F.max("single").alias("single"))


def _range_table(bounds: DataFrame) -> DataFrame:
    """One row per range and key prefix that it touches: at most the ranges plus 2**12 rows."""
    order = W.orderBy("low")
    high = F.coalesce(F.lead("low").over(order) - 1, F.lit(HIGHEST))
    bounds = bounds.withColumn("range", F.row_number().over(order)).withColumn("high", high)
    prefixes = F.sequence(F.shiftright("low", PREFIX_SHIFT), F.shiftright("high", PREFIX_SHIFT))
    return bounds.withColumn("prefix", F.explode(prefixes))


def _in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the range that holds each row's text, and whether it has no other text."""
    r = ranges.select(F.col("range").alias("_range"), F.col("single").alias("_single"), "low", "high", "prefix")
    inside = (F.shiftright("_text_hash", PREFIX_SHIFT) == r["prefix"]) & F.col("_text_hash").between(r["low"], r["high"])
    return rows.join(F.broadcast(r), inside).drop(r["low"], r["high"], r["prefix"])


def _piece(pieces: Column) -> Column:
    """The piece of its range that a row goes to; only a text with a range of its own is cut."""
    return F.pmod(F.xxhash64("_text_hash", F.when(F.col("_single"), F.col("_row_hash"))), pieces)


def _positions(rows: DataFrame, ranges: DataFrame, starts: DataFrame) -> DataFrame:
    """Add each row's exact position among all rows, in bytes and in rows, and that of its text's copies."""
    s = starts.select(*[F.col(c).alias(f"_start_{c}") for c in starts.columns])
    rows = _in_ranges(rows, ranges).join(F.broadcast(s), F.col("_range") == F.col("_start_range"))
    rows = rows.where(_piece(F.col("_start_pieces")) == F.col("_start_piece"))
    # Both windows are dealt by range and piece, so one shuffle serves them.
    order = W.partitionBy("_start_range", "_start_piece").orderBy("_text_hash", "_row_hash")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    copies = W.partitionBy("_start_range", "_start_piece", "_text_hash")
    rows = rows.withColumn("_bytes", F.col("_start_bytes") + F.sum("_size").over(so_far) - F.col("_size"))
    return (
        rows.withColumn("_row", F.col("_start_rows") + F.row_number().over(order) - 1)
        .withColumn("_first", F.when(F.col("_single"), F.col("_start_range_first")).otherwise(F.min("_bytes").over(copies)))
        .withColumn("_group", F.when(F.col("_single"), F.col("_start_range_bytes")).otherwise(F.sum("_size").over(copies)))
    )


def shard_by_bytes(
    docs: DataFrame, n_shards: int, text: str = "text", row_key: tuple[str, ...] = ("doc_id",), column: str = "sharding"
) -> DataFrame:
    """Add a struct column with each document's ``size``, ``shard`` (from 0) and ``slot`` within the shard.

    A document's size is its text's UTF-8 bytes plus 1.  Rows are ordered by a hash of the text, then of
    ``row_key``.  Splitters from a size-weighted sample cut that order into many ranges, whose exact
    sizes are then counted; a range of over twice the mean is subdivided by hash.  Running sums inside
    each range give every row its exact position, and the shards are equal stretches of the whole.  A cut that
    falls among equal texts is moved to their nearer end, so they share a shard unless they are larger than
    one; shards differ by no more than the texts at their cuts.  Slots are numbered without gaps.

    A null text counts as an empty one.  Repeated rows each get their own slot.  An empty table stays
    empty.  An existing column named ``column`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # The documents' own columns travel as one, so that none of them can clash with a working column.
    docs = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != column]).alias("_document"),
        (F.octet_length(body) + 1).cast("long").alias("_size"),
        F.xxhash64(body).alias("_text_hash"),
        F.xxhash64(*row_key).alias("_row_hash"),
    )
    keys = stored(docs.select("_size", "_text_hash", "_row_hash"), "shard_keys")
    ranges = stored(_range_table(_splitters(keys, n_shards * RANGES_PER_SHARD)), "shard_ranges")

    ranged = _in_ranges(keys, ranges)
    sizes = ranged.groupBy(F.col("_range").alias("range")).agg(F.sum("_size").alias("bytes"))
    limit = 2 * F.avg("bytes").over(W.partitionBy())
    pieces = stored(sizes.select("range", F.ceil(F.col("bytes") / limit).alias("pieces")), "shard_pieces")
    split = ranged.join(F.broadcast(pieces), F.col("_range") == F.col("range"))
    split = split.groupBy("range", "pieces", _piece(F.col("pieces")).alias("piece"))
    split = split.agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    before = W.orderBy("range", "piece").rowsBetween(W.unboundedPreceding, -1)
    starts = split.select(
        "range",
        "pieces",
        "piece",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("bytes", "rows")],
        F.sum("bytes").over(W.partitionBy("range")).alias("range_bytes"),
        F.sum("bytes").over(W.partitionBy()).alias("total"),
    )
    starts = stored(starts.withColumn("range_first", F.min("bytes").over(W.partitionBy("range"))), "shard_starts")

    share = F.col("_start_total") / n_shards
    own_middle = F.col("_bytes") + F.col("_size") / 2
    at = F.when(F.col("_group") <= share, F.col("_first") + F.col("_group") / 2).otherwise(own_middle)
    shard = F.least(F.floor(at / share), F.lit(n_shards - 1)).cast("int")
    firsts = _positions(keys, ranges, starts).groupBy(shard.alias("_shard")).agg(F.min("_row").alias("_first_row"))
    firsts = stored(firsts, "shard_firsts")
    placed = _positions(docs, ranges, starts).withColumn("_at", shard)
    placed = placed.join(F.broadcast(firsts), F.col("_at") == F.col("_shard"))
    result = F.struct(F.col("_size").alias("size"), F.col("_at").alias("shard"), (F.col("_row") - F.col("_first_row")).alias("slot"))
    return placed.select("_document.*", result.alias(column))
