"""Near-duplicate groups by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.stored import stored
from batchlens.llm.text import filled, slices

HASH_SEED = 42
BITS = 64
#: A fingerprint has this many blocks; two fingerprints that differ in two bits agree on all but two.
BLOCKS = 4


def _shingle_hashes(text: str, width: int) -> list[int]:
    words = text.encode().lower().split()
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)] if words else []
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    return [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[width:])]


def _fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    hashes = [_shingle_hashes(text, width) for text in texts.to_pylist()]
    counts = np.array([len(h) for h in hashes], np.int64)
    prints = np.zeros(len(hashes), np.int64)
    some = counts > 0
    if some.any():
        flat = np.fromiter((h for text in hashes for h in text), np.uint64, int(counts.sum()))
        bits = np.unpackbits(flat.view(np.uint8), bitorder="little").reshape(-1, BITS)
        firsts = (np.cumsum(counts) - counts)[some]
        ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[some, None]
        prints[some] = np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    return prints


def add_fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint", width: int = 3) -> DataFrame:
    """Add the 64-bit SimHash of each text's ``width``-word shingles, repeats included, as a long.

    Words are cut at ASCII white space after lower-casing A-Z.  A text of fewer words is one shingle; a
    null or empty text has fingerprint 0.  An existing column named ``column`` is replaced.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, width) for part in slices(filled(texts))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return docs.withColumn(column, fingerprint(text))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (column ``fp``) at most ``max_bits`` apart.

    Fingerprints that share two of four blocks are the candidates.  Their distance is verified without
    listing pairs: two values differ in at most two bits exactly if some value is at most one bit from
    both.  So each candidate is sent to its 65 values within one bit, and the at most 65 that meet at a
    value are linked to the smallest of them.  The work is linear in the candidates however many
    fingerprints crowd into a block.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    size = BITS // BLOCKS
    masks = [sum(((1 << size) - 1) << (size * block) for block in kept) for kept in combinations(range(BLOCKS), BLOCKS - 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    blocks = F.array(*[F.struct(F.lit(k).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])
    blocked = prints.select("fp", F.explode(blocks).alias("at")).select("fp", "at.*")
    shared = blocked.groupBy("block", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    candidates = blocked.join(shared, ["block", "key"], "left_semi").select("fp").distinct()

    one = F.lit(1).cast("long")
    places = F.sequence(F.lit(0), F.lit(BITS - 1))
    flips = F.transform(places, lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", one, i)))
    near = candidates.select("fp", F.explode(F.concat(F.array("fp"), flips)).alias("value"))
    members = near.groupBy("value").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    hub = F.array_min("members") if max_bits == 2 else F.when(F.array_contains("members", F.col("value")), F.col("value"))
    links = members.select(F.explode("members").alias("a"), hub.alias("b")).where("a != b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", fingerprint: str = "fingerprint", column: str = "near", max_bits: int = 2
) -> DataFrame:
    """Add a struct of ``group`` (smallest linked fingerprint) and ``component_id`` (smallest linked id).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and grouped over
    chains of links.  Equal fingerprints are first reduced to one value, so thousands of copies cost no
    more than one.  Null ids are passed over unless a group has no other; repeated rows share a group.
    An existing column named ``column`` is replaced.
    """
    prints = stored(docs.groupBy(F.col(fingerprint).alias("fp")).agg(F.min(id).alias("id")), "simhash_prints")
    roots = connected_components(close_pairs(prints, max_bits), "simhash_links")
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "id", F.coalesce("root", "fp").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    table = grouped.join(smallest, "group").select(F.col("fp").alias("_fp"), F.struct("group", "component_id").alias(column))
    table = stored(table, "simhash_groups")
    return docs.drop(column).join(table, docs[fingerprint] == table["_fp"]).drop("_fp")
