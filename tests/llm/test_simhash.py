"""SimHash groups against direct comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.simhash import add_fingerprint, near_duplicate_groups


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprint(text: str) -> int:
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = ["", "one", "One TWO", "a b c", "a b c a b c a b", "ein müder Hund läuft durch das Dorf"]
    rows = add_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.fingerprint for r in rows] == [_signed(_fingerprint(t)) for t in texts]


def test_groups_equal_direct_comparison(spark):
    choose = random.Random(5)
    prints = [choose.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        near = choose.choice(prints)
        for bit in choose.sample(range(64), choose.choice([1, 2, 2, 3])):
            near ^= 1 << bit
        prints.append(near)
    prints += prints[:40]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, _signed(p)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    rows = near_duplicate_groups(docs).select("doc_id", "near.component_id").collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(links, "chain").collect()
    assert sorted((r.node, r.root) for r in rows) == [(i, 0) for i in range(1, 301)]


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(add_fingerprint(odd_docs)).select("doc_id", "near.*").collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 9 and found[2] == found[3] == found[4] == 2 and found[None] == found[7] == 7
    assert near_duplicate_groups(add_fingerprint(no_docs)).count() == 0
