"""Cluster smoke check: generated ids spread evenly over modulo buckets."""

from __future__ import annotations

from batchlens.operators.layout import redistribute
from batchlens.operators.profile import bucket_counts
from batchlens.sources.tables import id_range


def test_five_million_ids_fill_ten_buckets_evenly(spark):
    ids = redistribute(id_range(spark, 5_000_000), "repartition", 16)
    got = {r.bucket: r["count"] for r in bucket_counts(ids, "id", 10).collect()}
    assert got == {b: 500_000 for b in range(10)}
