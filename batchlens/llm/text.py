"""Arrow and numpy helpers shared by the text operators: byte-bounded slices and word splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task, so that the working arrays stay small whatever the batch size.
SLICE_BYTES = 2 << 20


def filled(texts: pa.Array) -> pa.Array:
    """The texts with 64-bit offsets and with null as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts, null as empty, with each UTF-8 byte replaced by its entry in a table of 256 bytes."""
    texts = filled(texts)
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, data], offset=texts.offset)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array into consecutive runs of whole texts of about ``limit`` bytes, at least one text each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, cut at ASCII white space, and the index of each word's text."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


def per_text(owner: np.ndarray, values: np.ndarray | None, n: int) -> np.ndarray:
    """Sum of ``values`` (or the number of entries) for each of ``n`` texts."""
    return np.bincount(owner, weights=values, minlength=n).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object)) if len(words) else np.zeros(0, np.uint64)
