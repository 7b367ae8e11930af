"""Number arrays packed into binary columns, and the buckets that requests are dealt to by hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress an array with equal bytes of its numbers side by side, which small numbers gain by."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: pa.Scalar | bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data if isinstance(data, bytes) else data.as_py()), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit hash; larger hashes never get smaller buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
