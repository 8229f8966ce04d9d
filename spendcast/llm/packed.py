"""Shuffle large arrays of numbers as packed blocks instead of as rows.

A map task sends one row per target shard: the shard's number and its arrays
as bytes. This moves hundreds of millions of hashes at a few bytes and
nanoseconds each. Tasks reduce what they send first, so one frequent value
costs one entry per task. The number of shards follows the session's shuffle
partitions and so the size of the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def shard_count(spark: SparkSession, per_partition: int = 2) -> int:
    """How many shards to deal out: a few for each shuffle partition."""
    return max(1, per_partition * int(spark.conf.get("spark.sql.shuffle.partitions")))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit hash; shards are consecutive ranges of hashes."""
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def pack(where: np.ndarray, shards: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Deal arrays out to the shards in ``where``: a row per non-empty shard with its part of each array, in the given order.

    Numbers are laid out byte by byte, all first bytes first, which compresses
    well where they are small or alike.
    """
    order = np.argsort(where, kind="stable")
    ends = np.cumsum(np.bincount(where, minlength=shards))
    starts = np.concatenate([[0], ends[:-1]])
    full = np.flatnonzero(ends > starts)
    columns = {"shard": pa.array(full, pa.int32())}
    for name, values in arrays.items():
        dealt = values[order]
        columns[name] = pa.array([_planes(dealt[starts[s] : ends[s]]) for s in full], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The blocks of one shard, joined."""
    size = np.dtype(dtype).itemsize
    planes = [np.frombuffer(x.as_buffer(), dtype=np.uint8).reshape(size, -1) for x in column if x.is_valid]
    blocks = [np.ascontiguousarray(p.T).view(dtype).ravel() for p in planes]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype=dtype)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))

