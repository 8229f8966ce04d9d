"""Shared plumbing: sources, idempotent sinks and runs to completion.

Stateful jobs run in update mode. Each micro-batch's updated rows are written
with ``foreachBatch`` to ``updates/batch=<id>``, replacing that folder, so a
batch replayed after a restart rewrites exactly what it wrote before; the
offsets and the aggregation state live in the checkpoint folder. The
current result is the latest version of every key across the written
batches (a ``max_by`` per key, which aggregates map-side). Once many batches
have piled up, :func:`compact` folds them into ``snapshots/upto=<id>`` and
later reads start from the newest finished snapshot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.session import table_written

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source watches a folder; a glob lets it watch a single
    file as well, with the file's folder as base path.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet data at ``path`` (a file or a folder of files), oldest first."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def write_updates(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish and surfaces its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_update_stream(updates: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Runs an update-mode aggregation over all available input.

    State is kept in RocksDB, as it grows with the keys and may exceed the
    executors' memory.
    """
    conf, before = updates.sparkSession.conf, updates.sparkSession.conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            updates.writeStream.outputMode("update")
            .foreachBatch(write_updates(out_dir))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_until_caught_up(query)
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def _partition_values(spark: SparkSession, path: str, name: str) -> list[int]:
    """Values of the integer partition folder ``name=<n>`` under ``path``, from the file listing."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception:
        return []
    pattern = re.compile(rf"/{name}=(\d+)/")
    return sorted({int(m.group(1)) for f in files if (m := pattern.search(f))})


def _snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot and the last batch it covers (-1 if none)."""
    for upto in reversed(_partition_values(spark, f"{out_dir}/snapshots", "upto")):
        path = f"{out_dir}/snapshots/upto={upto}"
        if table_written(spark, path):
            return spark.read.parquet(path), upto
    return None, -1


def latest_state(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Latest written version of every key.

    Reads the newest snapshot (if any) and only the update batches written
    after it; partition pruning on ``batch`` skips the older folders.
    """
    snapshot, upto = _snapshot(spark, out_dir)
    try:
        updates = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch") > upto)
    except Exception:
        if snapshot is None:
            return spark.createDataFrame([], schema)
        return snapshot
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    if snapshot is not None:
        updates = snapshot.select(*keys, *values, F.lit(upto).alias("batch")).unionByName(
            updates.select(*keys, *values, F.col("batch").cast("int").alias("batch"))
        )
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str, min_batches: int = 50) -> bool:
    """Folds the update batches into a snapshot once ``min_batches`` have piled up.

    The snapshot of all batches up to the newest one is written to
    ``snapshots/upto=<batch>``; later reads start from it. Older folders are
    left in place (they are simply no longer read). Returns whether a
    snapshot was written.
    """
    _, upto = _snapshot(spark, out_dir)
    pending = [b for b in _partition_values(spark, f"{out_dir}/updates", "batch") if b > upto]
    if len(pending) < min_batches:
        return False
    state = latest_state(spark, out_dir, keys, schema)
    state.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={pending[-1]}")
    return True
