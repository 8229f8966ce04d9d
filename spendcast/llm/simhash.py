"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three bits are linked. A 64-bit
fingerprint is cut into two halves, so that of two linked fingerprints one
half differs in one bit at most. Each half is indexed with each of its bits
left out in turn; such halves then agree in at least one of these variants.
An equality join on the variants finds the candidates, and the distance of
the whole fingerprints decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.packed import pack, runs, shard_count, shard_of, unpack
from spendcast.llm.words import mix, text_chunks
from spendcast.session import ensure_checkpoint_dir

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    count = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in joined), np.dtype("<u8"), count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 15):  # a long text takes no more memory than a short one
        block = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed long) for every row; null and wordless texts get 0."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprint(data[offsets[i] : offsets[i + 1]].tobytes(), shingle, seed)
                for _, _, data, offsets in text_chunks(batch.column(1))
                for i in range(len(offsets) - 1)
            ]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(job, f"id {kind}, print long")


def _variants(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint its 64 index keys: half, left-out bit and the half's other bits."""
    halves = np.stack([prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)], axis=1)
    bits = np.uint64(1) << np.arange(32, dtype=np.uint64)
    tags = (np.arange(64, dtype=np.uint64) << np.uint64(32)).reshape(2, 32)
    return ((halves[:, :, None] & ~bits) | tags).reshape(-1)


def _spanning_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key: enough to connect all that are close, not all pairs.

    Compares each entry with the one ``step`` places on, for growing steps,
    and keeps a link only if it joins two groups not yet joined. A key is done
    when all its entries are one group.
    """
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    begin = runs(keys)
    size = np.diff(np.append(begin, len(keys)))
    keep = np.repeat(size > 1, size)
    keys, prints = keys[keep], prints[keep]
    group = np.arange(len(keys))
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    open_at, step = np.arange(len(keys)), 1
    while len(open_at):
        open_at = open_at[open_at + step < len(keys)]
        open_at = open_at[keys[open_at] == keys[open_at + step]]
        near = open_at[np.bitwise_count(prints[open_at] ^ prints[open_at + step]) <= distance]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(near) and (group[group] != group).any():
            group = group[group]
        if step % 16 == 0 and len(open_at):  # drop keys whose entries are all joined
            begin = runs(keys)
            joined = np.minimum.reduceat(group, begin) == np.maximum.reduceat(group, begin)
            done = np.repeat(joined, np.diff(np.append(begin, len(keys))))
            open_at = open_at[~done[open_at]]
        step += 1
    at = np.array(links, dtype=np.int64).reshape(-1, 2)
    return prints[at[:, 0]], prints[at[:, 1]]


def close_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column print) within ``distance`` bits, up to 3."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one left-out bit find distances from 0 to 3")
    shards = shard_count(prints.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            for at in range(0, len(own), 1 << 14):
                part = own[at : at + (1 << 14)]
                keys = _variants(part)
                yield pack(shard_of(mix(keys), shards), shards, keys=keys, prints=np.repeat(part, 64))

    def match(table: pa.Table) -> pa.Table:
        a, b = _spanning_links(unpack(table["keys"], np.uint64), unpack(table["prints"], np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    blocks = prints.select("print").distinct().mapInArrow(index, "shard int, keys binary, prints binary")
    return blocks.groupBy("shard").applyInArrow(match, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (id, fingerprint, component_id) for each row: the fingerprint as
    16 hex digits, the component as its smallest id. Null, empty and wordless
    texts have fingerprint zero and are linked like any other. Documents with
    equal fingerprints are one entry in the search, however many there are;
    repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, seed, id_col, text_col).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(close_fingerprints(distinct, distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (
        marked.join(rooted.join(least, "root").select("print", "component_id"), "print")
        .select(
            F.col("id").alias(id_col),
            F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
            "component_id",
        )
    )
