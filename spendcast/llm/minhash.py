"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Each random permutation of the
hashes gives two signature values, the smallest and the largest hash of the set: two
documents agree in either with a chance equal to their similarity, so half as many
permutations serve as with the smallest alone. The signature is cut into bands;
documents that agree in a whole band are candidates, and the full sets decide.

Equal sets are one entry, however many documents have them. Candidates are gathered into
groups of entries that bands connect, and the sets of a group meet in one task, or, if
the group is large, in one task per pair of its parts. There a pair is compared only if
it shares a band and nothing has joined it yet, so large groups of near copies cost
little more than one comparison per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.llm.packed import pack, runs, shard_count, shard_of, unpack
from spendcast.llm.words import mix, run_hashes, span_hashes, word_chunks
from spendcast.session import ensure_checkpoint_dir

#: Bands and signature values per band. Documents of similarity 0.8 share no band with a
#: chance of 3 in a million; of similarity 0.3, with a chance of 97 %.
BANDS, BAND_SIZE = 42, 6
#: Shingles of a group that meet in one task; larger groups are cut into parts.
PART_SHINGLES = 1 << 21
# Shingles hashed at once, which bounds the memory that a long text takes.
_BLOCK = 1 << 13

_FACTORS = mix(np.arange(1, BANDS * BAND_SIZE // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles; texts with fewer words are one shingle as a whole."""
    for row, stop, words in word_chunks(column, lower=True):
        at, hashes = run_hashes(words, shingle)
        first = np.searchsorted(at, words.first)
        for i in range(stop - row):
            begin, end = words.first[i], words.first[i + 1]
            if end - begin >= shingle:
                yield np.unique(hashes[first[i] : first[i + 1]])
            else:
                yield span_hashes(words.hashes, *np.array([[begin], [end]])) if end > begin else hashes[:0]


def signature_bands(hashes: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    high = np.zeros(len(_FACTORS), dtype=np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        permuted = _FACTORS[:, None] * hashes[at : at + _BLOCK]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    # A band takes its values from different permutations, as the two values of one are not independent.
    values = np.concatenate([low, high])
    starts = np.arange(0, len(values), BAND_SIZE)
    return span_hashes(values, starts, starts + BAND_SIZE) + np.arange(BANDS, dtype=np.uint64)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, size, d1, d2, bands): set size, a 128-bit digest of the set and its bands."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for hashes in shingle_sets(batch.column(1), shingle):
                sizes.append(len(hashes))
                digests.append((mix(hashes).sum(dtype=np.uint64), mix(~hashes).sum(dtype=np.uint64)))
                bands.append(signature_bands(hashes).tobytes() if len(hashes) else None)
            d1, d2 = np.array(digests, dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            columns = [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), d1, d2, pa.array(bands, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "d1", "d2", "bands"])

    return docs.mapInArrow(job, "id long, size long, d1 long, d2 long, bands binary")


def _band_links(entries: DataFrame) -> DataFrame:
    """Links (a, b) from every entry to the first one that shares a band with it."""
    shards = shard_count(entries.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint64)
            nodes = np.repeat(np.asarray(batch.column(0)), BANDS)
            yield pack(shard_of(mix(keys), shards), shards, keys=keys, nodes=nodes)

    def link(table: pa.Table) -> pa.Table:
        keys, nodes = unpack(table["keys"], np.uint64), unpack(table["nodes"], np.int64)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        begin = runs(keys)
        first = np.repeat(nodes[begin], np.diff(np.append(begin, len(keys))))
        links = np.unique(np.stack([nodes, first], axis=1)[nodes != first], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    blocks = entries.select("node", "bands").mapInArrow(index, "shard int, keys binary, nodes binary")
    return blocks.groupBy("shard").applyInArrow(link, "a long, b long")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    place = np.searchsorted(b, a)
    shared = int((b[np.minimum(place, len(b) - 1)] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def spanning_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets, directly or through others, without comparing sets already joined.

    With two different values in ``parts``, only sets of different parts are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    bands = np.stack([signature_bands(sets[i]) for i in order])
    part, group = parts[order], np.arange(len(order))
    crossing = len(np.unique(part)) > 1
    links = []
    for step in range(1, len(order)):
        near = np.flatnonzero(group[:-step] != group[step:])
        if not len(near):
            if (group == group[0]).all():
                break
            continue
        if crossing:
            near = near[part[near] != part[near + step]]
        near = near[(bands[near] == bands[near + step]).any(axis=1)]
        for i in near.tolist():
            if group[i] != group[i + step] and _similar(sets[order[i]], sets[order[i + step]], percent):
                group[group == group[i + step]] = group[i]
                links.append((order[i], order[i + step]))
    return links


def _confirmed_links(docs: DataFrame, entries: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between entries of one group that the full sets confirm."""
    placed = entries.join(groups, "node").select("node", "size", "root")
    totals = placed.groupBy("root").agg(F.sum("size").alias("total"))
    cut = totals.select("root", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts"))
    members = placed.join(cut, "root").select("node", "root", "parts").checkpoint()
    # Every part of a group meets every other one; a group of one part is there once.
    copied = members.agg(F.sum(F.col("parts").cast("long"))).first()[0] or 0
    mean = entries.agg(F.avg("size")).first()[0] or 0
    shards = max(1, int(copied * mean // PART_SHINGLES), entries.sparkSession.sparkContext.defaultParallelism)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"root": [], "i": [], "j": [], "part": [], "node": [], "hashes": []}
            places = zip(*[batch.column(c).to_pylist() for c in ("node", "root", "parts")], strict=True)
            for (node, root, parts), hashes in zip(places, shingle_sets(batch.column(1), shingle), strict=True):
                own = int(mix(np.array([node], dtype=np.int64).view(np.uint64))[0]) % parts
                for other in range(parts):
                    row = (root, min(own, other), max(own, other), own, node, hashes.tobytes())
                    for column, value in zip(rows.values(), row, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=_SENT)

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("i", "ascending"), ("j", "ascending"), ("node", "ascending")])
        keys = np.stack([table[c].to_numpy() for c in ("root", "i", "j")], axis=1)
        begin = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        node, part = table["node"].to_numpy(), table["part"].to_numpy()
        found = []
        for start, end in zip(begin, np.append(begin[1:], len(keys)), strict=True):
            sets = [np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in table["hashes"].slice(start, end - start)]
            found += [(node[start + a], node[start + b]) for a, b in spanning_links(sets, part[start:end], percent)]
        links = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    texts = docs.join(members, docs["id"] == members["node"]).select("id", "text", "node", "root", "parts")
    sent = texts.mapInArrow(send, "root long, i int, j int, part int, node long, hashes binary")
    shard = F.pmod(F.xxhash64("root", "i", "j"), F.lit(shards)).alias("shard")
    return sent.groupBy(shard).applyInArrow(confirm, "a long, b long")


_SENT = pa.schema(
    [("root", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("part", pa.int32()), ("node", pa.int64()), ("hashes", pa.binary())]
)


def similar_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of distinct ``shingle``-word shingles share at least ``percent`` of their union.

    Returns (id, n_shingles, component_id, kept) for each row: the size of the set, the
    smallest id that links reach, and whether that is the row's own. A-Z count as a-z. A
    text with fewer words is one shingle; null, empty and blank texts have an empty set
    and are linked with nothing. Ids are whole numbers and not null; repeated rows stay
    repeated, and rows that share an id are one document in the links.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = _sketches(texts, shingle).checkpoint()
    entries = marked.where("size > 0").groupBy("d1", "d2").agg(
        F.min("id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands")
    ).checkpoint()
    joined = connected_components(_band_links(entries))
    groups = joined.unionByName(joined.select(F.col("root").alias("node"), "root").distinct()).checkpoint()
    links = _confirmed_links(texts, entries, groups, shingle, percent)
    roots = connected_components(links)
    found = entries.join(roots, "node", "left").select("d1", "d2", F.coalesce("root", "node").alias("component_id"))
    labelled = marked.drop("bands").join(found, ["d1", "d2"], "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return labelled.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id")
    )
