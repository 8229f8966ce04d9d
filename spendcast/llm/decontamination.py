"""Find copies of benchmark items in training documents, edited ones too.

Pairs of neighbouring words of an item are its seeds. A copy whose alignment reaches the
least score keeps a certain number of them, however it was edited: matches less errors
come to ``least_score * n`` for an item of ``n`` words, and every error parts the matches
once more. So all seeds but that number, less one, are enough to hit every copy, and the
rarest ones in the documents are taken. Where a document has one, the item is aligned
with the words around it by Smith-Waterman, and the share of the item that the alignment
recovers is the score. Where the words around a seed have too few of the item's words for
the least score, the alignment is saved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.words import Words, find_words, run_hashes, text_chunks

#: Words in a seed; an item too short for copies to keep a pair has single words as seeds.
SEED_WORDS = 2


@dataclass
class Items:
    """A block of benchmark items: word hashes of each, and where its seeds are."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray  # distinct seed hashes, rising
    uses: np.ndarray  # (seed, item, kept) per place of an item that has a seed; a copy has at least ``kept`` of the item's

    def rarest(self, counts: np.ndarray) -> Items:
        """Only as many of each item's seeds as it takes to hit every copy, those with the lowest counts."""
        seed, item, kept = self.uses.T
        order = np.lexsort((counts[seed], item))
        seed, item, kept = seed[order], item[order], kept[order]
        own = np.bincount(item, minlength=len(self.words))[item]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        needed = place <= own - kept
        distinct, seed = np.unique(seed[needed], return_inverse=True)
        uses = np.unique(np.column_stack([seed, item[needed], kept[needed]]), axis=0)
        return Items(self.ids, self.words, self.seeds[distinct], uses)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences: its score and the place after its end in ``region``.

    A match gives one point; a replaced, missing or added word costs one.
    """
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(region == word, 1, -1))
        row = np.maximum.accumulate(step + places) - places
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    for row, _, data, offsets in text_chunks(texts):
        yield row, find_words(data, offsets, plain=True)


def _read_items(rows: list, least_score: float) -> Items:
    words = []
    for _, found in _words(pa.array([r.text for r in rows], pa.string())):
        words += np.split(found.hashes, found.first[1:-1])
    seeds, uses = [], []
    for i, own in enumerate(words):
        if len(own):
            pairs = math.ceil(least_score * len(own) - 1)  # that every copy keeps
            n, kept = (SEED_WORDS, pairs) if pairs > 0 else (1, max(1, math.ceil(least_score * len(own))))
            found = Words(own, own[:0], own[:0], own, np.array([0, len(own)]))
            seeds.append(run_hashes(found, n)[1])
            uses += [(i, kept)] * len(seeds[-1])
    if not seeds:
        return Items([], [], np.zeros(0, dtype=np.uint64), np.zeros((0, 3), dtype=np.int64))
    distinct, back = np.unique(np.concatenate(seeds), return_inverse=True)
    return Items([r.id for r in rows], words, distinct, np.column_stack([back, np.array(uses)]))


def _seed_counts(source: DataFrame, items: Items) -> np.ndarray:
    """How often each seed occurs in the documents."""
    seeds = items.seeds

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds), dtype=np.int64)
        for batch in batches:
            for _, words in _words(batch.column(1)):
                total += np.bincount(_hits(words, seeds)[1], minlength=len(seeds))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([seen, total[seen]], names=["seed", "n"])

    counts = np.zeros(len(seeds), dtype=np.int64)
    if len(seeds):
        found = source.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
        counts[found["seed"].to_numpy()] = found["n"].to_numpy()
    return counts


def _hits(words: Words, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a run of texts that have a seed, and which."""
    places, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for n in (1, SEED_WORDS):
        at, hashes = run_hashes(words, n)
        near = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
        hit = seeds[near] == hashes
        places.append(at[hit])
        found.append(near[hit])
    return np.concatenate(places), np.concatenate(found)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_score: float = 0.5,
    block_items: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a copy of, exact or edited.

    Returns (id, item id, score, first_word, last_word) with the score from
    ``least_score`` to 1 and the copy's place in the document, counting words
    from 0; one row per pair and repeated row, the best copy. Case and ASCII
    punctuation don't matter. Null and wordless texts and items match nothing.
    Items go to the tasks in blocks of at most ``block_items``, one after the other.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).dropna()
    count = items.count()
    blocks = max(1, -(-count // block_items))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    kind = docs.schema[id_col].dataType.simpleString()
    result = f"`{id_col}` {kind}, `{item_col}` long, score double, first_word long, last_word long"
    source, found = docs.select(id_col, text_col), None
    for block in range(blocks):
        read = _read_items(numbered.where(F.col("block") == block).orderBy("id", "text").collect(), least_score)
        own = _find_block(source, read.rarest(_seed_counts(source, read)), least_score, result)
        found = own if found is None else found.union(own)
    return found


def _find_block(source: DataFrame, items: Items, least_score: float, result: str) -> DataFrame:
    seeds, uses = items.seeds, items.uses
    first_use = np.searchsorted(uses[:, 0], np.arange(len(seeds) + 1))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, words in _words(batch.column(1)) if len(seeds) else ():
                at, seed = _hits(words, seeds)
                n = first_use[seed + 1] - first_use[seed]
                place = np.repeat(at, n)
                item = uses[np.repeat(first_use[seed] + n - np.cumsum(n), n) + np.arange(n.sum()), 1]
                text = np.searchsorted(words.first, place, side="right") - 1
                rows += [(row + t, *x) for t, *x in _aligned(words, items, text, item, place, least_score)]
            text, item, score, begin, end = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text, pa.int64())), pa.array([items.ids[i] for i in item], pa.int64()), pa.array(score, pa.float64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64())],
                names=[c.split(" ")[0].strip("`") for c in result.split(", ")],
            )

    return source.mapInArrow(match, result)


def _aligned(words: Words, items: Items, text: np.ndarray, item: np.ndarray, place: np.ndarray, least_score: float) -> list[tuple]:
    """The best alignment of each text and item that share a seed, if it is good enough."""
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    if not len(text):
        return []
    order = np.lexsort((place, item, text))
    text, item, place = text[order], item[order], place[order]
    size = np.array([len(w) for w in items.words], dtype=np.int64)[item]
    # Seeds further apart than twice the item belong to different copies.
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (place[1:] - place[:-1] > 2 * size[1:])
    begin = np.flatnonzero(new)
    for a, b in zip(begin.tolist(), np.append(begin[1:], len(text)).tolist(), strict=True):
        t, i, n = int(text[a]), int(item[a]), int(size[a])
        low = max(int(words.first[t]), int(place[a]) - 2 * n)
        region = words.hashes[low : min(int(words.first[t + 1]), int(place[b - 1]) + 2 * n + SEED_WORDS)]
        if np.isin(items.words[i], region).sum() / n < least_score:  # no alignment has more matches
            continue
        points, end = align(items.words[i], region)
        score = points / n
        if score >= least_score and score > best.get((t, i), (0.0,))[0]:
            _, back = align(items.words[i][::-1], region[:end][::-1])
            origin = low - int(words.first[t])
            best[t, i] = score, origin + end - back, origin + end - 1
    return [(t, i, *x) for (t, i), x in best.items()]
