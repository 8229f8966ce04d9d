"""Ranked lexical search without an index of the documents.

The terms of all queries form one Aho-Corasick automaton, which is broadcast. Each
document streams through it once, and the automaton's outputs are the term counts that
ranking needs. Every term stands between two blanks in the automaton, and every character
outside terms becomes a blank in the text, so "art" isn't found in "party".

The counts of a document take a fraction of its text. They are kept while document
frequencies are added up; then each task ranks its documents for every query and passes on
its best ones only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.words import text_chunks
from spendcast.session import ensure_checkpoint_dir

#: Query terms, repeats included, in one automaton; more queries are answered in blocks of about this size.
BLOCK_TERMS = 1_000_000
# Scores of documents for items that are added up at once.
_SCORES_TOGETHER = 1 << 21

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# A-Z to a-z; bytes of no term become blanks.
_CLEAN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_COUNTED = "docs binary, lengths binary, found binary, terms binary, counts binary"


def query_terms(text: str | None) -> list[str]:
    """The terms of a query, repeats included."""
    return _TERM.findall((text or "").encode().translate(_CLEAN).decode())


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("\n", -1)  # an automaton needs an entry; cleaned texts have no line ends
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per run of documents: their ids, lengths in terms, and how often each query term is in them."""
    shared = docs.sparkSession.sparkContext.broadcast(_automaton(terms))

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, number = shared.value, itemgetter(1)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                clean = data.tobytes().translate(_CLEAN)
                lengths, found, numbers, counts = [], [], [], []
                for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
                    text = clean[begin:end]
                    tally = Counter(map(number, automaton.iter(f" {text.decode()} ")))
                    lengths.append(len(text.split()))
                    found.append(len(tally))
                    numbers += tally.keys()
                    counts += tally.values()
                arrays = [ids[row:stop], np.array(lengths, np.int64), *[np.array(x, np.int32) for x in (found, numbers, counts)]]
                names = [part.split()[0] for part in _COUNTED.split(", ")]
                yield pa.RecordBatch.from_pydict({n: pa.array([a.tobytes()], pa.binary()) for n, a in zip(names, arrays, strict=True)})

    return docs.mapInArrow(job, _COUNTED)


def _statistics(counted: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each query term."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(terms, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for lengths, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held += np.bincount(np.frombuffer(numbers, np.int32), minlength=terms)
                size = np.frombuffer(lengths, np.int64)
                totals += (np.count_nonzero(size), size.sum())
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([np.append(term, [-1, -2]), np.append(held[term], totals)], names=["term", "n"])

    sums = counted.select("lengths", "terms").mapInArrow(job, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in sums.collect()}
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(t, 0) for t in range(terms)], np.int64)


def _rank(items: list[tuple], docs: DataFrame, top: int) -> DataFrame:
    """(position, item_id, doc_id, score): at least the ``top`` best documents of each item."""
    spark = docs.sparkSession
    texts = [query_terms(text) for _, text in items]
    terms = sorted({t for found in texts for t in found})
    counted = _count_terms(docs, terms).checkpoint()
    total, length, held = _statistics(counted, len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(h) + 1))) for h in held], np.int64)

    # For each term the items that hold it and how often, one after the other.
    place = {t: i for i, t in enumerate(terms)}
    pairs = sorted((place[t], i, n) for i, found in enumerate(texts) for t, n in Counter(found).items())
    of_term, item, repeats = np.array(pairs, np.int64).reshape(-1, 3).T
    first = np.searchsorted(of_term, np.arange(len(terms) + 1))
    shared = spark.sparkContext.broadcast((weight, item, repeats, first))

    def best(scores: np.ndarray, ids: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, item))
        scores, ids, item = scores[order], ids[order], item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < top
        return scores[kept], ids[kept], item[kept]

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, item, repeats, first = shared.value
        found_best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(items))  # the score a document needs to be among an item's best
        for batch in batches:
            for row in batch.to_pylist():
                ids, size = (np.frombuffer(row[c], np.int64) for c in ("docs", "lengths"))
                found, numbers, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("found", "terms", "counts"))
                doc = np.repeat(np.arange(len(ids)), found)
                norm = 75 + 25 * size * total // max(length, 1)
                value = weight[numbers] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[doc]))
                together = max(1, _SCORES_TOGETHER // len(items))
                for begin in range(0, len(ids), together):
                    part = slice(*np.searchsorted(doc, (begin, begin + together)))
                    term = numbers[part]
                    width = first[term + 1] - first[term]
                    at = np.repeat(first[term] - np.cumsum(width) + width, width) + np.arange(width.sum())
                    own = ids[begin : begin + together]
                    cell = np.repeat(doc[part] - begin, width) * len(items) + item[at]
                    # Whole numbers far below 2**53, which doubles add exactly.
                    scores = np.bincount(cell, np.repeat(value[part], width) * repeats[at], len(own) * len(items))
                    cell = np.flatnonzero(scores >= np.tile(least, len(own)))
                    new = scores[cell].astype(np.int64), own[cell // len(items)], cell % len(items)
                    found_best = best(*[np.concatenate(x) for x in zip(found_best, new, strict=True)])
                    ends = np.searchsorted(found_best[2], np.arange(len(items)), side="right")
                    full = np.flatnonzero(np.bincount(found_best[2], minlength=len(items)) == top)
                    least[full] = found_best[0][ends[full] - 1]
        scores, ids, item = found_best
        yield pa.RecordBatch.from_arrays([item, ids, scores], names=["position", "doc", "score"])

    return counted.mapInArrow(job, "position long, doc long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The ``top`` best-scoring documents of every item: (item, rank, id, score).

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z
    count as a-z. A document's score adds up, over the item's terms with repeats, a weight
    for rare terms times a share that grows with the term's count in the document and
    shrinks with the document's length, all in whole numbers. Equal scores go by ascending
    id. Documents that share no term with an item aren't returned for it, so null and empty
    texts never are, on either side. Document ids are whole numbers; rows without one are
    left out. Repeated rows of either table are ranked each on their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item"), F.col("text").alias("query")).checkpoint()
    size = queries.agg(F.sum(F.length("query"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_TERMS)
    kind = items.schema[item_col].dataType.simpleString()
    out = spark.createDataFrame([], f"{item_col} {kind}, rank int, {id_col} long, score long")
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("item", "query"), F.lit(blocks)) == block)
        rows = [tuple(r) for r in mine.collect()]
        if not rows:
            continue
        ranks = Window.partitionBy("position").orderBy(F.desc("score"), "doc")
        ranked = _rank(rows, texts, top).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"position long, item {kind}")
        found = ranked.join(F.broadcast(names), "position").select(
            F.col("item").alias(item_col), F.col("rank").cast("int"), F.col("doc").alias(id_col), "score"
        )
        out = out.unionByName(found)
    return out
