"""How far the sources of a corpus differ in their words, language by language.

Every source gives each term of its language a share, smoothed so that none is zero, and
two sources are compared by the sum of ``(p - q)^2 / q`` over all terms. Most terms are
equally rare in most sources, so shares are kept as run-length columns: the terms are
ordered so that equal counts lie together, each source's counts become runs, and for two
sources the sum takes one step per stretch in which both counts stay the same, times its
length.

The vocabulary is dealt out to tasks by term. Each one adds up its own part for every
pair of sources and finds its own most telling terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.packed import runs
from spendcast.llm.words import find_words, mix, text_chunks
from spendcast.session import ensure_checkpoint_dir

SHARE_UNIT = 1_000_000_000
#: Counts (terms times sources) that one task holds.
PART_CELLS = 1 << 22

# A-Z to a-z; ASCII bytes other than letters become blanks.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents per group and term, summed per run of texts only."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(c).dictionary_encode() for c in (1, 2))
            group_of = np.asarray(lang.indices).astype(np.uint64) * np.uint64(len(source.dictionary)) + np.asarray(source.indices).astype(np.uint64)
            for row, stop, data, offsets in text_chunks(batch.column(0)):
                words = find_words(_LETTERS[data], offsets)
                text = words.text_of()
                keys = words.hashes + mix(group_of[row:stop] + np.uint64(1))[text]
                order = np.argsort(keys, kind="stable")  # texts stay in order within a term
                begin = runs(keys[order])
                if not len(begin):
                    continue
                placed = text[order]
                changed = np.concatenate([[True], placed[1:] != placed[:-1]])
                changed[begin] = True
                one, raw = order[begin], words.data.tobytes()
                terms = [raw[b:e] for b, e in zip(words.begin[one], words.end[one], strict=True)]
                doc = pa.array(row + text[one])
                counts = np.diff(np.append(begin, len(order))), np.add.reduceat(changed.astype(np.int64), begin)
                columns = [batch.column(1).take(doc), batch.column(2).take(doc), pa.array(terms, pa.binary()).cast(pa.string()), *counts]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    return docs.select("text", "lang", "source").mapInArrow(job, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(unit * (count + 1) / (total + terms))`` per count, exact whatever the size."""
    distinct, inverse = np.unique(counts, return_inverse=True)
    exact = [1 + SHARE_UNIT * (int(c) + 1) // (total + terms) for c in distinct]
    return np.array(exact, dtype=np.int64)[inverse]


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def run_length_column(counts: np.ndarray, total: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts begins, and the share of its terms."""
    begin = runs(counts)
    return begin, shares(counts[begin], total, terms)


def run_length_distance(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """Sum of ``(p - q)^2 / q`` over two run-length columns of ``length`` terms, each term rounded down."""
    begin = np.union1d(one[0], other[0])
    p, q = (share[np.searchsorted(start, begin, side="right") - 1] for start, share in (one, other))
    return int((_distance(p, q) * np.diff(np.append(begin, length))).sum())


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Distance of every source to the others of its language, and its most telling terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls in them count as ''. Terms are
    runs of letters, A-Z counted as a-z, and those in fewer than ``min_docs`` documents
    of the language are left out. Returns (lang, source, part, item, value, rank): with
    part ``pair``, the distance to each other source; with part ``term``, up to ``top``
    terms that the source uses more than its language does, by their share of the
    distance to the language. Ranks start at 1 per source and part, largest value first,
    ties by item. Sources without terms are compared like any other, and a language in
    which no term is kept has distances of 0. Repeated rows count each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    per_source = count_terms(known).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    per_term = per_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = per_term.where(F.col("docs") >= min_docs).drop("docs").checkpoint()
    # One small row per source: the result has one per pair of them.
    vocabulary = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sums = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()
    totals: dict[str, dict[str, int]] = {}
    for lang, source in known.select("lang", "source").distinct().orderBy("lang", "source").collect():
        totals.setdefault(lang, {})[source] = 0
    for lang, source, n in sums:
        totals[lang][source] = n

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("term")
        lang = table["lang"][0].as_py()
        names, terms = list(totals[lang]), vocabulary[lang]
        place = {name: i for i, name in enumerate(names)}
        lists = table["sources"].combine_chunks()
        flat = lists.flatten()
        counts = np.zeros((len(names), len(table)), dtype=np.int64)
        row = [place[s] for s in flat.field("source").to_pylist()]
        counts[row, np.asarray(lists.value_parent_indices())] = np.asarray(flat.field("n"))
        size = list(totals[lang].values())

        common = shares(counts.sum(axis=0), sum(size), terms)
        rows: list[tuple] = []
        for i, source in enumerate(names):
            p = shares(counts[i], size[i], terms)
            at = np.flatnonzero((counts[i] > 0) & (p > common))
            value = _distance(p[at], common[at])
            best = np.argsort(-value, kind="stable")[:top]  # terms are in order, so ties are too
            found = table["term"].take(pa.array(at[best])).to_pylist()
            rows += [(lang, source, "term", t, v) for t, v in zip(found, value[best].tolist(), strict=True)]

        counts = counts[:, np.lexsort(counts)]
        columns = [run_length_column(c, n, terms) for c, n in zip(counts, size, strict=True)]
        for i, one in enumerate(columns):
            for j, other in enumerate(columns):
                if i != j:
                    rows.append((lang, names[i], "pair", names[j], run_length_distance(one, other, len(table))))
        return pa.table(dict(zip(_FOUND.names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in _FOUND.names}, schema=_FOUND)

    cells = max((vocabulary.get(lang, 0) * len(found) for lang, found in totals.items()), default=0)
    part = F.pmod(F.xxhash64("term"), F.lit(1 + cells // PART_CELLS)).alias("part")
    found = kept.groupBy("lang", part).applyInArrow(compare, "lang string, source string, part string, item string, value long").checkpoint()

    pairs = [(lang, a, "pair", b, 0) for lang, names in totals.items() for a in names for b in names if a != b and not vocabulary.get(lang)]
    unlike = found.where("part = 'pair'").unionByName(docs.sparkSession.createDataFrame(pairs, found.schema))
    summed = unlike.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.unionByName(found.where("part = 'term'")).withColumn("rank", F.row_number().over(ranks).cast("int"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


_FOUND = pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")] + [("value", pa.int64())])
