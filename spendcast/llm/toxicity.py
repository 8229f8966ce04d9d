"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Features are words and word beginnings whose presence goes along with the
label in the examples. The examples are indexed by feature in blocks that
know their largest weight, so whole blocks are skipped once they cannot hold a
nearer example. The nearest examples vote, nearer ones with more weight, and
the votes are calibrated on the examples themselves, each scored without itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.calibration import calibrate, fit_isotonic, without_copies
from spendcast.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\W_]+")
#: Lengths of the word beginnings that can become features; they are written with a trailing *.
STEMS = (4, 5, 6)
BLOCK = 32


def _features(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) > n}


class FeatureFinder:
    """Counts the chosen features of a text in one pass over it."""

    def __init__(self, names: list[str]):
        self.automaton = ahocorasick.Automaton()
        grouped: dict[str, list[tuple[int, bool]]] = {}
        for i, name in enumerate(names):
            grouped.setdefault(name.rstrip("*"), []).append((i, name.endswith("*")))
        for key, uses in grouped.items():
            self.automaton.add_word(key, (len(key), uses))
        if grouped:
            self.automaton.make_automaton()

    def __call__(self, text: str) -> tuple[tuple[int, int], ...]:
        """(feature, count) pairs, by feature."""
        if not len(self.automaton):
            return ()
        text = text.lower()
        found: Counter[int] = Counter()
        for end, (size, uses) in self.automaton.iter(text):
            begin = end - size
            if begin >= 0 and text[begin].isalnum():
                continue
            open_ended = end + 1 < len(text) and text[end + 1].isalnum()
            for feature, stem in uses:
                if stem == open_ended:
                    found[feature] += 1
        return tuple(sorted(found.items()))


class ExampleIndex:
    """Labelled examples under an inverted index with block maxima.

    Each feature lists, for every block of examples that has it, the block's
    largest weight and where its postings are. ``nearest`` scores blocks in the
    order of their upper bounds and stops when no other can hold a nearer example.
    """

    def __init__(self, ids: list[int], labels: list[int], counts: list[tuple[tuple[int, int], ...]], frequency: np.ndarray, total: int):
        self.idf = np.log((1 + total) / (1 + frequency)) + 1
        order = sorted(range(len(ids)), key=lambda i: (max(counts[i], key=lambda x: self.idf[x[0]] * x[1], default=(-1, 0))[0], ids[i]))
        self.ids = np.array([ids[i] for i in order], dtype=np.int64)
        self.labels = np.array([labels[i] for i in order], dtype=float)
        self.vectors = [self.weigh(counts[i]) for i in order]
        lists: dict[int, tuple[list[int], list[float]]] = {}
        for row, (features, weights) in enumerate(self.vectors):
            for f, w in zip(features.tolist(), weights.tolist(), strict=True):
                at = lists.setdefault(f, ([], []))
                at[0].append(row)
                at[1].append(w)
        self.postings = {}
        for f, (rows, weights) in lists.items():
            held, values = np.array(rows), np.array(weights)
            blocks, first = np.unique(held // BLOCK, return_index=True)
            self.postings[f] = (held, values, blocks, np.append(first, len(held)), np.maximum.reduceat(values, first))
        self.blocks = -(-len(ids) // BLOCK)

    def weigh(self, counts: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        """Features and their TF-IDF weights, scaled to length one."""
        features = np.array([f for f, _ in counts], dtype=np.int64)
        weights = np.array([1 + math.log(n) for _, n in counts]) * self.idf[features] if counts else np.zeros(0)
        return features, weights / max(np.sqrt(np.sum(weights * weights)), 1e-300)

    def nearest(self, vector: tuple[np.ndarray, np.ndarray], k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples that share a feature; ties to the smaller id."""
        terms = [(w, self.postings[f]) for f, w in zip(vector[0].tolist(), vector[1].tolist(), strict=True) if f in self.postings]
        bound = np.zeros(self.blocks)
        for weight, (_, _, blocks, _, most) in terms:
            bound[blocks] += weight * most
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        rows, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and (len(rows) < k or bound[order[at]] >= cosines[-1] - 1e-9):
            part = np.sort(order[at : at + step])
            scores = np.zeros((len(part), BLOCK))
            for weight, (held, values, blocks, first, _) in terms:
                place = np.searchsorted(blocks, part)
                for i in np.flatnonzero((place < len(blocks)) & (blocks[np.minimum(place, len(blocks) - 1)] == part)).tolist():
                    span = slice(first[place[i]], first[place[i] + 1])
                    scores[i, held[span] % BLOCK] += weight * values[span]
            new = (part[:, None] * BLOCK + np.arange(BLOCK))[scores > 0]
            rows, cosines = np.append(rows, new), np.append(cosines, scores[scores > 0])
            keep = rows != without
            rows, cosines = rows[keep], cosines[keep]
            best = np.lexsort((self.ids[rows], -np.round(cosines, 12)))[:k]
            rows, cosines = rows[best], cosines[best]
            at, step = at + step, 2 * step
        return rows, cosines

    def vote(self, rows: np.ndarray, cosines: np.ndarray, base: float) -> float:
        """Share of label 1 among the neighbours, weighted by nearness, drawn a little towards ``base``."""
        weights = 1 / (0.05 + np.maximum(0, 1 - cosines))
        return float((weights @ self.labels[rows] + base) / (weights.sum() + 1))


def choose_features(examples: DataFrame, least_count: int = 5, least_z: float = 5.0) -> list[tuple[str, int]]:
    """Features that go along with the label, for or against it, with the number of examples that have them."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        marked: Counter[str] = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1), strict=True):
                found = _features(text.as_py())
                seen.update(found)
                if label.as_py():
                    marked.update(found)
        names = list(seen)
        yield pa.RecordBatch.from_pydict({"name": names, "n": [seen[x] for x in names], "ones": [marked[x] for x in names]}, schema=pa.schema([("name", pa.string()), ("n", pa.int64()), ("ones", pa.int64())]))

    total, ones = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < total:
        return []
    share = ones / total
    counts = examples.select("text", "label").mapInArrow(job, "name string, n long, ones long").groupBy("name").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    z = F.abs(F.col("ones") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    return [(r.name, r.n) for r in counts.where((F.col("n") >= least_count) & (z >= least_z)).orderBy("name").collect()]


def score_toxicity(docs: DataFrame, examples: DataFrame, k: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a text has label 1, with the examples that say so.

    ``examples`` (id, text, label) is a bounded sample, of which near copies with
    one label count once; its index goes to every task. Returns (id, score, evidence) for each row, the evidence being the ids
    of the nearest examples, nearest first. A text without any feature, such as
    a null or empty one, has no neighbours and scores as such examples do.
    Without examples of both labels every text scores alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    examples = without_copies(examples).checkpoint()
    chosen = choose_features(examples)
    finder = FeatureFinder([name for name, _ in chosen])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([[f for f, _ in x] for x in found], pa.list_(pa.int32())), pa.array([[n for _, n in x] for x in found], pa.list_(pa.int32()))],
                names=["id", "label", "features", "counts"],
            )

    kind = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInArrow(read, f"id {kind}, label int, features array<int>, counts array<int>").orderBy("id").collect()
    bare = [r.label for r in rows if not r.features]
    base = (sum(r.label for r in rows) + 0.5) / (len(rows) + 2)
    bare_score = (sum(bare) + base) / (len(bare) + 1)
    known = [r for r in rows if r.features]
    index = ExampleIndex(
        [r.id for r in known],
        [r.label for r in known],
        [tuple(zip(r.features, r.counts, strict=True)) for r in known],
        np.array([n for _, n in chosen], dtype=float),
        len(rows),
    )
    votes = np.array([index.vote(*index.nearest(v, k, without=i), base) for i, v in enumerate(index.vectors)])
    curve = fit_isotonic(votes, index.labels)

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[float, list[int]]] = {(): (bare_score, [])}
        for batch in batches:
            scored = []
            for text in batch.column(1):
                counts = finder(text.as_py() or "")
                if counts not in seen:
                    near = index.nearest(index.weigh(counts), k)
                    seen[counts] = float(calibrate(curve, np.array(index.vote(*near, base)))), index.ids[near[0]].tolist()
                scored.append(seen[counts])
            scores, evidence = zip(*scored, strict=True) if scored else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=[id_col, "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(job, f"`{id_col}` {kind}, score double, evidence array<long>")
