"""Turn raw scores into probabilities, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.words import mix, run_hashes, span_hashes, word_chunks


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> DataFrame:
    """At most ``most`` labelled documents (id, text, label), the same ones on every run.

    Null labels and ids teach nothing. An id labelled more than once has its
    largest label, and one row even where its document is repeated.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    order = F.xxhash64(F.lit(seed), "id")
    own = docs.select(F.col(id_col).alias("id")).distinct()
    chosen = known.join(own, "id", "left_semi").orderBy(order, "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "text", "label")


def without_copies(examples: DataFrame, run: int = 5) -> DataFrame:
    """One example (id, text, label) of each group of near copies with one label, the one with the smallest id.

    Copies would make any word of theirs look like a sign of their label. Those
    with different labels all stay, as what they differ in tells the labels apart. Two
    texts count as copies if they agree in the smallest hash of their runs of
    words, under either of two orders of the hashes.
    """

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, words in word_chunks(batch.column(1), lower=True):
                at, hashes = run_hashes(words, run)
                text = np.searchsorted(words.first, at, side="right") - 1
                keys = [span_hashes(words.hashes, words.first[:-1], words.first[1:]) for _ in range(2)]
                full, first = np.unique(text, return_index=True)
                for key, order in zip(keys, (hashes, mix(hashes)), strict=True):
                    if len(full):
                        key[full] = np.minimum.reduceat(order, first)
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(k.view(np.int64)) for k in keys)], names=["id", "text", "label", "k1", "k2"])

    kind = examples.schema["id"].dataType.simpleString()
    out = examples.select("id", "text", "label").mapInArrow(job, f"id {kind}, text string, label int, k1 long, k2 long")
    for key in ("k1", "k2"):
        out = out.groupBy(key, F.col("label").alias("_label")).agg(F.min_by(F.struct("id", "text", "label", "k1", "k2"), "id").alias("x")).select("x.*")
    return out.select("id", "text", "label")


def fit_isotonic(scores: np.ndarray, labels: np.ndarray, prior: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """A rising step curve from score to the share of label 1, drawn a little towards the overall share.

    Returns its knots for ``calibrate``; without rows, a level curve at one half.
    """
    if not len(scores):
        return np.array([0.0]), np.array([0.5])
    overall = (labels.sum() + 0.5) / (len(labels) + 1)
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    values, first = np.unique(scores[order], return_index=True)
    ones = np.add.reduceat(labels[order].astype(float), first)
    rows = np.diff(np.append(first, len(scores)))
    for value, one, n in zip(values.tolist(), ones.tolist(), rows.tolist(), strict=True):
        pools.append([one, n, value * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    knots = np.array([s / n for _, n, s in pools])
    return knots, np.maximum.accumulate([(one + prior * overall) / (n + prior) for one, n, _ in pools])


def calibrate(curve: tuple[np.ndarray, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Probabilities between the knots of a fitted curve."""
    return np.interp(scores, *curve)
