"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. Features of the line and of its neighbours speak
for one or the other, and the field has weights for good and bad lines
following each other. Training starts with all lines as good as their
document; then lines of bad documents are labelled anew by the field itself,
as a bad document may have good lines. The chance of being good, weighted by
line length, is the document's quality, calibrated on the training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.llm.calibration import calibrate, fit_isotonic
from spendcast.llm.words import find_words, span_hashes, text_chunks

_KIND = np.full(256, 5)  # other symbols
_KIND[[*range(97, 123), *range(128, 256)]] = 0  # small letters and everything beyond ASCII
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 3
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 4


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the lines of some texts: one row per line, line lengths in bytes, and each text's first line.

    Shares of letters, capitals, digits, blanks, common punctuation and other
    symbols, of words equal to the one before, length and word length; whether
    the text has the line twice; then the same of the line before and after. An
    empty text has one empty line.
    """
    inside = np.setdiff1d(np.flatnonzero(data == 10) + 1, offsets)  # a final line break begins no line
    begin = np.sort(np.concatenate([inside, offsets[:-1]]))
    first = np.append(np.arange(len(offsets) - 1) + np.searchsorted(inside, offsets[:-1]), len(begin))
    end = np.append(begin[1:], len(data))
    size = end - begin
    sums = np.zeros((len(begin), 6))
    line_of = np.repeat(np.arange(len(begin)), size)
    sums += np.bincount(line_of * 6 + _KIND[data], minlength=6 * len(begin)).reshape(-1, 6)
    words = find_words(data, offsets)
    line_word = np.searchsorted(end, words.begin, side="right")
    n_words = np.bincount(line_word, minlength=len(begin))
    again = (words.hashes[1:] == words.hashes[:-1]) & (line_word[1:] == line_word[:-1])
    repeated = np.bincount(line_word[1:][again], minlength=len(begin))
    shares = sums / np.maximum(size, 1)[:, None]
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = span_hashes(data, begin, end - ((size > 0) & (data[np.maximum(end, 1) - 1] == 10) if len(data) else 0))
    order = np.lexsort((whole, text_of))
    same = (whole[order][1:] == whole[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    twice = np.zeros(len(begin))
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    own = np.column_stack(
        [shares, np.sqrt(shares[:, [1, 2, 4, 5]]), repeated / np.maximum(n_words, 1), np.sqrt(repeated / np.maximum(n_words, 1)), np.log1p(size) / 5, sums[:, [0, 1]].sum(axis=1) / np.maximum(n_words, 1) / 10, twice]
    )
    none = np.zeros((1, own.shape[1]))
    before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), size, first


@dataclass
class LineField:
    """Weights of the field: for features speaking for a good line, and from state to state (0 bad, 1 good)."""

    unary: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all texts at once: P(line is good), and expected counts of the four steps."""
        good = np.exp(np.clip(features @ self.unary, -30, 30))
        seen = np.column_stack([1 / (1 + good), good / (1 + good)])
        step = np.exp(self.steps - self.steps.max())
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        start, sizes = first[:-1][order], length[order]
        alpha, beta = seen.copy(), np.ones_like(seen)
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
        for t, n in enumerate(active):
            row = start[:n] + t
            if t:
                alpha[row] = (alpha[row - 1] @ step) * seen[row]
            alpha[row] /= alpha[row].sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            row = start[: active[t]] + t
            back = (beta[row] * seen[row]) @ step.T
            beta[row - 1] = back / back.sum(axis=1, keepdims=True)
        both = alpha * beta
        inner = np.ones(len(seen), dtype=bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        pairs = alpha[at - 1][:, :, None] * step * (seen[at] * beta[at])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def fit_field(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 3, steps: int = 150) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient steps; see the module for the relabelling."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    text_label = np.repeat(labels, np.diff(first))
    target = text_label.astype(float)
    inner = np.ones(len(target), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[at - 1].round().astype(int), target[at].round().astype(int)), 1)
        mean = [np.zeros(features.shape[1]), np.zeros((2, 2))]
        square = [np.zeros(features.shape[1]), np.zeros((2, 2))]
        for i in range(1, steps + 1):
            chance, expected = field.marginals(features, first)
            slopes = [features.T @ (target - chance) / len(target) - 1e-4 * field.unary, (seen - expected) / len(target) - 1e-4 * field.steps]
            for j, (slope, weights) in enumerate(zip(slopes, (field.unary, field.steps), strict=True)):
                mean[j] = 0.9 * mean[j] + 0.1 * slope
                square[j] = 0.99 * square[j] + 0.01 * slope**2
                weights += 0.1 * (mean[j] / (1 - 0.9**i)) / (np.sqrt(square[j] / (1 - 0.99**i)) + 1e-8)
        chance, _ = field.marginals(features, first)
        # In a bad document the worst line stays bad, whatever the others are.
        worst = np.repeat(np.minimum.reduceat(chance, first[:-1]), np.diff(first))
        target = np.where(text_label == 1, 1.0, (chance > 0.5) & (chance > worst))
    return field


def _document_quality(chance: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    weight = size + 1.0
    return np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def score_quality(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that a document has label 1, from its lines.

    ``examples`` (id, text, label) is a bounded sample, and the field is fitted
    to it on the driver. Returns (id, score, bad_lines, n_lines) for each row. A
    null text counts as an empty one, which is one empty line. Without examples
    every document scores one half.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(0)):
                features, size, first = line_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(row, stop - row),
                        pa.array([features[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary()),
                        pa.array([size[a:b].astype(np.int64).tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary()),
                    ],
                    names=["label", "features", "sizes"],
                )

    rows = examples.orderBy("id").select("text", "label").mapInArrow(measure, "label int, features binary, sizes binary").collect()
    field, curve = None, fit_isotonic(np.zeros(0), np.zeros(0))
    if rows:
        sizes = [np.frombuffer(r.sizes, np.int64) for r in rows]
        first = np.cumsum([0, *map(len, sizes)])
        features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(first[-1], -1).astype(float)
        labels = np.array([r.label for r in rows])
        field = fit_field(features, first, labels)
        curve = fit_isotonic(_document_quality(field.marginals(features, first)[0], np.concatenate(sizes), first), labels)

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column(1)):
                features, size, first = line_features(data, offsets)
                chance = field.marginals(features, first)[0] if field else np.ones(len(features))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, stop - row),
                        pa.array(calibrate(curve, _document_quality(chance, size, first))),
                        pa.array(np.add.reduceat((chance < 0.5).astype(np.int64), first[:-1])),
                        pa.array(np.diff(first).astype(np.int64)),
                    ],
                    names=[id_col, "score", "bad_lines", "n_lines"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(job, f"`{id_col}` {kind}, score double, bad_lines long, n_lines long")
