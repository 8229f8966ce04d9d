"""How much each feature raises or lowers a customer's score.

The value of a set of features is the score when only they are known: in each tree,
splits on known features are followed, and at other splits both branches are averaged by
the training rows that took them. A feature's contribution is its Shapley value, the mean
of what it adds over all orders in which features can become known. Contributions and
the value of the empty set add up to the score.

Scoring stays a narrow step: each task explains its own rows. What the leaves of a tree
add to the score for a set of known features is looked up, eight leaves at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.modeling.trees import WORD, Ensemble

# Rows explained together: small enough for the processor's cache.
_ROWS = 4096


def _set_sums(model: Ensemble) -> np.ndarray:
    """What leaves add to the score when only the features of a set are known.

    The axes are tree, set, group of eight leaves and which of the eight are open. A leaf
    counts by the share of the training rows that took the branches of unknown features on the way to it.
    """
    trees, leaves = len(model.feature), 2**model.depth
    share = np.ones((len(model.features), trees, leaves))
    for node in range(leaves - 1):
        level = (node + 1).bit_length() - 1
        width = leaves >> (level + 1)
        first = 2 * width * (node + 1 - 2**level)
        at = np.flatnonzero(model.feature[:, node] >= 0)
        right = (model.rows[at, 2 * node + 2] / np.maximum(model.rows[at, node], 1))[:, None]
        share[model.feature[at, node], at, first : first + width] *= 1 - right
        share[model.feature[at, node], at, first + width : first + 2 * width] *= right
    sets = 1 << len(model.features)
    weight = np.zeros((trees, sets, max(leaves, WORD)))
    for s in range(sets):
        unknown = [f for f in range(len(model.features)) if not s >> f & 1]
        weight[:, s, :leaves] = model.leaf_values() * share[unknown].prod(axis=0)
    weight = weight.reshape(trees, sets, -1, 8)
    sums = np.zeros((*weight.shape[:3], 1))
    for bit in range(8):
        sums = np.concatenate([sums, sums + weight[..., bit, None]], axis=3)
    return sums


def set_values(model: Ensemble, x: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """For every row, the score when only the features of a set are known; bit f of a column's number stands for feature f.

    ``sums`` are those of :func:`_set_sums`, worked out here if not given.
    """
    sums = _set_sums(model) if sums is None else sums
    trees, sets, bytes_ = sums.shape[:3]
    out = np.full((sets, len(x)), model.base)
    for start in range(0, len(x), _ROWS):
        bins = model.bins(x[start : start + _ROWS])
        total = out[:, start : start + _ROWS]
        for tree in range(trees):
            known = [np.stack([w.take(b) for w in of], axis=1) for of, b in zip(model.leaf_sets[tree], bins)]
            left = [np.full_like(known[0], 2**WORD - 1)]
            for s in range(sets):
                if s:
                    left.append(left[s & (s - 1)] & known[(s & -s).bit_length() - 1])
                open_ = left[s].astype("<u8", copy=False).view(np.uint8)
                value = sums[tree, s, 0].take(open_[:, 0])
                for i in range(1, bytes_):
                    value += sums[tree, s, i].take(open_[:, i])
                total[s] += value
    return out.T


def shapley_values(values: np.ndarray, features: int) -> np.ndarray:
    """One column per feature from the values of all sets of features."""
    out = np.zeros((len(values), features))
    for f in range(features):
        for s in range(values.shape[1]):
            if not s >> f & 1:
                size = s.bit_count()
                weight = factorial(size) * factorial(features - size - 1) / factorial(features)
                out[:, f] += weight * (values[:, s | 1 << f] - values[:, s])
    return out


def contributions(model: Ensemble) -> Column:
    """Array of the raw score, the value without any feature, and each feature's contribution."""

    @F.pandas_udf("array<double>")
    def explain(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        sums = _set_sums(model)
        for columns in batches:
            values = set_values(model, np.column_stack([c.to_numpy(np.float64) for c in columns]), sums)
            parts = [values[:, -1:], values[:, :1], shapley_values(values, len(model.features))]
            yield pd.Series(list(np.hstack(parts)))

    return explain(*[F.col(c).cast("double") for c in model.features])
