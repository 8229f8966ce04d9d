"""Boosted-tree ensembles: how a fitted one is kept, saved, loaded and applied.

Every tree is a full binary tree in heap order: node ``i`` has the children
``2i+1`` (value at most the threshold) and ``2i+2``. A node that was not split
sends every row to its left child, so each row takes the same number of steps.
An ensemble has a few thousand nodes whatever it was trained on; it is saved as
one small Parquet table, a row per reached node, which any tool can read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.session import table_written

NODE_SCHEMA = (
    "kind string, learning_rate double, depth int, base double, features array<string>, "
    "tree int, node int, feature string, threshold double, gain double, rows long, value double"
)
# Rows scored together: small enough for the processor's cache.
SCORING_ROWS = 8192
# Leaves whose sets are one number.
WORD = 64


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A fitted ensemble; the arrays hold one row per tree and one column per node.

    ``feature`` is -1 where a node is not split. ``value`` is what a row that ends
    in the node adds to the score, with the learning rate applied; ``rows`` counts
    the training rows that reached the node.
    """

    kind: str
    learning_rate: float
    depth: int
    base: float
    features: tuple[str, ...]
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    def leaf_values(self) -> np.ndarray:
        """The value of each node of the last level: that of the leaf whose rows end there."""
        value, feature = self.value.copy(), self.feature
        for node in range(2**self.depth - 1):
            ended = feature[:, node] < 0
            value[ended, 2 * node + 1] = value[ended, node]
        return value[:, 2**self.depth - 1 :]

    @cached_property
    def cuts(self) -> list[np.ndarray]:
        """Per feature, the thresholds of all trees, ascending. A row's bin is how many of them its value exceeds."""
        return [np.unique(self.threshold[self.feature == f]) for f in range(len(self.features))]

    @cached_property
    def leaf_sets(self) -> np.ndarray:
        """The leaves that a row can still end in when only its bin of one feature is known.

        The axes are tree, feature, word and bin; bit ``i`` of word ``w`` stands for leaf ``64 * w + i``.
        """
        trees, leaves = np.arange(len(self.feature)), 2**self.depth
        bins = np.arange(max(len(c) for c in self.cuts) + 1)
        place = np.full(self.feature.shape, len(bins))
        for f, cuts in enumerate(self.cuts):
            at = self.feature == f
            place[at] = np.searchsorted(cuts, self.threshold[at])
        words = max(1, leaves // WORD)
        out = np.full((len(trees), len(self.features), words, len(bins)), np.uint64(2**WORD - 1))
        leaf = np.arange(words * WORD)
        bit = np.left_shift(np.uint64(1), (leaf % WORD).astype(np.uint64))
        for node in range(leaves - 1):
            level = (node + 1).bit_length() - 1
            width = leaves >> (level + 1)
            side = leaf // width - 2 * (node + 1 - 2**level)
            left, right = (np.where(side == s, bit, np.uint64(0)).reshape(words, WORD).sum(axis=1) for s in (0, 1))
            at = trees[self.feature[:, node] >= 0]
            goes_right = bins > place[at, node][:, None, None]
            out[at, self.feature[at, node]] &= ~np.where(goes_right, left[:, None], right[:, None])
        return out

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        """Per feature, the bin of every row of ``x``; NaN exceeds no threshold."""
        return [np.where(np.isnan(v), 0, np.searchsorted(cuts, v)) for cuts, v in zip(self.cuts, x.T)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Raw score per row of ``x``, whose columns follow ``features``.

        The leaves that all features leave open are those below the node where a row
        ends, and the first of them has its value.
        """
        words = self.leaf_sets.shape[2]
        values = np.zeros((len(self.feature), words, WORD + 1))
        leaves = self.leaf_values().reshape(len(values), words, -1)
        values[:, :, : leaves.shape[2]] = leaves
        used = [np.unique(np.maximum(f, 0)) for f in self.feature]
        out = np.full(len(x), self.base)
        for start in range(0, len(x), SCORING_ROWS):
            bins, total = self.bins(x[start : start + SCORING_ROWS]), out[start : start + SCORING_ROWS]
            for tree, features in enumerate(used):
                for word in range(words):
                    left = self.leaf_sets[tree, features[0], word].take(bins[features[0]])
                    for f in features[1:]:
                        left &= self.leaf_sets[tree, f, word].take(bins[f])
                    total += values[tree, word].take(np.bitwise_count((left & -left) - np.uint64(1)))
        return out

    def score_column(self, columns: Sequence[str | Column] | None = None) -> Column:
        """The raw score of a row; null if a feature is null or NaN.

        ``columns`` hold the features in the order of ``features``, by default under
        their own names.
        """

        @F.pandas_udf("double")
        def score(*values: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.column_stack([v.to_numpy(np.float64) for v in values])))

        inputs = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns or self.features]
        missing = F.lit(False)
        for c in inputs:
            missing = missing | c.isNull() | F.isnan(c)
        return F.when(~missing, score(*[F.coalesce(c, F.lit(0.0)) for c in inputs]))

    def nodes(self) -> list[tuple]:
        """One tuple per node that training rows reached, as in ``NODE_SCHEMA``."""
        common = (self.kind, float(self.learning_rate), self.depth, float(self.base), list(self.features))
        found = []
        for tree, node in zip(*np.nonzero(self.rows > 0)):
            f = int(self.feature[tree, node])
            split = (self.features[f], float(self.threshold[tree, node]), float(self.gain[tree, node]))
            split = split if f >= 0 else (None, None, None)
            at = (int(self.rows[tree, node]), float(self.value[tree, node]))
            found.append((*common, int(tree), int(node), *split, *at))
        return found

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the ensemble as one Parquet table, replacing an earlier one at ``path``."""
        spark.createDataFrame(self.nodes(), NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> Ensemble:
    """Reads an ensemble that :meth:`Ensemble.save` wrote."""
    table = spark.read.parquet(path).toPandas()
    one = table.iloc[0]
    features = tuple(one["features"])
    shape = (int(table["tree"].max()) + 1, 2 ** (int(one["depth"]) + 1) - 1)
    at = (table["tree"].to_numpy(), table["node"].to_numpy())
    index = {name: i for i, name in enumerate(features)}

    def grid(values, kind, empty) -> np.ndarray:
        out = np.full(shape, empty, kind)
        out[at] = values
        return out

    return Ensemble(
        str(one["kind"]),
        float(one["learning_rate"]),
        int(one["depth"]),
        float(one["base"]),
        features,
        grid([index.get(f, -1) for f in table["feature"]], np.int64, -1),
        grid(table["threshold"].fillna(np.inf), np.float64, np.inf),
        grid(table["gain"].fillna(0.0), np.float64, 0.0),
        grid(table["rows"], np.int64, 0),
        grid(table["value"], np.float64, 0.0),
    )


def load_if_saved(spark: SparkSession, path: str) -> Ensemble | None:
    """The ensemble saved at ``path``, or None if no finished one is there."""
    return load(spark, path) if table_written(spark, path) else None


def feature_gains(saved: DataFrame) -> DataFrame:
    """``feature, value``: average gain of the splits on each feature of a saved ensemble."""
    return saved.where("feature IS NOT NULL").groupBy("feature").agg(F.avg("gain").alias("value"))
