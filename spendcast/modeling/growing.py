"""Growing many boosted-tree ensembles together.

A learning-rate search fits the same table dozens of times: every rate once per
fold and once on all rows. Fitted one by one, each tree level of each fit is a
Spark job of its own, and nearly all the time goes into starting jobs. Here all
fits grow at once, so the number of jobs does not depend on the number of fits.

Rows whose features fall into the same bins take the same path through every tree and
always have the same score, so only their number and the sum of their labels matter.
They are added up once, before any tree grows. How many such groups there are depends
on the bins that occur together; it stops growing where the rows don't.

1. Features are cut into bins once, at quantiles of the whole table.
2. One aggregation gives each group its row count and label sum per held-out fold.
3. A table of at most ``BLOCK_GROUPS`` groups is one block. All tasks that hold groups
   send each fit its share of them, and the fit grows to its end in the task where the
   shares meet, all fits side by side. Groups that differ in the first feature only are
   added up together there (:class:`_Stretches`).
4. Rows that a fit did not train on are scored where they are, by its trees.

More groups than that are kept as several blocks and take one job per tree level:

1. A task adds up gradients, curvatures and row counts per node, feature and bin of its
   blocks.
2. The sums of a node meet in one task; their size depends on nodes and bins only,
   never on rows.
3. The best split of each node, a few numbers, goes to the driver, which sends the
   grown trees back with the next job.

Both ways give the same model to the last bit.

Gradients are rounded to whole numbers of a small fixed unit before they are added.
Whole sums don't depend on the order of adding, so the same table gives the same
model on any number of executors and partitions.

Trees are grown by second-order boosting: a split gains
``GL^2/(HL+1) + GR^2/(HR+1) - G^2/(H+1)``, a leaf adds ``-rate * G/(H+1)`` and a child
needs a curvature of at least 1. Scores start at the mean of the training labels, and the
first tree counts in full, so that few trees or a low rate still give scores of the right size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.modeling.trees import Ensemble
from spendcast.operators.ranking import running_totals
from spendcast.session import ensure_checkpoint_dir

# Groups of equally binned rows in a block: a task needs about 100 bytes for each.
BLOCK_GROUPS = 1 << 23
# Groups whose sums are added up at a time: small enough for the processor's cache.
STRIDE = 1 << 17
# Trees between two checkpoints of the running scores, which cut their lineage.
CHECKPOINT_TREES = 10
PENALTY = 1.0
LEAST_CURVATURE = 1.0
# Sums of gradients stay below 2^53, up to which doubles hold every whole number.
UNIT_BITS, SUM_BITS = 28, 52

STATE_SCHEMA = "fit int, block long, bins binary, rows binary, label binary, score binary"
SPLIT_SCHEMA = (
    "fit int, node int, feature int, cut int, gain double, "
    "g long, h long, n long, left_g long, left_h long, left_n long"
)
SUMS_SCHEMA = "fit int, node int, sums binary"


@dataclass(frozen=True)
class Fit:
    """One ensemble to grow: ``label`` is fitted on the rows whose ``fold`` is not ``held_out``.

    ``logistic`` labels are 0 or 1 and scores are log-odds; other labels are fitted
    by squared error. With ``held_out`` None all rows train.
    """

    kind: str
    label: str
    logistic: bool
    learning_rate: float
    fold: str | None = None
    held_out: int | None = None

    @property
    def view(self) -> tuple:
        """What the fit trains on: fits with the same view see the same row counts and label sums."""
        return self.label, self.logistic, None if self.held_out is None else self.fold, self.held_out

    def rate(self, tree: int) -> float:
        """The share of a tree's step that is taken."""
        return self.learning_rate if tree else 1.0


@dataclass
class _Tree:
    """A tree while it grows: cuts are bin numbers, and each node has its gradient, curvature and row sums in units."""

    depth: int
    feature: np.ndarray = field(init=False)
    cut: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    sums: np.ndarray = field(init=False)
    open: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.full(nodes, -1, np.int64)
        self.cut = np.full(nodes, np.iinfo(np.int64).max)
        self.gain = np.zeros(nodes)
        self.sums = np.zeros((nodes, 3), np.int64)
        self.open = np.zeros(1, np.int64)

    def split(self, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, gain: np.ndarray, *sums: np.ndarray) -> None:
        """Splits the nodes whose ``feature`` is not -1 and opens their children.

        ``sums`` are the three sums of each node, then those of its left child.
        """
        total, left = np.stack(sums[:3], axis=1), np.stack(sums[3:], axis=1)
        self.sums[node] = total
        found = feature >= 0
        node, total, left = node[found], total[found], left[found]
        self.feature[node], self.cut[node], self.gain[node] = feature[found], cut[found], gain[found]
        self.sums[2 * node + 1], self.sums[2 * node + 2] = left, total - left
        self.open = np.sort(np.concatenate([2 * node + 1, 2 * node + 2]))

    def values(self, rate: float, units: tuple[float, float]) -> np.ndarray:
        """What each node adds to the score of a row that ends there."""
        g, h = self.sums[:, 0] / units[0], self.sums[:, 1] / units[1]
        return -rate * g / (h + PENALTY)

    def steps(self, rate: float, units: tuple[float, float]) -> np.ndarray:
        """As :meth:`values`, with those of early leaves moved to where their rows are after all levels."""
        values = self.values(rate, units)
        for node in range(2**self.depth - 1):
            if self.feature[node] < 0:
                values[2 * node + 1] = values[node]
        return values


def bin_edges(data: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per feature, ascending thresholds that cut the rows into at most ``bins`` bins.

    Features with up to ``bins`` different values get every one of them as a bin,
    others bins of about equal row counts. Thresholds lie midway between values.
    """
    values = data.select(F.explode(F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])))
    counts = values.toDF("feature", "value").groupBy("feature", "value").agg(F.count("*").alias("rows"))
    placed = running_totals(counts.withColumn("distinct", F.lit(1)), ["rows", "distinct"], ["feature"], "value")
    totals = placed.groupBy("feature").agg(F.max("rows_upto").alias("all"), F.max("distinct_upto").alias("kinds"))
    by_rows = F.floor((F.col("rows_upto") - 1) * F.lit(bins) / F.col("all"))
    bucket = F.when(F.col("kinds") <= bins, F.col("distinct_upto")).otherwise(by_rows)
    edges = placed.join(F.broadcast(totals), "feature").groupBy("feature", bucket.alias("bucket"))
    found = edges.agg(F.min("value").alias("low"), F.max("value").alias("high")).orderBy("feature", "bucket").toPandas()
    out = []
    for f in features:
        low, high = (found.loc[found["feature"] == f, c].to_numpy() for c in ("low", "high"))
        out.append(high[:-1] + (low[1:] - high[:-1]) / 2)
    return out


def _gradients(rows: np.ndarray, label: np.ndarray, score: np.ndarray, fit: Fit, units: tuple[float, float]) -> tuple:
    """Sums of gradient, curvature and row count of every group, in whole units.

    ``label`` has the label sums in units already. The curvature of squared error is 1
    per row; None stands for it.
    """
    if not fit.logistic:
        return rows * np.rint(score * units[0]) - label, None, rows
    with np.errstate(over="ignore"):  # exp gives infinity there, and so a chance of 0
        chance = 1.0 / (1.0 + np.exp(-score))
    return rows * np.rint(chance * units[0]) - label, rows * np.rint(chance * (1.0 - chance) * units[1]), rows


def _node_of(bins: np.ndarray, tree: _Tree, levels: int, node: np.ndarray | None = None) -> np.ndarray:
    """The node each group is in ``levels`` steps below ``node``, by default the root; ``bins`` has one row per feature."""
    groups = bins.shape[1]
    flat, group = bins.ravel(), np.arange(groups)
    start, cut = np.maximum(tree.feature, 0) * groups, tree.cut
    node = np.zeros(groups, np.int64) if node is None else node
    for _ in range(levels):
        node = 2 * node + 1 + (flat[start.take(node) + group] > cut.take(node))
    return node


def _sums(bins: np.ndarray, parts: tuple, nodes: np.ndarray, node: np.ndarray, width: int, size: int) -> np.ndarray:
    """Gradients, curvatures and row counts per feature and bin of each of ``nodes``, in whole units.

    ``node`` is where every group is, in a tree of ``size`` nodes.
    """
    slot = np.full(size, len(nodes))
    slot[nodes] = np.arange(len(nodes))
    first = slot.take(node) * width
    out = np.empty((3, len(nodes), len(bins), width), np.int64)
    for f, column in enumerate(bins):
        cell = first + column
        for i in (2, 1, 0):
            if parts[i] is None:
                out[i, :, f] = out[2, :, f]
            else:
                added = np.bincount(cell, parts[i], (len(nodes) + 1) * width)
                out[i, :, f] = added[: len(nodes) * width].reshape(-1, width)
    return out


def _best_splits(sums: np.ndarray, units: tuple[float, float]) -> list[np.ndarray]:
    """Columns ``feature`` to ``left_n`` of ``SPLIT_SCHEMA``, one entry per node; feature -1 if none gains.

    Of equal gains the first feature and the lowest cut win.
    """
    nodes = sums.shape[1]
    total = sums[:, :, 0].sum(axis=2)
    left = sums.cumsum(axis=3)
    g, h = left[0] / units[0], left[1] / units[1]
    all_g, all_h = (total[i][:, None, None] / units[i] for i in (0, 1))
    gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
    allowed = (h >= LEAST_CURVATURE) & (all_h - h >= LEAST_CURVATURE)
    gain = np.where(allowed, gain, 0.0).reshape(nodes, -1)
    best = gain.argmax(axis=1)
    node = np.arange(nodes)
    feature, cut = np.divmod(best, sums.shape[3])
    found = gain[node, best]
    at_best = left.reshape(3, nodes, -1)[:, node, best]
    return [np.where(found > 0, feature, -1), cut, found, *total, *at_best]


def _mean_score(fit: Fit, units: tuple[float, float], g: int, n: int) -> float:
    """The score of the mean label, from the sums of all rows while their scores are 0."""
    mean = -g / units[0] / max(n, 1)
    if not fit.logistic:
        return mean
    chance = min(max(mean + 0.5, 1e-6), 1 - 1e-6)
    return math.log(chance / (1 - chance))


class _Stretches:
    """A block in which groups that differ in the first feature only lie side by side, in its order.

    There are far fewer such stretches than groups where the other features hang
    together, as frequency, total and mean do. A tree cuts a stretch into a few runs, each in
    one node, so all but the sums of the first feature are added up run by run.
    """

    def __init__(self, bins: np.ndarray, rows: np.ndarray, width: int) -> None:
        self.width, self.features, self.size = width, len(bins), len(rows)
        self.first = bins[0].astype(np.int64)
        new = (bins[1:, 1:] != bins[1:, :-1]).any(axis=0)
        self.start = np.concatenate([[0], np.flatnonzero(new) + 1])
        self.others = bins[1:, self.start].astype(np.int64)
        self.rows_upto = _upto(rows)
        # A bit per stretch and bin of the first feature tells whether there is such a group.
        place = np.repeat(np.arange(len(self.start)) * width, np.diff(self.start, append=self.size)) + self.first
        words = len(self.start) * width // 64 + 1
        self.present = np.zeros(words, np.uint64)
        np.bitwise_or.at(self.present, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        self.before = np.searchsorted(place, np.arange(words) * 64)

    def runs(self) -> _Runs:
        """All groups in the root."""
        return _Runs(self.start, np.arange(len(self.start)), np.zeros(len(self.start), np.int64))

    def sums(self, runs: _Runs, tree: _Tree, above: np.ndarray | None, parts: list[np.ndarray], upto: list[np.ndarray]) -> np.ndarray:
        """As :func:`_sums` for the open nodes of ``tree``, with 0 as row counts.

        ``above`` has the sums of their parents. Only the child with fewer groups is
        added up; the other has the rest.
        """
        if above is None:
            return self._added(runs, tree.open, len(tree.feature), parts, upto)
        pairs = tree.open.reshape(-1, 2)
        groups = np.bincount(runs.node, np.diff(runs.start, append=self.size), len(tree.feature))
        right = groups[pairs[:, 1]] < groups[pairs[:, 0]]
        added = self._added(runs, np.where(right, pairs[:, 1], pairs[:, 0]), len(tree.feature), parts, upto)
        out = np.empty((3, len(pairs), 2, *above.shape[2:]), np.int64)
        pair, place = np.arange(len(pairs)), right.astype(int)
        out[:, pair, place], out[:, pair, 1 - place] = added, above - added
        return out.reshape(3, -1, *above.shape[2:])

    def _added(self, runs: _Runs, nodes: np.ndarray, size: int, parts: list[np.ndarray], upto: list[np.ndarray]) -> np.ndarray:
        slot = np.full(size, -1)
        slot[nodes] = np.arange(len(nodes))
        slot = slot.take(runs.node)
        chosen = np.flatnonzero(slot >= 0)
        first, cells = slot.take(chosen) * self.width, len(nodes) * self.width
        start, end = runs.start.take(chosen), np.append(runs.start, self.size).take(chosen + 1)
        length = end - start
        done = np.concatenate([[0], np.cumsum(length)])
        added = np.zeros((len(parts), cells))
        cuts = np.unique(np.append(np.searchsorted(done[:-1], np.arange(0, done[-1], STRIDE)), len(chosen)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            groups = slice(start[a], end[b - 1])
            if len(chosen) < len(runs.start):
                groups = np.repeat(start[a:b] - done[a:b], length[a:b])
                groups += np.arange(done[a], done[b])
            cell = np.repeat(first[a:b], length[a:b])
            cell += self.first[groups]
            for i, part in enumerate(parts):
                added[i] += np.bincount(cell, part[groups], cells)
        out = np.zeros((3, len(nodes), self.features, self.width), np.int64)
        out[: len(parts), :, 0] = added.reshape(len(parts), -1, self.width)
        of_runs, stretch = [u.take(end) - u.take(start) for u in upto], runs.stretch.take(chosen)
        for f, column in enumerate(self.others, start=1):
            cell = first + column.take(stretch)
            for i, part in enumerate(of_runs):
                out[i, :, f] = np.bincount(cell, part, cells).reshape(-1, self.width)
        return out

    def _first_above(self, stretch: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """The place of the first group of a stretch, or after it, whose first feature is above ``cut``."""
        place = stretch * self.width + cut + 1
        word, bits = place >> 6, (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before.take(word) + np.bitwise_count(self.present.take(word) & bits)

    def descend(self, runs: _Runs, tree: _Tree) -> _Runs:
        """Moves all groups of split nodes to the children; those of leaves stay."""
        feature, cut = tree.feature.take(runs.node), tree.cut.take(runs.node)
        node = np.where(feature < 0, runs.node, 2 * runs.node + 1)
        whole = np.flatnonzero(feature > 0)
        node[whole] += self.others[feature[whole] - 1, runs.stretch[whole]] > cut[whole]
        parted = np.flatnonzero(feature == 0)
        middle = self._first_above(runs.stretch[parted], cut[parted])
        start, end = runs.start[parted], np.append(runs.start, self.size)[parted + 1]
        node[parted[middle <= start]] += 1
        inside = (middle > start) & (middle < end)
        parted, middle = parted[inside], middle[inside]
        copies = np.ones(len(node), np.int64)
        copies[parted] = 2
        of = np.repeat(np.arange(len(node)), copies)
        out = _Runs(runs.start.take(of), runs.stretch.take(of), node.take(of))
        second = parted + np.arange(1, len(parted) + 1)
        out.start[second] = middle
        out.node[second] += 1
        return out

    def count_rows(self, runs: _Runs, tree: _Tree) -> None:
        """Sets the row counts of a grown tree's nodes."""
        rows = np.diff(self.rows_upto.take(np.append(runs.start, self.size)))
        count = np.bincount(runs.node, rows, len(tree.feature)).astype(np.int64)
        for node in np.flatnonzero(tree.feature >= 0)[::-1]:
            count[node] = count[2 * node + 1] + count[2 * node + 2]
        tree.sums[:, 2] = count


@dataclass
class _Runs:
    """The first group of every run, the stretch it is part of and the node it is in."""

    start: np.ndarray
    stretch: np.ndarray
    node: np.ndarray


def _upto(part: np.ndarray) -> np.ndarray:
    """The sum of all values before each place, and of all."""
    out = np.zeros(len(part) + 1)
    np.cumsum(part, out=out[1:])
    return out


def _grow_in_task(bins, rows, label, fit: Fit, units, width: int, trees: int, depth: int) -> tuple[float, list[_Tree]]:
    """Base score and all trees of one fit over a table that is a single block."""
    table = _Stretches(bins, rows, width)
    strides = [slice(i, i + STRIDE) for i in range(0, len(rows), STRIDE)]
    g, _, n = _gradients(rows, label, np.zeros(len(rows)), fit, units)
    base = _mean_score(fit, units, g.sum(), n.sum())
    score, grown = np.full(len(rows), base), []
    parts = [np.empty(len(rows)), np.empty(len(rows)) if fit.logistic else rows]
    for i in range(trees):
        for at in strides:
            parts[0][at], h, _ = _gradients(rows[at], label[at], score[at], fit, units)
            if fit.logistic:
                parts[1][at] = h
        upto = [_upto(parts[0]), _upto(parts[1]) if fit.logistic else table.rows_upto]
        tree, runs, sums = _Tree(depth), table.runs(), None
        for _ in range(depth):
            if not len(tree.open):
                break
            sums = table.sums(runs, tree, sums, parts, upto)
            found = _best_splits(sums, units)
            tree.split(tree.open, *found)
            sums = sums[:, found[0] >= 0]
            runs = table.descend(runs, tree)
        table.count_rows(runs, tree)
        step = tree.values(fit.rate(i), units).take(runs.node)
        score += np.repeat(step, np.diff(runs.start, append=len(rows)))
        grown.append(tree)
    return base, grown


def _split_batch(fit: int, nodes: Sequence[int], columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = [pa.int32()] * 4 + [pa.float64()] + [pa.int64()] * 6
    names = [part.split()[0] for part in SPLIT_SCHEMA.split(", ")]
    data = [np.full(len(nodes), fit), np.asarray(nodes), *columns]
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(data, kinds)], names)


@dataclass
class _Table:
    """The groups of equally binned rows, copied once per fit, and how to take a step with all fits."""

    fits: list[Fit]
    units: list[tuple[float, float]]
    state: DataFrame | None
    blocks: int
    features: int
    width: int

    def grow_in_tasks(self, trees: int, depth: int) -> list[tuple[float, list[_Tree]]]:
        """Base score and trees of every fit, grown in one job, for a table of one block.

        A task then has all groups of a fit, so no sums have to meet.
        """
        me = self._stateless()

        def grown(batches):
            shares: dict[int, list[tuple]] = {}
            for batch in batches:
                for row, *columns, _ in me._unpack(batch):
                    shares.setdefault(row["fit"], []).append(columns)
            for i in list(shares):
                bins, rows, label = (np.concatenate(c, axis=-1) for c in zip(*shares.pop(i)))
                order = np.lexsort(bins)
                bins, rows, label = bins[:, order], rows[order], label[order]
                found = _grow_in_task(bins, rows, label, me.fits[i], me.units[i], me.width, trees, depth)
                yield pa.RecordBatch.from_pylist([{"fit": i, "trees": pickle.dumps(found)}], _GROWN_ARROW)

        done = self.state.mapInArrow(grown, "fit int, trees binary").collect()
        return [pickle.loads(r["trees"]) for r in sorted(done, key=lambda r: r["fit"])]

    def _unpack(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            bins = np.frombuffer(row["bins"], _bin_type(self.width)).reshape(self.features, -1)
            rows, label = np.frombuffer(row["rows"]), np.frombuffer(row["label"])
            yield row, bins, rows, label, np.zeros(len(rows)) if row["score"] is None else np.frombuffer(row["score"])

    def _stateless(self) -> _Table:
        """What tasks need of this object: all but the DataFrames."""
        return _Table(self.fits, self.units, None, self.blocks, self.features, self.width)

    def best_splits(self, trees: list[_Tree], level: int) -> pa.Table:
        """The best split of every open node of all fits, by one Spark job."""
        me = self._stateless()

        def sums_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for row, bins, *columns in me._unpack(batch):
                    fit = row["fit"]
                    if len(trees[fit].open):
                        parts = _gradients(*columns, me.fits[fit], me.units[fit])
                        node, size = _node_of(bins, trees[fit], level), len(trees[fit].feature)
                        yield fit, _sums(bins, parts, trees[fit].open, node, me.width, size)

        def partial(batches):
            for fit, sums in sums_of(batches):
                parts = [sums[:, i].tobytes() for i in range(sums.shape[1])]
                ids = [pa.array([fit] * len(parts), pa.int32()), pa.array(trees[fit].open, pa.int32())]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(parts, pa.binary())], ["fit", "node", "sums"])

        def merged(batches):
            added: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    part = np.frombuffer(row["sums"], np.int64)
                    key = (row["fit"], row["node"])
                    added[key] = added[key] + part if key in added else part
            for (fit, node), sums in added.items():
                sums = sums.reshape(3, 1, me.features, me.width)
                yield _split_batch(fit, [node], _best_splits(sums, me.units[fit]))

        tasks = self.state.sparkSession.sparkContext.defaultParallelism
        by_node = self.state.mapInArrow(partial, SUMS_SCHEMA).repartition(tasks, "fit", "node")
        return by_node.mapInArrow(merged, SPLIT_SCHEMA).toArrow()

    def add(self, trees: list[_Tree], values: list[np.ndarray]) -> None:
        """Adds each tree's values to the running scores of its fit."""
        me = self._stateless()

        def added(batches):
            for batch in batches:
                scores = []
                for row, bins, _, _, score in me._unpack(batch):
                    tree, value = trees[row["fit"]], values[row["fit"]]
                    scores.append((score + value.take(_node_of(bins, tree, tree.depth))).tobytes())
                yield batch.set_column(5, "score", pa.array(scores, pa.binary()))

        self.state = self.state.mapInArrow(added, STATE_SCHEMA)


def _larger(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``STRIDE`` rows, so that each fit scores many at a time."""
    held, rows = [], 0
    for batch in batches:
        held, rows = [*held, batch], rows + len(batch)
        if rows >= STRIDE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _held_out(data: DataFrame, fits: list[Fit], models: list[Ensemble], features: Sequence[str]) -> DataFrame:
    """``fit, label, score, rows``: every row of ``data`` scored by each fit that did not train on it."""
    held = [i for i, f in enumerate(fits) if f.held_out is not None]
    used = sorted({c for i in held for c in (fits[i].label, fits[i].fold)})

    def scored(batches):
        for batch in _larger(batches):
            x = np.column_stack([batch[f"feature_{i}"].to_numpy() for i in range(len(features))])
            values = {c: batch[c].to_numpy() for c in used}
            for i in held:
                at = np.flatnonzero(values[fits[i].fold] == fits[i].held_out)
                columns = [np.full(len(at), i, np.int32), values[fits[i].label][at].astype(float), models[i].scores(x[at])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.ones(len(at), np.int64))], names)

    names = ["fit", "label", "score", "rows"]
    inputs = [F.col(f).cast("double").alias(f"feature_{i}") for i, f in enumerate(features)]
    return data.select(*inputs, *used).mapInArrow(scored, "fit int, label double, score double, rows long")


def _bin_type(width: int) -> type:
    return np.uint8 if width <= 256 else np.uint16


def _keys(bins: np.ndarray) -> pa.Array:
    """The bins of every row or group as one binary value each; ``bins`` has one row per feature."""
    data = np.ascontiguousarray(bins.T)
    size = data.dtype.itemsize * data.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _with_bins(data: DataFrame, features: Sequence[str], edges: list[np.ndarray], others: Sequence[str]) -> DataFrame:
    """``bins``, all of a row's bin numbers as one value, beside the columns ``others``."""
    kind = _bin_type(max(len(e) for e in edges) + 1)

    def binned(batches):
        for batch in batches:
            bins = np.stack([np.searchsorted(e, batch[f].to_numpy()) for e, f in zip(edges, features)]).astype(kind)
            yield pa.RecordBatch.from_arrays([_keys(bins), *[batch[c] for c in others]], ["bins", *others])

    kept = data.select(*[F.col(f).cast("double") for f in features], *others)
    schema = ", ".join(["bins binary", *[f"`{c}` {t}" for c, t in kept.select(*others).dtypes]])
    return kept.mapInArrow(binned, schema)


def _pack(data: DataFrame, fits: list[Fit], features: Sequence[str], edges: list[np.ndarray], units) -> _Table:
    width = max(len(e) for e in edges) + 1
    labels = sorted({f.label for f in fits})
    folds = sorted({f.fold for f in fits if f.fold})
    wanted = data.select(*features, *[F.col(c).cast("double") for c in labels], *[F.col(c).cast("int") for c in folds])
    binned = _with_bins(wanted, features, edges, [*labels, *folds])
    views = {fit.view: unit for fit, (unit, _) in zip(fits, units)}
    place = {view: i for i, view in enumerate(views)}
    sums = []
    for (label, _, fold, held_out), unit in views.items():
        trains = F.lit(True) if held_out is None else F.col(fold) != held_out
        in_units = F.rint(F.col(label) * F.lit(unit)).cast("long")
        sums += [F.count_if(trains), F.coalesce(F.sum(F.when(trains, in_units)), F.lit(0))]
    names = [f"{part}_{i}" for i in place.values() for part in ("rows", "label")]
    groups = binned.groupBy("bins").agg(*[c.cast("double").alias(n) for c, n in zip(sums, names)]).checkpoint()
    blocks = max(1, math.ceil(groups.count() / BLOCK_GROUPS))

    def block_rows(block: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = b"".join(table["bins"].to_pylist())
        bins = np.frombuffer(keys, _bin_type(width)).reshape(-1, len(features)).T
        order = np.lexsort(bins)
        bins = bins[:, order].tobytes()
        views = {i: [table[f"{part}_{i}"].to_numpy()[order].tobytes() for part in ("rows", "label")] for i in place.values()}
        for i, fit in enumerate(fits):
            rows, label = views[place[fit.view]]
            row = {"fit": i, "block": block, "bins": bins, "rows": rows, "label": label, "score": None}
            yield pa.RecordBatch.from_pylist([row], _STATE_ARROW)

    def packed(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, BLOCK_GROUPS - size)
                held, size, batch = [*held, part], size + len(part), batch.slice(len(part))
                if size == BLOCK_GROUPS:
                    yield from block_rows(block, pa.Table.from_batches(held))
                    held, size, block = [], 0, block + 1
        if size:
            yield from block_rows(block, pa.Table.from_batches(held))

    if blocks == 1:  # a task per fit, so that free cores take the next one; logistic fits take longest and go first
        first = sorted(range(len(fits)), key=lambda i: not fits[i].logistic)
        task = F.get(F.array(*[F.lit(first.index(i)) for i in range(len(fits))]), F.col("fit"))
        state = groups.mapInArrow(packed, STATE_SCHEMA).repartitionById(len(fits), task)
    else:
        state = groups.repartition(blocks).mapInArrow(packed, STATE_SCHEMA)
        tasks = min(blocks * len(fits), max(data.sparkSession.sparkContext.defaultParallelism, blocks * len(fits) // 8))
        state = state.repartitionByRange(tasks, "block", "fit").checkpoint()
    return _Table(fits, units, state, blocks, len(features), width)


_STATE_ARROW = pa.schema(
    [("fit", pa.int32()), ("block", pa.int64())]
    + [(c, pa.binary()) for c in ("bins", "rows", "label", "score")]
)
_GROWN_ARROW = pa.schema([("fit", pa.int32()), ("trees", pa.binary())])


def _grow(table: _Table, depth: int) -> list[_Tree]:
    """One tree per fit on the present scores, all levels of all fits in step."""
    trees = [_Tree(depth) for _ in table.fits]
    for level in range(depth):
        found = table.best_splits(trees, level)
        fits, *columns = [c.to_numpy() for c in found.columns]
        for i, tree in enumerate(trees):
            tree.split(*[c[fits == i] for c in columns])
        if not any(len(tree.open) for tree in trees):
            break
    return trees


def _grow_in_step(table: _Table, trees: int, depth: int) -> list[tuple[float, list[_Tree]]]:
    """As :meth:`_Table.grow_in_tasks`, for tables of many blocks: a job per tree level for all fits."""
    roots = [_Tree(depth) for _ in table.fits]
    found = table.best_splits(roots, 0).to_pydict()
    base = dict(zip(found["fit"], zip(found["g"], found["n"])))
    base = [_mean_score(f, u, *base[i]) for i, (f, u) in enumerate(zip(table.fits, table.units))]
    table.add(roots, [np.full(len(roots[0].feature), b) for b in base])

    grown: list[list[_Tree]] = [[] for _ in table.fits]
    used: DataFrame | None = None
    for done in range(1, trees + 1):
        scored = table.state.persist()
        step = _grow(table, depth)
        if used is not None:
            used.unpersist()
        used = scored
        table.add(step, [t.steps(f.rate(done - 1), u) for t, f, u in zip(step, table.fits, table.units)])
        if done % CHECKPOINT_TREES == 0:
            table.state = table.state.checkpoint()
        for of_fit, tree in zip(grown, step):
            of_fit.append(tree)
    if used is not None:
        used.unpersist()
    return list(zip(base, grown))


def _ensemble(fit: Fit, units, base: float, grown: list[_Tree], features: Sequence[str], edges) -> Ensemble:
    feature = np.stack([t.feature for t in grown])
    cut = np.stack([t.cut for t in grown])
    threshold = np.full(feature.shape, np.inf)
    for f, thresholds in enumerate(edges):
        at = feature == f
        threshold[at] = thresholds[cut[at]]
    gain, rows = np.stack([t.gain for t in grown]), np.stack([t.sums[:, 2] for t in grown])
    value = np.stack([t.values(fit.rate(i), units) for i, t in enumerate(grown)])
    depth = grown[0].depth
    return Ensemble(fit.kind, fit.learning_rate, depth, base, tuple(features), feature, threshold, gain, rows, value)


def fit_together(
    data: DataFrame, fits: Sequence[Fit], features: Sequence[str], trees: int, depth: int, bins: int
) -> tuple[dict[Fit, Ensemble], DataFrame]:
    """Grows all ``fits`` over ``data``.

    Returns the ensembles of the fits that train on all rows, and ``fit, label,
    score, rows`` for the rows that the others held out, each of which counts as ``rows``;
    ``fit`` is the position in ``fits``. ``data`` should be a written or cached table without nulls in features
    and labels, and every fit needs rows to train on.
    """
    fits = list(fits)
    ensure_checkpoint_dir(data.sparkSession)
    labels = sorted({f.label for f in fits})
    rows, *largest = data.agg(F.count("*"), *[F.max(F.abs(c)) for c in labels]).first()
    unit = float(1 << min(UNIT_BITS, SUM_BITS - max(rows - 1, 1).bit_length()))
    scale = {c: unit / 2.0 ** math.ceil(math.log2(max(1.0, top))) for c, top in zip(labels, largest)}
    units = [(unit, unit) if f.logistic else (scale[f.label], 1.0) for f in fits]
    edges = bin_edges(data, features, bins)
    table = _pack(data, fits, features, edges, units)
    grown = table.grow_in_tasks(trees, depth) if table.blocks == 1 else _grow_in_step(table, trees, depth)
    models = [_ensemble(f, u, *found, features, edges) for f, u, found in zip(fits, units, grown)]
    return {f: m for f, m in zip(fits, models) if f.held_out is None}, _held_out(data, fits, models, features)
