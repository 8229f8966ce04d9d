"""Explanations, profile periods and the jobs that report on customers and groups of them."""

from __future__ import annotations

import datetime as dt
import time
from itertools import permutations

import numpy as np
import pytest

from spendcast.modeling import boosted, explain
from spendcast.modeling.boosted import PROPENSITY, TreeSettings
from spendcast.modeling.trees import Ensemble
from spendcast.plans import models
from spendcast.plans.common import transactions

TINY = TreeSettings(trees=3, depth=2)


def value_by_hand(model, row, known) -> float:
    """The score when only ``known`` features are, by walking each tree."""

    def walk(tree, node):
        f = model.feature[tree, node]
        if f < 0:
            return model.value[tree, node]
        left, right = 2 * node + 1, 2 * node + 2
        if f in known:
            return walk(tree, right if row[f] > model.threshold[tree, node] else left)
        n = model.rows[tree]
        return (n[left] * walk(tree, left) + n[right] * walk(tree, right)) / n[node]

    return model.base + sum(walk(t, 0) for t in range(len(model.feature)))


def made_up_model(trees: int, depth: int) -> Ensemble:
    """Random splits of made-up rows; about one node in six is not split."""
    rng = np.random.default_rng(depth)
    shape = (trees, 2 ** (depth + 1) - 1)
    feature, rows = np.full(shape, -1), np.zeros(shape, np.int64)
    rows[:, 0] = 10**6
    for tree in range(trees):
        for node in range(2**depth - 1):
            if rows[tree, node] > 1 and rng.random() > 0.15:
                feature[tree, node] = rng.integers(4)
                rows[tree, 2 * node + 1] = left = rng.integers(1, rows[tree, node])
                rows[tree, 2 * node + 2] = rows[tree, node] - left
    threshold = np.where(feature < 0, np.inf, rng.integers(0, 50, shape) + 0.5)
    value = np.where(rows > 0, rng.normal(size=shape), 0.0)
    return Ensemble(PROPENSITY, 0.1, depth, 0.25, boosted.FEATURES, feature, threshold, np.zeros(shape), rows, value)


@pytest.mark.parametrize("depth", [2, 6, 8])
def test_scores_follow_the_splits_of_trees_of_any_depth(depth):
    model = made_up_model(5, depth)
    x = np.random.default_rng(1).integers(0, 51, (40, 4)).astype(float)
    x[0, 1] = np.nan
    by_hand = [value_by_hand(model, row, range(4)) for row in x]
    assert model.scores(x) == pytest.approx(by_hand)
    values = explain.set_values(model, x)
    assert values[:, 15] == pytest.approx(by_hand)
    assert values[:, 5] == pytest.approx([value_by_hand(model, row, (0, 2)) for row in x])


def test_explaining_a_row_costs_little_more_than_scoring_it_for_each_set_of_features():
    model = made_up_model(100, 6)
    x = np.random.default_rng(1).integers(0, 51, (4096, 4)).astype(float)

    def seconds(work) -> float:
        took = []
        for _ in range(3):
            start = time.process_time()
            work(model, x)
            took.append(time.process_time() - start)
        return min(took)

    assert seconds(explain.set_values) < 4 * 16 * seconds(Ensemble.scores)


def test_contributions_are_shapley_values(spark, small_dir):
    settings = TreeSettings(trees=4, depth=3)
    model = models.fitted_model(spark, small_dir, PROPENSITY, 0.3, settings)
    table = models.build_training_table(spark, small_dir).orderBy("customer_id").limit(12)
    rows = table.select("*", explain.contributions(model).alias("parts")).collect()
    for r in rows:
        x = [float(r[f]) for f in model.features]
        expected = np.zeros(4)
        for order in permutations(range(4)):
            for i, f in enumerate(order):
                expected[f] += value_by_hand(model, x, order[: i + 1]) - value_by_hand(model, x, order[:i])
        score, base, *by = r["parts"]
        assert by == pytest.approx(list(expected / 24)) and base == pytest.approx(value_by_hand(model, x, ()))
        assert score == pytest.approx(base + sum(by)) and score == pytest.approx(model.scores(np.array([x]))[0])
