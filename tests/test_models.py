"""Model properties on a learnable table, model files and what-if scoring.

The feature table is generated by a fixed rule so the labels are learnable:
a purchase follows when the last purchase is recent, and its value follows
the spend per purchase. Scenario rows are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.modeling import boosted, growing, importance, scoring, search, trees
from spendcast.modeling.boosted import PROPENSITY, SPEND, TreeSettings
from spendcast.operators.segments import grouped_roc_auc, roc_auc_value
from tests.test_plans import plan_text

SMALL = TreeSettings(trees=5, depth=3, bins=256)


@pytest.fixture(scope="module")
def learnable(spark):
    rows = []
    for cid in range(1000):
        recency = -float(cid * 37 % 365)
        frequency = 1 + cid % 7
        mean = 10.0 + cid % 13
        flag = 1 if recency > -120 else 0
        rows.append((cid, recency, frequency, frequency * mean, mean, flag * 2 * mean, flag))
    return spark.createDataFrame(
        rows,
        "customer_id long, recency double, frequency long, transAmount_sum double, transAmount_mean double, "
        "trans_90_total double, trans_90_flag int",
    )


@pytest.fixture(scope="module")
def fitted(learnable, tmp_path_factory):
    train = learnable.where("customer_id < 800")
    spend, propensity = boosted.fit_kinds(train, 0.2, SMALL).values()
    root = tmp_path_factory.mktemp("models")
    spend.save(train.sparkSession, f"{root}/spend")
    propensity.save(train.sparkSession, f"{root}/propensity")
    return spend, propensity, str(root)


def test_models_learn_held_out_rows(learnable, fitted):
    spend, propensity, _ = fitted
    test = learnable.where("customer_id >= 800")
    scored = boosted.score(spend, propensity, test).cache()
    assert roc_auc_value(scored, "pred_prob", "trans_90_flag") > 0.95
    mean = learnable.where("customer_id < 800").agg(F.avg("trans_90_total")).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.col("pred_trans") - F.col("trans_90_total"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("trans_90_total"))).alias("baseline"),
    ).first()
    assert errors["mae"] < errors["baseline"] / 4
    probs = scored.agg(F.min("pred_prob"), F.max("pred_prob")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_saved_models_score_identically(spark, learnable, fitted):
    spend, propensity, root = fitted
    before = boosted.score(spend, propensity, learnable).select("customer_id", "pred_trans", "pred_prob")
    reloaded = boosted.score(trees.load(spark, f"{root}/spend"), trees.load(spark, f"{root}/propensity"), learnable)
    after = reloaded.select("customer_id", "pred_trans", "pred_prob")
    assert {tuple(r) for r in before.collect()} == {tuple(r) for r in after.collect()}


def test_importance_ranks_recency_first_for_the_classifier(spark, fitted):
    _, _, root = fitted
    imp = importance.feature_importance(spark, f"{root}/propensity", PROPENSITY).orderBy("rank").collect()
    assert imp[0]["feature"] == "recency"
    assert all(r["value"] > 0 for r in imp)
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))


def test_scenarios(spark, fitted):
    spend, propensity, _ = fitted
    requests = spark.createDataFrame(
        [
            (1, -10.0, 3.0, 45.0, 15.0),
            (2, -300.0, 3.0, 45.0, 15.0),
            (3, 30.0, 3.0, 45.0, 15.0),
            (4, None, 3.0, 45.0, 15.0),
            (5, -10.0, float("nan"), 45.0, 15.0),
            (6, -5.0, 0.5, -3.0, -6.0),
        ],
        "request_id long, recency double, frequency double, trans_amount_sum double, trans_amount_mean double",
    )
    got = {r["request_id"]: r for r in scoring.score_requests(requests, spend, propensity).collect()}
    assert got[1]["error"] is None and got[1]["pred_prob"] > 0.5
    assert got[2]["error"] is None and got[2]["pred_prob"] < 0.5
    assert got[3]["error"] == "positive_recency" and got[3]["pred_trans"] is None
    assert got[4]["error"] == "missing_feature" and got[4]["pred_prob"] is None
    assert got[5]["error"] == "missing_feature" and got[5]["pred_trans_text"] is None
    assert got[6]["error"] is None and got[6]["pred_prob_text"].endswith("%")
    assert got[1]["pred_trans_text"].startswith("$")


def test_search_picks_the_best_mean_and_refuses_empty_input(spark, learnable, tmp_path):
    args = dict(kinds=(PROPENSITY,), rates=(0.1, 0.5), settings=TreeSettings(3, 2))
    scores, fitted = search.search_rates(learnable, str(tmp_path), **args)
    assert scores.count() == 10 and set(fitted) == {(PROPENSITY, 0.1), (PROPENSITY, 0.5)}
    tuning = {r["learning_rate"]: r for r in search.tuning_results(scores, PROPENSITY, (0.1, 0.5)).collect()}
    best = max(tuning.values(), key=lambda r: r["mean_score"])
    assert best["is_best"] and sum(r["is_best"] for r in tuning.values()) == 1
    with pytest.raises(boosted.EmptyTrainingTable):
        boosted.fit(SPEND, learnable.where("false"), 0.1, SMALL)


def test_held_out_scores_are_those_of_a_model_fitted_without_the_fold(spark, learnable, tmp_path):
    search.search_rates(learnable, str(tmp_path), (PROPENSITY,), (0.3,), SMALL)
    table = spark.read.parquet(f"{tmp_path}/table")
    alone = boosted.fit(PROPENSITY, table.where("fold_stratified <> 2"), 0.3, SMALL)
    test = table.where("fold_stratified = 2")
    # Bins come from the whole table in a search, so splits may lie elsewhere between the same rows.
    expected = roc_auc_value(boosted.predict_propensity(alone, test), "pred_prob", "trans_90_flag")
    scores, _ = search.search_rates(learnable, str(tmp_path), (PROPENSITY,), (0.3,), SMALL)
    assert scores.where("fold = 2").first()["score"] == pytest.approx(expected, abs=0.01)


def test_many_blocks_give_the_model_of_one_block(learnable, monkeypatch):
    fits = [boosted.fit_of(kind, 0.3, "fold", held) for kind in boosted.KINDS for held in (None, 1)]
    data = learnable.withColumn("fold", (F.col("customer_id") % 3).cast("int"))
    one, held_out = growing.fit_together(data, fits, boosted.FEATURES, 3, 2, 64)
    monkeypatch.setattr(growing, "BLOCK_GROUPS", 150)
    monkeypatch.setattr(growing, "CHECKPOINT_TREES", 2)
    many, held_out_too = growing.fit_together(data, fits, boosted.FEATURES, 3, 2, 64)
    assert [one[f].nodes() for f in fits[::2]] == [many[f].nodes() for f in fits[::2]]
    assert sorted(map(tuple, held_out.collect())) == sorted(map(tuple, held_out_too.collect()))


def test_first_split_is_the_best_of_all(spark):
    """A stump against every possible split tried by hand, with a missing-value row scored as null."""
    rng = random.Random(5)
    rows = [(i, *[round(rng.uniform(-9, 9), 1) for _ in range(4)], 10 * rng.random(), 0) for i in range(60)]
    names = ["customer_id", *boosted.FEATURES, "trans_90_total", "trans_90_flag"]
    df = spark.createDataFrame(rows, names)
    model = boosted.fit(SPEND, df, 1.0, TreeSettings(1, 1))
    mean = sum(r[5] for r in rows) / len(rows)
    residual = [r[5] - mean for r in rows]

    def gain(f, at):
        sides = [[e for r, e in zip(rows, residual) if (r[1 + f] > at) == right] for right in (False, True)]
        return sum(sum(s) ** 2 / (len(s) + 1) for s in sides) - sum(residual) ** 2 / (len(rows) + 1)

    best = max((gain(f, r[1 + f]), f) for f in range(4) for r in rows)
    assert (model.gain[0, 0], model.feature[0, 0]) == (pytest.approx(best[0], rel=1e-5), best[1])
    at = model.threshold[0, 0]
    right = [e for r, e in zip(rows, residual) if r[1 + best[1]] > at]
    assert model.value[0, 2] == pytest.approx(sum(right) / (len(right) + 1), rel=1e-5)
    missing = spark.createDataFrame([(1, None, 1.0, 1.0, 1.0)], "id int, recency double, frequency double, transAmount_sum double, transAmount_mean double")
    assert boosted.predict_spend(model, missing).first()["pred_trans"] is None


def test_grouped_auc_matches_pair_counting(spark):
    rng = random.Random(2)
    rows = [(g, rng.randrange(6) / 5, rng.randrange(2)) for g in range(3) for _ in range(40)] + [(3, 0.5, 1)]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r["g"]: r["auc"] for r in grouped_roc_auc(df, "score", "label", "g").collect()}
    assert set(got) == {0, 1, 2}
    for g in got:
        pairs = [(p, n) for _, p, a in rows if _ == g and a for x, n, b in rows if x == g and not b]
        won = sum((p > n) + (p == n) / 2 for p, n in pairs)
        assert got[g] == pytest.approx(won / len(pairs))


def test_rows_with_equal_bins_are_trained_as_one_group(spark, monkeypatch):
    """A table of many rows but few different ones needs no job per tree level, and its held-out rows all count."""
    monkeypatch.setattr(growing, "_grow_in_step", None)
    value = (F.col("id") % 50).cast("double")
    data = spark.range(300_000).select(*[value.alias(c) for c in boosted.FEATURES], (value * 2).alias("trans_90_total"))
    data = data.withColumn("fold", (F.rand(1) * 2).cast("int")).cache()
    fits = [boosted.fit_of(SPEND, 0.5), boosted.fit_of(SPEND, 0.5, "fold", 1)]
    grown, held_out = growing.fit_together(data, fits, boosted.FEATURES, 2, 2, 64)
    assert grown[fits[0]].rows[0, 0] == 300_000
    assert held_out.agg(F.sum("rows")).first()[0] == data.where("fold = 1").count()


def test_no_single_task_hands_the_groups_to_all_fits(learnable):
    fits, units = [boosted.fit_of(kind, 0.5) for kind in boosted.KINDS], [(1.0, 1.0)] * 2
    edges = growing.bin_edges(learnable, boosted.FEATURES, 64)
    table = growing._pack(learnable, fits, boosted.FEATURES, edges, units)
    assert table.blocks == 1
    assert "SinglePartition" not in plan_text(table.state)


def test_groups_that_differ_in_the_first_feature_only_are_split_together():
    """Sums and splits by stretches against those of every group on its own; bins are made up for the test."""
    rng = np.random.default_rng(3)
    bins = np.unique(rng.integers(0, [40, 3, 2], (500, 3)), axis=0).T.astype(np.uint8)
    bins = bins[:, np.lexsort(bins)]
    rows, label = rng.integers(1, 9, bins.shape[1]).astype(float), rng.integers(-99, 99, bins.shape[1]).astype(float)
    table = growing._Stretches(bins, rows, 40)
    assert len(table.start) == 6
    fit = boosted.fit_of(SPEND, 0.5)
    _, (tree,) = growing._grow_in_task(bins, rows, label, fit, (1.0, 1.0), 40, 1, 3)
    base = growing._mean_score(fit, (1.0, 1.0), -label.sum(), rows.sum())
    parts = growing._gradients(rows, label, np.full(len(rows), base), fit, (1.0, 1.0))
    alone = growing._Tree(3)
    for level in range(3):
        node = growing._node_of(bins, alone, level)
        sums = growing._sums(bins, parts, alone.open, node, 40, len(alone.feature))
        alone.split(alone.open, *growing._best_splits(sums, (1.0, 1.0)))
    assert 0 in tree.feature and {1, 2} & set(tree.feature)
    for name in ("feature", "cut", "gain", "sums"):
        assert np.array_equal(getattr(tree, name), getattr(alone, name))
