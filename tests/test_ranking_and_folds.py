"""Distributed ranking and cross-validation folds against direct computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendcast.modeling.folds import assign_folds, plain_fold_sizes, stratified_fold_sizes
from spendcast.operators.ranking import global_rank, top_k


def test_global_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([1.0, 2.0, 3.0, 2.5])) for i in rng.sample(range(100000), 2000)]
    df = spark.createDataFrame(rows, "id long, score double").repartition(8)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_grouped_rank_restarts_per_group(spark):
    rows = [(i, i % 3 == 0) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, flag boolean")
    ranked = global_rank(df, [F.col("id")], "pos", group="flag")
    got = {r["id"]: r["pos"] for r in ranked.collect()}
    for flag in (True, False):
        ids = sorted(i for i, f in rows if f == flag)
        assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


def test_top_k_ranks_head(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(40)], "id long, s double")
    got = [(r["rank"], r["id"]) for r in top_k(df, [F.col("s").desc(), F.col("id")], 3).orderBy("rank").collect()]
    assert got == [(1, 4), (2, 9), (3, 14)]


def test_twelve_rows_give_folds_of_3_3_2_2_2(spark):
    assert plain_fold_sizes(12) == [3, 3, 2, 2, 2]
    training = spark.createDataFrame([(i * 10, i % 2) for i in range(12)], "customer_id long, trans_90_flag int")
    folds = {r["customer_id"]: r["fold"] for r in assign_folds(training).collect()}
    assert [folds[i * 10] for i in range(12)] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def stratified_by_hand(labels_by_id: dict[int, int], k: int = 5) -> dict[int, int]:
    """Sorted labels dealt round-robin into folds, then filled in id order."""
    ordered = sorted(labels_by_id.values())
    quota = {lab: [0] * k for lab in set(ordered)}
    for pos, lab in enumerate(ordered):
        quota[lab][pos % k] += 1
    out = {}
    for lab in quota:
        ids = sorted(i for i, v in labels_by_id.items() if v == lab)
        fold, used = 0, 0
        for i in ids:
            while used >= quota[lab][fold]:
                fold, used = fold + 1, 0
            out[i] = fold
            used += 1
    return out


def test_stratified_folds_match_round_robin_dealing(spark):
    rng = random.Random(3)
    labels = {i: int(rng.random() < 0.3) for i in rng.sample(range(10000), 137)}
    counts = {0: sum(1 for v in labels.values() if v == 0), 1: sum(1 for v in labels.values() if v == 1)}
    sizes = stratified_fold_sizes(counts)
    assert [sizes[0][i] + sizes[1][i] for i in range(5)] == plain_fold_sizes(137)
    training = spark.createDataFrame(list(labels.items()), "customer_id long, trans_90_flag int")
    got = {r["customer_id"]: r["fold_stratified"] for r in assign_folds(training).collect()}
    assert got == stratified_by_hand(labels)
