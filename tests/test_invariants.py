"""Invariants of the holdout features on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendcast.operators import holdout
from spendcast.plans.common import transactions


def test_history_and_holdout_partition_the_transactions(spark, small_dir):
    tx = transactions(spark, small_dir)
    split = holdout.holdout_split(tx)
    counts = {r["period"]: r["count"] for r in split.groupBy("period").count().collect()}
    assert sum(counts.values()) == tx.count()
    assert set(counts) == {"history", "holdout"}
    assert split.select("cutoff").distinct().count() == 1


def test_recency_is_anchored_at_the_latest_history_day(spark, small_dir):
    table = holdout.training_table(transactions(spark, small_dir))
    stats = table.agg(F.max("recency").alias("hi"), F.min("frequency").alias("f")).first()
    assert stats["hi"] == 0.0 and stats["f"] >= 1


def test_holdout_amounts_never_change_features(spark, small_dir):
    tx = transactions(spark, small_dir)
    cutoff = holdout.latest_holdout(holdout.purchase_days(tx)).cutoff
    in_holdout = F.col("purchase_date") > F.lit(cutoff)
    doubled = tx.withColumn(
        "trans_amount", F.when(in_holdout, F.col("trans_amount") * 2).otherwise(F.col("trans_amount"))
    )
    cols = ["customer_id", *holdout.FEATURES]
    before = {tuple(r) for r in holdout.training_table(tx).select(*cols).collect()}
    after = {tuple(r) for r in holdout.training_table(doubled).select(*cols).collect()}
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    tx = transactions(spark, small_dir)
    base = {tuple(r) for r in holdout.training_table(tx).collect()}
    for n in (1, 13):
        shuffled = tx.repartition(n, "purchase_id")
        assert {tuple(r) for r in holdout.training_table(shuffled).collect()} == base
