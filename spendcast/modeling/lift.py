"""What targeting by predicted purchase chance gains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.money import exact_sum, to_amount
from spendcast.modeling.folds import fold_of, plain_fold_sizes
from spendcast.operators.ranking import global_rank


def lift_by_group(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Actual buyers and spend per group of customers, the likeliest buyers in group 1.

    Customers in order of ``pred_prob``, ties to the smaller ``customer_id``, are cut
    into ``groups`` contiguous groups, the first ones a row larger where the number
    does not divide evenly. ``lift`` is a group's share of buyers over that of all
    customers, null if nobody bought.
    """
    known = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("trans_90_flag") == 1).alias("buyers")).first()
    ranked = global_rank(scored, [F.col("pred_prob").desc(), F.col("customer_id")], "_position")
    decile = fold_of(F.col("_position"), plain_fold_sizes(known["rows"], groups)) + 1
    grouped = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("pred_prob").alias("mean_prob"),
        F.count_if(F.col("trans_90_flag") == 1).alias("buyers"),
        F.sum("pred_trans").alias("predicted_spend"),
        to_amount(exact_sum("trans_90_total")).alias("actual_spend"),
    )
    rate = F.col("buyers") / F.col("customers")
    overall = known["buyers"] / known["rows"] if known["buyers"] else None
    return grouped.select(
        "decile",
        "customers",
        "mean_prob",
        "buyers",
        rate.alias("buy_rate"),
        (rate / F.lit(overall).cast("double")).alias("lift"),
        "predicted_spend",
        "actual_spend",
    )
