"""Customer lists and score metrics over a predictions table.

A predictions table holds ``customer_id``, ``pred_trans`` (predicted 90-day
spend), ``pred_prob`` (probability of a purchase in the next 90 days) and the
training-table columns. Lists rank every qualifying customer; ties go to the
smaller customer_id and ranks run 1, 2, ... without gaps. Full lists use the
distributed :func:`~spendcast.operators.ranking.global_rank`; a caller that
only needs the head passes ``k`` and gets a ``TakeOrderedAndProject`` plan.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.display import money_text, percent_text
from spendcast.operators.ranking import global_rank, running_totals, top_k

LIST_COLUMNS = ("rank", "customer_id", "pred_trans", "pred_prob", "recency", "trans_90_total")


def _ranked(df: DataFrame, score: str, k: int | None) -> DataFrame:
    order: list[Column] = [F.col(score).desc(), F.col("customer_id").asc()]
    ranked = top_k(df, order, k) if k is not None else global_rank(df, order, "rank")
    return ranked.select(*LIST_COLUMNS)


def top_spenders(predictions: DataFrame, k: int | None = None) -> DataFrame:
    """Every scored customer by predicted spend, highest first."""
    return _ranked(predictions, "pred_trans", k)


def is_at_risk(recency: str, prob: str, recency_above: float = -90.0, prob_below: float = 0.20) -> Column:
    """Whether a customer bought recently but is unlikely to buy again; both bounds are strict."""
    return (F.col(recency) > F.lit(recency_above)) & (F.col(prob) < F.lit(prob_below))


def at_risk_customers(
    predictions: DataFrame, recency_above: float = -90.0, prob_below: float = 0.20, k: int | None = None
) -> DataFrame:
    """Recent customers unlikely to buy again, most likely first.

    Both bounds are strict, and the recency bound is fixed rather than tied
    to the holdout length.
    """
    keep = is_at_risk("recency", "pred_prob", recency_above, prob_below)
    return _ranked(predictions.where(keep), "pred_prob", k)


def missed_opportunities(predictions: DataFrame, k: int | None = None) -> DataFrame:
    """Customers with no holdout spend (a total of exactly 0), by predicted spend."""
    return _ranked(predictions.where(F.col("trans_90_total") == 0), "pred_trans", k)


def action_lists(predictions: DataFrame, k: int | None = None) -> dict[str, DataFrame]:
    """The three lists, keyed by list name."""
    return {
        "top_spenders": top_spenders(predictions, k),
        "at_risk": at_risk_customers(predictions, k=k),
        "missed_opportunities": missed_opportunities(predictions, k),
    }


def with_list_ranks(customers: DataFrame, lists: DataFrame) -> DataFrame:
    """Adds ``in_<list>`` and ``<list>_rank`` for each of the three lists to every row of ``customers``.

    ``lists`` holds all of them, one row per ``list`` and ``customer_id``. It is
    brought to one row per customer first, so there is a single join.
    """
    names = ("top_spenders", "at_risk", "missed_opportunities")
    ranks = lists.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("list") == name, F.col("rank"))).alias(f"{name}_rank") for name in names]
    )
    flags = [c for n in names for c in (F.col(f"{n}_rank").isNotNull().alias(f"in_{n}"), F.col(f"{n}_rank"))]
    return customers.join(ranks, "customer_id", "left").select(*customers.columns, *flags)


def spend_error(predictions: DataFrame, label: str = "trans_90_total", score: str = "pred_trans") -> DataFrame:
    """Negated mean absolute error and row count (null error on no rows)."""
    return predictions.agg(
        (-F.avg(F.abs(F.col(score) - F.col(label)))).alias("neg_mae"), F.count(F.lit(1)).alias("rows")
    )


def roc_auc_value(df: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC (tied scores count one half), or None with one class.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores with a
    distributed sort and integrates the full curve; the trapezoids over tied
    scores are the one-half credit.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def score_value(predictions: DataFrame, propensity: bool) -> float | None:
    """How good predictions are, higher being better: ROC AUC of the purchase chance, or minus the mean error of spend."""
    if propensity:
        return roc_auc_value(predictions, "pred_prob", "trans_90_flag")
    return spend_error(predictions).first()["neg_mae"]


def grouped_roc_auc(df: DataFrame, score: str, label: str, group: str, rows: str | None = None) -> DataFrame:
    """``group, auc``: exact ROC AUC of every group with both classes, by one distributed sort.

    A pair of a positive and a negative counts 1 if the positive scores higher and
    one half if both score the same. A row stands for as many as its column ``rows`` says, by default one.
    """
    each = F.col(rows) if rows else F.lit(1)
    counts = df.groupBy(group, score).agg(
        *[F.sum(F.when(F.col(label) == value, each).otherwise(0)).alias(c) for c, value in (("_p", 1), ("_n", 0))]
    )
    placed = running_totals(counts, ["_n"], [group], score)
    won = F.sum((F.col("_p") * (2 * F.col("_n_upto") - F.col("_n"))).cast("decimal(38,0)"))
    pairs = 2.0 * F.sum("_p") * F.sum("_n")
    return placed.groupBy(group).agg((won / pairs).alias("auc"), pairs.alias("_pairs")).where("_pairs > 0").drop("_pairs")


def propensity_auc(
    predictions: DataFrame, label: str = "trans_90_flag", score: str = "pred_prob"
) -> DataFrame:
    """One row: ROC AUC of ``score`` against ``label``, positives and negatives."""
    auc = roc_auc_value(predictions, score, label)
    counts = predictions.agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    return counts.select(F.lit(auc).cast("double").alias("auc"), "positives", "negatives")


def format_scores(predictions: DataFrame) -> DataFrame:
    """Adds display text for predicted spend and probability."""
    return predictions.select(
        "customer_id",
        "pred_trans",
        "pred_prob",
        money_text("pred_trans").alias("pred_trans_text"),
        percent_text("pred_prob").alias("pred_prob_text"),
    )
