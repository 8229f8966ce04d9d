"""What-if scoring of supplied feature values.

Requests carry the four model inputs. A request is usable when all four are
present (not null, not NaN) and recency is at most 0 (recency counts days
back from the reference day). Zero or fractional frequency, negative amounts
and sums that disagree with the mean are accepted as given. Unusable rows
get null scores and an ``error``; only usable values ever reach a model.
Scoring is a narrow ``transform``: no shuffle, any number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.display import money_text, percent_text
from spendcast.modeling import boosted
from spendcast.modeling.trees import Ensemble

# Request columns holding the model inputs, in model order.
REQUEST_FEATURES = {
    "recency": "recency",
    "frequency": "frequency",
    "transAmount_sum": "trans_amount_sum",
    "transAmount_mean": "trans_amount_mean",
}


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def request_error() -> Column:
    """'missing_feature', else 'positive_recency', else null."""
    missing = None
    for src in REQUEST_FEATURES.values():
        m = _missing(F.col(src).cast("double"))
        missing = m if missing is None else (missing | m)
    return F.when(missing, F.lit("missing_feature")).when(
        F.col(REQUEST_FEATURES["recency"]).cast("double") > 0, F.lit("positive_recency")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, error, is_valid`` for every request."""
    return requests.select("request_id", request_error().alias("error")).withColumn(
        "is_valid", F.col("error").isNull()
    )


def score_requests(requests: DataFrame, spend: Ensemble, propensity: Ensemble) -> DataFrame:
    """Validates and scores every request; adds display text of both scores."""
    checked = requests.withColumn("error", request_error())
    ok = F.col("error").isNull()
    inputs = checked.select(
        "request_id",
        "error",
        *[
            F.when(ok, F.col(src).cast("double")).otherwise(F.lit(0.0)).alias(feat)
            for feat, src in REQUEST_FEATURES.items()
        ],
    )
    scored = boosted.score(spend, propensity, inputs)
    pred_trans = F.when(ok, F.col("pred_trans"))
    pred_prob = F.when(ok, F.col("pred_prob"))
    return scored.select(
        "request_id",
        "error",
        pred_trans.alias("pred_trans"),
        pred_prob.alias("pred_prob"),
        F.when(ok, money_text("pred_trans")).alias("pred_trans_text"),
        F.when(ok, percent_text("pred_prob")).alias("pred_prob_text"),
    )
