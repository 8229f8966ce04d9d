"""Customer lists, score metrics and display text on hand-made scores.

The five scored customers are made up for the test.
"""

from __future__ import annotations

import pytest

from spendcast.functions.display import money_text, percent_text
from spendcast.operators import segments

SCORED = [
    (1, -90.0, 0.0, 0, 5.0, 0.10),
    (2, -89.0, 0.0, 0, 30.0, 0.19),
    (3, 0.0, 60.5, 1, 50.0, 0.90),
    (4, -10.0, 0.0, 1, 30.0, 0.10),
    (5, -5.0, 0.0, 0, -2.0, 0.20),
]
SCHEMA = (
    "customer_id long, recency double, trans_90_total double, trans_90_flag int, "
    "pred_trans double, pred_prob double"
)


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(SCORED, SCHEMA)


def ids(df):
    return [r["customer_id"] for r in df.orderBy("rank").collect()]


def test_lists(predictions):
    assert ids(segments.top_spenders(predictions)) == [3, 2, 4, 1, 5]
    assert ids(segments.at_risk_customers(predictions)) == [2, 4]
    assert ids(segments.missed_opportunities(predictions)) == [2, 4, 1, 5]
    assert ids(segments.top_spenders(predictions, k=2)) == [3, 2]
    ranks = [r["rank"] for r in segments.missed_opportunities(predictions).orderBy("rank").collect()]
    assert ranks == [1, 2, 3, 4]


def test_metrics(predictions):
    err = segments.spend_error(predictions).first()
    assert (err["neg_mae"], err["rows"]) == (-15.5, 5)
    auc = segments.propensity_auc(predictions).first()
    assert auc["auc"] == pytest.approx(7 / 12)
    assert (auc["positives"], auc["negatives"]) == (2, 3)


def test_metrics_on_degenerate_input(spark, predictions):
    empty = predictions.where("false")
    err = segments.spend_error(empty).first()
    assert (err["neg_mae"], err["rows"]) == (None, 0)
    one_class = predictions.where("trans_90_flag = 0")
    assert segments.propensity_auc(one_class).first()["auc"] is None


def test_display_text(spark):
    values = [(-2.0, 0.2), (1234.5, 0.125), (0.125, 0.00125), (-0.001, 1.0), (1234567.891, 0.0)]
    df = spark.createDataFrame(values, "x double, p double")
    got = [(r[0], r[1]) for r in df.select(money_text("x"), percent_text("p")).collect()]
    assert got == [
        ("$-2.00", "20.00%"),
        ("$1,234.50", "12.50%"),
        ("$0.12", "0.12%"),
        ("$-0.00", "100.00%"),
        ("$1,234,567.89", "0.00%"),
    ]
    assert [f"{x:,.2f}" for x, _ in values] == [t[0][1:] for t in got]
