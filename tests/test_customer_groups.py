"""Lift per group, list memberships and input drift on rows made up for the test."""

from __future__ import annotations

from spendcast.modeling.drift import input_drift
from spendcast.modeling.lift import lift_by_group
from spendcast.operators.segments import with_list_ranks


def test_lift_groups_break_ties_by_customer_and_may_differ_by_one_row(spark):
    rows = [(1, 0.9, 10.0, 20.0, 1), (2, 0.5, 5.0, 0.0, 0), (3, 0.5, 4.0, 7.5, 1), (4, 0.1, 1.0, 0.0, 0), (5, 0.1, 1.0, 0.0, 0)]
    scored = spark.createDataFrame(
        rows, "customer_id long, pred_prob double, pred_trans double, trans_90_total double, trans_90_flag int"
    )
    got = [tuple(r) for r in lift_by_group(scored, 2).orderBy("decile").collect()]
    assert [r[:2] + r[3:4] + r[6:] for r in got] == [(1, 3, 2, 19.0, 27.5), (2, 2, 0, 2.0, 0.0)]
    assert abs(got[0][5] - (2 / 3) / (2 / 5)) < 1e-12 and got[1][5] == 0.0
    assert [r["lift"] for r in lift_by_group(scored.where("trans_90_flag = 0"), 10).collect()] == [None] * 3
    assert lift_by_group(scored.where("false")).collect() == []


def test_customers_on_no_list_stay(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    lists = spark.createDataFrame([("at_risk", 1, 3), ("top_spenders", 1, 1)], "list string, customer_id long, rank long")
    got = {tuple(r) for r in with_list_ranks(customers, lists).collect()}
    assert got == {(1, True, 1, True, 3, False, None), (2, False, None, False, None, False, None)}


def test_drift_with_and_without_training_rows(spark):
    schema = "recency double, frequency long, transAmount_sum double, transAmount_mean double"
    training = spark.createDataFrame([(-1.0, 1, 5.0, 5.0), (-3.0, 2, 5.0, 2.5)], schema)
    scored = {"new": spark.createDataFrame([(-1.0, 1, 9.0, 5.0), (-9.0, 2, 9.0, 2.5)], schema)}
    got = {r["feature"]: tuple(r)[2:] for r in input_drift(training, scored).collect()}
    assert got == {
        "recency": (2, 0.5, 1), "frequency": (2, 0.0, 0), "transAmount_sum": (2, 1.0, 2), "transAmount_mean": (2, 0.0, 0)
    }
    assert {tuple(r)[2:] for r in input_drift(training.where("false"), scored).collect()} == {(2, None, None)}
