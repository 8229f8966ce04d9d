"""Approximate jobs stay within their promised error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendcast.plans import features, reports


def test_approx_active_customers_within_ten_percent(spark, small_dir):
    exact = {r["month"]: r for r in reports.monthly_active_customers(spark, small_dir).collect()}
    for r in reports.approx_monthly_active_customers(spark, small_dir).collect():
        e = exact[r["month"]]
        assert r["transactions"] == e["transactions"]
        assert abs(r["active_customers_est"] - e["active_customers"]) <= 0.1 * e["active_customers"]


def test_approx_deciles_rank_bounds(spark, small_dir):
    table = features.build_training_table(spark, small_dir)
    n = table.count()
    got = reports.approx_feature_quantiles(spark, small_dir).collect()
    assert len(got) == 36
    last = {}
    for r in sorted(got, key=lambda r: (r["feature"], r["p"])):
        col = F.col(r["feature"]).cast("double")
        smaller = table.where(col < r["value"]).count()
        at_most = table.where(col <= r["value"]).count()
        assert smaller <= (r["p"] + 0.01) * n
        assert at_most >= (r["p"] - 0.01) * n
        assert r["value"] >= last.get(r["feature"], float("-inf"))
        last[r["feature"]] = r["value"]
