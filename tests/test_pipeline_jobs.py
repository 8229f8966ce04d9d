"""The end-to-end run, the forecast and request scoring, with small ensembles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendcast.modeling import boosted
from spendcast.modeling.boosted import TreeSettings
from spendcast.plans import features, ingest, models, streams
from spendcast.plans.run import OneClassTrainingTable, clv_run, train_and_score_log

TINY = TreeSettings(trees=3, depth=2)


def test_run_resumes_from_the_last_finished_stage(spark, small_dir):
    first = clv_run(spark, small_dir, TINY, stop_after="training_table").collect()
    assert [(r["stage"], r["resumed"]) for r in first] == [("ingest", False), ("training_table", False)]
    rest = clv_run(spark, small_dir, TINY).collect()
    assert [r["stage"] for r in rest] == [
        "ingest", "training_table", "tune_spend", "tune_propensity", "predictions", "importance", "lists"
    ]
    assert [r["resumed"] for r in rest] == [True, True, False, False, False, False, False]
    again = clv_run(spark, small_dir, TINY).collect()
    assert all(r["resumed"] for r in again)
    assert [r["rows"] for r in again] == [r["rows"] for r in rest]
    training_rows = ingest.ingest_then_train(spark, small_dir).count()
    assert rest[1]["rows"] == training_rows and rest[4]["rows"] == training_rows


def test_forecast_keeps_features_and_bounds(spark, small_dir):
    forecast = models.forecast_next_90_days(spark, small_dir, TINY)
    base = features.rfm_full_history(spark, small_dir)
    assert forecast.count() == base.count()
    cols = ["customer_id", "recency", "frequency", "transAmount_sum", "transAmount_mean"]
    assert {tuple(r) for r in forecast.select(*cols).collect()} == {tuple(r) for r in base.collect()}
    bounds = forecast.agg(F.min("pred_prob"), F.max("pred_prob")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_request_stream_equals_batch(spark, small_dir):
    batch = models.score_request_batch(spark, small_dir, TINY)
    stream = streams.score_requests_stream(spark, small_dir, TINY)
    assert {tuple(r) for r in stream.collect()} == {tuple(r) for r in batch.collect()}
    errors = {r["error"] for r in batch.collect()}
    assert errors <= {None, "missing_feature", "positive_recency"}
    assert batch.where(F.col("error").isNotNull() & F.col("pred_trans").isNotNull()).count() == 0


def test_backtest_is_out_of_sample_and_reused(spark, small_dir):
    first = models.holdout_backtest(spark, small_dir, settings=TINY).first()
    assert first["train_rows"] > 0 and first["test_rows"] == features.build_training_table(spark, small_dir).count()
    assert first["mae"] >= 0 and first["baseline_mae"] >= 0 and 0.0 <= first["auc"] <= 1.0
    assert tuple(models.holdout_backtest(spark, small_dir, settings=TINY).first()) == tuple(first)


def test_single_fit_is_saved_and_reused(spark, small_dir, monkeypatch):
    a = models.fitted_model(spark, small_dir, "spend", 0.1, TINY)
    monkeypatch.setattr(boosted, "fit", None)
    assert models.fitted_model(spark, small_dir, "spend", 0.1, TINY).nodes() == a.nodes()


def test_command_line_runs_the_first_stage(spark, small_dir, capsys):
    from spendcast.__main__ import main

    main([small_dir, "--stop-after", "ingest", "--trees", "3", "--depth", "2"])
    assert "ingest" in capsys.readouterr().out
    with pytest.raises(ValueError, match="unknown stage"):
        clv_run(spark, small_dir, TINY, stop_after="nonsense")


def _log(spark, folder, lines: list[str]) -> str:
    rows = [(i, "a.txt", line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(f"{folder}/log_lines.parquet")
    return str(folder)


def test_models_are_trained_on_the_log_and_not_on_purchases(spark, tmp_path):
    # Made-up log: customers with an even id buy again in the last 90 days. There is no purchases table.
    days = [(c, d) for c in range(40) for d in ("20230101", f"202302{c % 20 + 1:02}", "20230601") if c % 2 == 0 or d < "20230601"]
    folder = _log(spark, tmp_path, [f"{c} {d} 1 {5 + c % 2}.00" for c, d in days] + ["not a purchase"])
    scored = train_and_score_log(spark, folder, TINY)
    rows = scored.collect()
    assert len(rows) == 40 and all((r["pred_prob"] > 0.5) == (r["customer_id"] % 2 == 0) for r in rows)
    assert {r["stage"]: r["rows"] for r in clv_run(spark, folder, TINY).collect()}["predictions"] == 40
    assert sorted(map(tuple, train_and_score_log(spark, folder, TINY).collect())) == sorted(map(tuple, rows))


def test_a_log_with_one_flag_value_is_refused(spark, tmp_path):
    folder = _log(spark, tmp_path, ["1 20230101 1 5.00", "1 20230601 1 5.00", "2 20230102 1 5.00", "2 20230602 1 5.00"])
    with pytest.raises(OneClassTrainingTable):
        train_and_score_log(spark, folder, TINY)
