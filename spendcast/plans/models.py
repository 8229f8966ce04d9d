"""Jobs: model search, fitting, scoring, importance and customer lists.

Finished work is written below the data folder's output folder and reused:
the training table, the per-fold scores of the learning-rate search, both
tuned models, predictions and importance tables. Each of these is the
checkpoint of a stage, so a rerun after a stop resumes from the last
finished stage, and a job that needs the tuned models (scoring, lists,
what-if requests) tunes them only when no saved copy exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.modeling import boosted, drift, folds, importance, lifetimes, lift, scoring, search, trees
from spendcast.modeling.boosted import KINDS, PROPENSITY, SPEND, TreeSettings
from spendcast.modeling.trees import Ensemble
from spendcast.operators import holdout, segments
from spendcast.plans.common import output_dir, transactions
from spendcast.plans.features import RFM_FULL_HISTORY_SQL, TRAINING_TABLE_SQL, build_training_table
from spendcast.session import path_lock, table_written
from spendcast.sources import artifacts, tables

DEFAULT_SETTINGS = TreeSettings()
PREDICTION_COLUMNS = (
    "customer_id",
    "pred_trans",
    "pred_prob",
    "recency",
    "frequency",
    "transAmount_sum",
    "transAmount_mean",
    "trans_90_total",
    "trans_90_flag",
)

def model_dir(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> str:
    return f"{output_dir(spark, data_dir)}/models-{settings.key}"


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and stratified 5-fold assignment of every training-table customer."""
    return folds.assign_folds(build_training_table(spark, data_dir))


def fitted_model(
    spark: SparkSession, data_dir: str, kind: str, learning_rate: float, settings: TreeSettings = DEFAULT_SETTINGS
) -> Ensemble:
    """One model of ``kind`` fitted on the whole training table at ``learning_rate``.

    Saved below the model folder and reloaded by later calls.
    """
    path = f"{model_dir(spark, data_dir, settings)}/fits/{kind}-{learning_rate!r}"
    with path_lock(path):
        model = trees.load_if_saved(spark, path)
        if model is None:
            model = boosted.fit(kind, build_training_table(spark, data_dir), learning_rate, settings)
            model.save(spark, path)
        return model


def _score_with(kind: str, model: Ensemble, training: DataFrame) -> DataFrame:
    predict = boosted.predict_spend if kind == SPEND else boosted.predict_propensity
    return predict(model, training).select("customer_id", "pred_trans" if kind == SPEND else "pred_prob")


def fit_spend_model(spark: SparkSession, data_dir: str, learning_rate: float = 0.1) -> DataFrame:
    """One spend regressor at ``learning_rate``, scoring its own training rows."""
    model = fitted_model(spark, data_dir, SPEND, learning_rate)
    return _score_with(SPEND, model, build_training_table(spark, data_dir))


def fit_propensity_model(spark: SparkSession, data_dir: str, learning_rate: float = 0.1) -> DataFrame:
    """One purchase classifier at ``learning_rate``, scoring its own training rows."""
    model = fitted_model(spark, data_dir, PROPENSITY, learning_rate)
    return _score_with(PROPENSITY, model, build_training_table(spark, data_dir))


def tune(
    spark: SparkSession,
    root: str,
    training_table: Callable[[], DataFrame],
    kinds: Sequence[str] = KINDS,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> dict[str, Ensemble]:
    """The tuned models of ``kinds``, searched now unless ``root`` holds them.

    All missing ones are searched together. The training rows are scored with a
    model as it was fitted, before it is saved. The tuning table is written last, so
    its presence marks a finished search.
    """
    with path_lock(root):
        missing = [kind for kind in kinds if not table_written(spark, f"{root}/{kind}_tuning")]
        if missing:
            training = training_table()
            folder = f"{root}/{'-'.join(missing)}_search"
            scores, fitted = search.search_rates(training, folder, missing, settings=settings)
            for kind in missing:
                tuning = search.tuning_results(scores, kind)
                best = fitted[kind, search.best_rate(tuning)]
                _score_with(kind, best, training).write.mode("overwrite").parquet(f"{root}/{kind}_fitted_scores")
                best.save(spark, f"{root}/{kind}_model")
                of_kind = scores.where(F.col("model") == kind).coalesce(1)
                of_kind.write.mode("overwrite").parquet(f"{root}/{kind}_fold_scores")
                tuning.coalesce(1).write.mode("overwrite").parquet(f"{root}/{kind}_tuning")
        return {kind: trees.load(spark, f"{root}/{kind}_model") for kind in kinds}


def _tuned(spark: SparkSession, data_dir: str, kinds: Sequence[str], settings: TreeSettings) -> dict[str, Ensemble]:
    root = model_dir(spark, data_dir, settings)
    return tune(spark, root, lambda: build_training_table(spark, data_dir), kinds, settings)


def cross_validation_fold_scores(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Held-out score per model, learning rate and fold."""
    _tuned(spark, data_dir, KINDS, settings)
    return spark.read.parquet(*[f"{model_dir(spark, data_dir, settings)}/{kind}_fold_scores" for kind in KINDS])


def tuned_model(
    spark: SparkSession, data_dir: str, kind: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> Ensemble:
    """The tuned model of ``kind``: its saved copy, or tuned now."""
    return _tuned(spark, data_dir, (kind,), settings)[kind]


def _tuning(spark: SparkSession, data_dir: str, kind: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    tuned_model(spark, data_dir, kind, settings)
    return spark.read.parquet(f"{model_dir(spark, data_dir, settings)}/{kind}_tuning")


def tune_spend_model(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Learning-rate search of the spend regressor; the best one on all rows is saved."""
    return _tuning(spark, data_dir, SPEND, settings)


def tune_propensity_model(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Learning-rate search of the purchase classifier; the best one on all rows is saved."""
    return _tuning(spark, data_dir, PROPENSITY, settings)


def tuned_models(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> tuple[Ensemble, Ensemble]:
    """Both tuned models: the spend regressor and the purchase classifier."""
    found = _tuned(spark, data_dir, KINDS, settings)
    return found[SPEND], found[PROPENSITY]


def predict(spark: SparkSession, root: str, training: DataFrame, models: dict[str, Ensemble]) -> DataFrame:
    """The predictions table of ``root``: every training row with both scores, written once."""
    path = f"{root}/predictions"
    if not table_written(spark, path):
        scored = boosted.score(models[SPEND], models[PROPENSITY], training)
        artifacts.save_predictions(scored.select(*PREDICTION_COLUMNS), path)
    return artifacts.load_predictions(spark, path)


def save_importance(spark: SparkSession, root: str) -> DataFrame:
    """Writes one importance table per tuned model in ``root`` and reads both."""
    for kind in KINDS:
        table = importance.feature_importance(spark, f"{root}/{kind}_model", kind)
        artifacts.save_importance(table, f"{root}/{kind}_importance")
    spend, propensity = (artifacts.load_importance(spark, f"{root}/{kind}_importance") for kind in KINDS)
    return spend.unionByName(propensity)


def save_action_lists(spark: SparkSession, root: str, predictions: DataFrame) -> DataFrame:
    """Writes the three customer lists below ``root`` and reads them as one table."""
    out = None
    for name, ranked in segments.action_lists(predictions).items():
        path = f"{root}/lists/{name}"
        ranked.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).select(
            F.lit(name).alias("list"), "rank", "customer_id", "pred_trans", "pred_prob"
        )
        out = part if out is None else out.unionByName(part)
    return out


def score_customers(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scores every training-table customer with both tuned models; writes the predictions."""
    models = _tuned(spark, data_dir, KINDS, settings)
    return predict(spark, model_dir(spark, data_dir, settings), build_training_table(spark, data_dir), models)


def explain_models(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Average split gain per used feature of both tuned models; writes both tables."""
    _tuned(spark, data_dir, KINDS, settings)
    return save_importance(spark, model_dir(spark, data_dir, settings))


def customer_action_lists(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Top spenders, at-risk customers and missed opportunities from the predictions."""
    predictions = score_customers(spark, data_dir, settings)
    return save_action_lists(spark, model_dir(spark, data_dir, settings), predictions)


def forecast_next_90_days(spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Spend and purchase chance for the 90 days after the log ends (full-log features)."""
    spend, propensity = tuned_models(spark, data_dir, settings)
    features = holdout.rfm_full_history(transactions(spark, data_dir))
    scored = boosted.score(spend, propensity, features)
    return scored.select(
        "customer_id", "recency", "frequency", "transAmount_sum", "transAmount_mean", "pred_trans", "pred_prob"
    )


def backtest_tables(
    spark: SparkSession, data_dir: str, train_k: int, learning_rate: float, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """The training table of an earlier cutoff, and the latest one scored by the models fitted on it.

    Both split tables come from one pass over the log; the two models grow
    together. All is written and reused.
    """
    root = f"{model_dir(spark, data_dir, settings)}/backtest-{train_k}-{learning_rate!r}"
    path, scored_path = f"{root}/tables", f"{root}/scored"
    with path_lock(root):
        if not table_written(spark, path):
            tx = transactions(spark, data_dir)
            splits = [h for h in holdout.rolling_cutoffs(holdout.purchase_days(tx)) if h.key in (0, train_k)]
            aggs = holdout.period_aggregates(tx, splits, holdout.TRAINING_FIELDS)
            holdout.training_rows(aggs, splits).write.mode("overwrite").parquet(path)
        tables_ = spark.read.parquet(path)
        train = tables_.where(F.col("key") == train_k).drop("key")
        if not table_written(spark, scored_path):
            fitted = boosted.fit_kinds(train, learning_rate, settings)
            test = boosted.training_frame(tables_.where(F.col("key") == 0))
            boosted.score(fitted[SPEND], fitted[PROPENSITY], test).write.mode("overwrite").parquet(scored_path)
    return train, spark.read.parquet(scored_path)


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    train_k: int = 3,
    learning_rate: float = 0.1,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Trains at an earlier cutoff and measures error and AUC on the latest split."""
    train, scored = backtest_tables(spark, data_dir, train_k, learning_rate, settings)
    known = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("trans_90_total").alias("mean")).first()
    auc = segments.roc_auc_value(scored, "pred_prob", "trans_90_flag")
    return scored.agg(
        F.lit(known["rows"]).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("pred_trans") - F.col("trans_90_total"))).alias("mae"),
        F.avg(F.abs(F.lit(known["mean"]) - F.col("trans_90_total"))).alias("baseline_mae"),
        F.lit(auc).cast("double").alias("auc"),
    )


def backtest_lift_by_decile(
    spark: SparkSession,
    data_dir: str,
    train_k: int = 3,
    learning_rate: float = 0.1,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Actual buyers and spend per tenth of the customers by predicted purchase chance, out of sample."""
    return lift.lift_by_group(backtest_tables(spark, data_dir, train_k, learning_rate, settings)[1])


def customer_value_segments(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every customer's forecast with the action lists they are on and their ranks there; written for campaigns."""
    forecast = forecast_next_90_days(spark, data_dir, settings).select("customer_id", "pred_trans", "pred_prob")
    joined = segments.with_list_ranks(forecast, customer_action_lists(spark, data_dir, settings))
    path = f"{model_dir(spark, data_dir, settings)}/segments"
    joined.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_active_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is still active, over their whole lifetime, from purchase dates alone."""
    return lifetimes.active_probability(lifetimes.purchase_timing(transactions(spark, data_dir)))


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of the customers and requests being scored are from the training data."""
    usable = tables.score_requests(spark, data_dir).where(scoring.request_error().isNull())
    scored = {
        "forecast": holdout.rfm_full_history(transactions(spark, data_dir)),
        "requests": usable.select(*[F.col(src).alias(f) for f, src in scoring.REQUEST_FEATURES.items()]),
    }
    return drift.input_drift(build_training_table(spark, data_dir), scored)


def model_reload_rescore(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scores of both saved models, loaded again, beside those the models gave when they were fitted."""
    tuned_models(spark, data_dir, settings)
    root = model_dir(spark, data_dir, settings)
    spend, propensity = (trees.load(spark, f"{root}/{kind}_model") for kind in KINDS)
    training = build_training_table(spark, data_dir)
    after = boosted.score(spend, propensity, training).select("customer_id", "pred_trans", "pred_prob")
    for kind, score in ((SPEND, "pred_trans"), (PROPENSITY, "pred_prob")):
        before = spark.read.parquet(f"{root}/{kind}_fitted_scores").withColumnRenamed(score, f"{score}_before")
        after = after.join(before, "customer_id")
    return after


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which what-if requests are usable, and why the others are not."""
    return scoring.validate_requests(tables.score_requests(spark, data_dir))


def score_request_batch(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validates and scores every what-if request with both tuned models; writes the result."""
    spend, propensity = tuned_models(spark, data_dir, settings)
    scored = scoring.score_requests(tables.score_requests(spark, data_dir), spend, propensity)
    root = output_dir(spark, data_dir, tables.SCORE_REQUESTS, tables.PURCHASES)
    path = f"{root}/scored_requests-{settings.key}"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SCENARIO_VALIDATION_SQL = """
SELECT request_id, error, error IS NULL AS is_valid FROM (
  SELECT request_id,
         CASE WHEN recency IS NULL OR isnan(recency) OR frequency IS NULL OR isnan(frequency)
                   OR trans_amount_sum IS NULL OR isnan(trans_amount_sum)
                   OR trans_amount_mean IS NULL OR isnan(trans_amount_mean) THEN 'missing_feature'
              WHEN recency > 0 THEN 'positive_recency' END AS error
  FROM score_requests)"""

ASSIGN_FOLDS_SQL = f"""
WITH tt AS ({TRAINING_TABLE_SQL}),
counts AS (SELECT count(*) AS n, count(*) FILTER (WHERE trans_90_flag = 0) AS n0 FROM tt),
sizes AS (
  SELECT -1 AS lab, i, n // 5 + CASE WHEN i < n % 5 THEN 1 ELSE 0 END AS c FROM range(5) t(i), counts
  UNION ALL
  SELECT 0, i, n0 // 5 + CASE WHEN i < n0 % 5 THEN 1 ELSE 0 END FROM range(5) t(i), counts
  UNION ALL
  SELECT 1, i, (n // 5 + CASE WHEN i < n % 5 THEN 1 ELSE 0 END)
             - (n0 // 5 + CASE WHEN i < n0 % 5 THEN 1 ELSE 0 END) FROM range(5) t(i), counts),
bounds AS (SELECT lab, i, sum(c) OVER (PARTITION BY lab ORDER BY i) AS upto FROM sizes),
r AS (
  SELECT customer_id, trans_90_flag,
         row_number() OVER (ORDER BY customer_id) - 1 AS pos,
         row_number() OVER (PARTITION BY trans_90_flag ORDER BY customer_id) - 1 AS lpos
  FROM tt)
SELECT customer_id, trans_90_flag,
       CAST((SELECT min(i) FROM bounds WHERE lab = -1 AND pos < upto) AS INTEGER) AS fold,
       CAST((SELECT min(i) FROM bounds WHERE lab = trans_90_flag AND lpos < upto) AS INTEGER) AS fold_stratified
FROM r"""

SCORING_INPUT_DRIFT_SQL = f"""
WITH train AS ({TRAINING_TABLE_SQL}), forecast AS ({RFM_FULL_HISTORY_SQL}),
valid AS (SELECT * FROM score_requests JOIN ({SCENARIO_VALIDATION_SQL}) USING (request_id) WHERE is_valid),
t AS (UNPIVOT (SELECT recency, CAST(frequency AS DOUBLE) AS frequency, transAmount_sum, transAmount_mean FROM train)
      ON COLUMNS(*) INTO NAME feature VALUE v),
s AS (
  SELECT 'forecast' AS scored_set, * FROM (
    UNPIVOT (SELECT recency, CAST(frequency AS DOUBLE) AS frequency, transAmount_sum, transAmount_mean FROM forecast)
    ON COLUMNS(*) INTO NAME feature VALUE v)
  UNION ALL
  SELECT 'requests', * FROM (
    UNPIVOT (SELECT recency, frequency, trans_amount_sum AS transAmount_sum, trans_amount_mean AS transAmount_mean
             FROM valid) ON COLUMNS(*) INTO NAME feature VALUE v)),
keys AS (SELECT * FROM (VALUES ('forecast'), ('requests')) a(scored_set),
         (VALUES ('recency'), ('frequency'), ('transAmount_sum'), ('transAmount_mean')) b(feature)),
u AS (SELECT scored_set, feature, v, 1 AS a, 0 AS b FROM t JOIN keys USING (feature)
      UNION ALL SELECT scored_set, feature, v, 0, 1 FROM s),
r AS (SELECT *, sum(a) OVER w AS ca, sum(b) OVER w AS cb, sum(a) OVER g AS na, sum(b) OVER g AS nb,
             min(v) FILTER (WHERE a = 1) OVER g AS lo, max(v) FILTER (WHERE a = 1) OVER g AS hi
      FROM u WINDOW w AS (PARTITION BY scored_set, feature ORDER BY v), g AS (PARTITION BY scored_set, feature))
SELECT scored_set, feature, CAST(coalesce(sum(b), 0) AS BIGINT) AS scored_rows,
       max(CASE WHEN na > 0 AND nb > 0 THEN abs(ca / na - cb / nb) END) AS distance,
       CAST(CASE WHEN max(na) > 0 THEN coalesce(sum(b) FILTER (WHERE v < lo OR v > hi), 0) END AS BIGINT) AS outside_rows
FROM keys LEFT JOIN r USING (scored_set, feature) GROUP BY scored_set, feature"""
