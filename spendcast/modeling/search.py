"""Learning-rate search by unshuffled k-fold cross-validation.

For every model, learning rate and fold, a model is fitted on the other
folds and scored on the held-out one: minus the mean absolute error for the
spend regressor (plain folds), ROC AUC with ties as one half for the
purchase classifier (stratified folds). The rate with the highest mean score
wins, the earliest listed on ties, and its model is the one fitted on all rows.

All these fits, those on all rows included, grow together (see
:mod:`spendcast.modeling.growing`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.modeling import boosted
from spendcast.modeling.boosted import FLAG_LABEL, KINDS, PROPENSITY, SPEND, TreeSettings
from spendcast.modeling.folds import assign_folds
from spendcast.modeling.growing import Fit, fit_together
from spendcast.modeling.trees import Ensemble
from spendcast.operators.segments import grouped_roc_auc
from spendcast.session import table_written

FOLD_SCORE_SCHEMA = "model string, learning_rate double, fold int, test_rows long, score double"
TUNING_SCHEMA = "learning_rate double, mean_score double, is_best boolean"
FOLD_COLUMN = {SPEND: "fold", PROPENSITY: "fold_stratified"}


def _held_out_scores(held_out: DataFrame, fits: list[Fit]) -> dict[int, tuple[int, float | None]]:
    """Rows and score per fit: minus the mean absolute error, or ROC AUC (None with one class)."""
    held_out = held_out.persist()
    rows = F.sum("rows")
    error = F.sum(F.abs(F.col("score") - F.col("label")) * F.col("rows")) / rows
    found = {r[0]: (r[1], -r[2]) for r in held_out.groupBy("fit").agg(rows, error).collect()}
    logistic = [i for i, f in enumerate(fits) if f.logistic]
    if logistic:
        chances = held_out.where(F.col("fit").isin(logistic)).withColumn("score", boosted.chance(F.col("score")))
        auc = {r["fit"]: r["auc"] for r in grouped_roc_auc(chances, "score", "label", "fit", "rows").collect()}
        found |= {i: (found[i][0], auc.get(i)) for i in logistic if i in found}
    held_out.unpersist()
    return found


def search_rates(
    training: DataFrame,
    folder: str,
    kinds: Sequence[str] = KINDS,
    rates: Sequence[float] = boosted.LEARNING_RATES,
    settings: TreeSettings = TreeSettings(),
    k: int = 5,
) -> tuple[DataFrame, dict[tuple[str, float], Ensemble]]:
    """Held-out score per model, learning rate and fold, and the models fitted on all rows.

    The training table with its folds is written to ``folder`` first, so that all
    fits see the same rows. Refuses an empty table.
    """
    spark = training.sparkSession
    table = f"{folder}/table"
    if not table_written(spark, table):
        folds = assign_folds(training, k).drop(FLAG_LABEL)
        boosted.training_frame(training).join(folds, "customer_id").write.mode("overwrite").parquet(table)
    data = spark.read.parquet(table)
    if data.isEmpty():
        raise boosted.EmptyTrainingTable("the training table is empty; there is nothing to train on")
    held = [boosted.fit_of(kind, r, FOLD_COLUMN[kind], fold) for kind in kinds for r in rates for fold in range(k)]
    whole = [boosted.fit_of(kind, r) for kind in kinds for r in rates]
    grown, left = fit_together(data, held + whole, boosted.FEATURES, settings.trees, settings.depth, settings.bins)
    found = _held_out_scores(left, held)
    rows = [(f.kind, f.learning_rate, f.held_out, *found.get(i, (0, None))) for i, f in enumerate(held)]
    return spark.createDataFrame(rows, FOLD_SCORE_SCHEMA), {(f.kind, f.learning_rate): grown[f] for f in whole}


def tuning_results(scores: DataFrame, kind: str, rates: Sequence[float] = boosted.LEARNING_RATES) -> DataFrame:
    """Mean held-out score per rate and the single best rate (earliest on ties)."""
    means = {
        float(r["learning_rate"]): r["mean_score"]
        for r in scores.where(F.col("model") == kind)
        .groupBy("learning_rate")
        .agg(F.avg("score").alias("mean_score"))
        .collect()
    }
    best = None
    for rate in rates:
        m = means.get(float(rate))
        if m is not None and (best is None or m > means[best]):
            best = float(rate)
    rows = [(float(r), means.get(float(r)), float(r) == best) for r in rates]
    return scores.sparkSession.createDataFrame(rows, TUNING_SCHEMA)


class NoUsableScores(ValueError):
    """Raised when no learning rate got a held-out score (e.g. one-class folds)."""


def best_rate(tuning: DataFrame) -> float:
    best = tuning.where("is_best").first()
    if best is None:
        raise NoUsableScores(
            "no learning rate has a held-out score; every fold lacks one of the two classes or has no rows"
        )
    return float(best["learning_rate"])
