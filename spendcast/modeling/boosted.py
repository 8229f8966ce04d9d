"""The two models: a spend regressor and a purchase classifier.

Both are boosted trees over the four RFM features in a fixed order (recency,
frequency, transAmount_sum, transAmount_mean), grown by
:func:`spendcast.modeling.growing.fit_together`. The regressor fits trans_90_total
by squared error, the classifier trans_90_flag by logistic loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.modeling.growing import Fit, fit_together
from spendcast.modeling.trees import Ensemble
from spendcast.session import fingerprint

FEATURES = ("recency", "frequency", "transAmount_sum", "transAmount_mean")
SPEND_LABEL = "trans_90_total"
FLAG_LABEL = "trans_90_flag"
SPEND, PROPENSITY = "spend", "propensity"
KINDS = (SPEND, PROPENSITY)
LEARNING_RATES = (0.01, 0.1, 0.3, 0.5)


@dataclass(frozen=True)
class TreeSettings:
    """Size of the boosted ensembles; defaults are 100 trees of depth 6.

    Growing uses no random numbers; ``seed`` only tells apart the outputs of runs.
    """

    trees: int = 100
    depth: int = 6
    bins: int = 256
    seed: int = 123

    @property
    def key(self) -> str:
        """Short stable identifier of these settings, used in output folder names."""
        return fingerprint(self.trees, self.depth, self.bins, self.seed)


class EmptyTrainingTable(ValueError):
    """Raised when there is nothing to train on."""


def fit_of(kind: str, learning_rate: float, fold: str | None = None, held_out: int | None = None) -> Fit:
    """What to grow for a model of ``kind``, on all rows or without one fold."""
    label = SPEND_LABEL if kind == SPEND else FLAG_LABEL
    return Fit(kind, label, kind == PROPENSITY, float(learning_rate), fold, held_out)


def training_frame(training: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Feature and label columns as numbers."""
    return training.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col(SPEND_LABEL).cast("double").alias(SPEND_LABEL),
        F.col(FLAG_LABEL).cast("int").alias(FLAG_LABEL),
    )


def fit_kinds(
    training: DataFrame,
    learning_rate: float,
    settings: TreeSettings = TreeSettings(),
    kinds: Sequence[str] = KINDS,
    features: Sequence[str] = FEATURES,
) -> dict[str, Ensemble]:
    """One model per kind on the whole training table, grown together (refuses an empty table)."""
    data = training_frame(training, features)
    if data.isEmpty():
        raise EmptyTrainingTable("the training table is empty; there is nothing to train on")
    fits = [fit_of(kind, learning_rate) for kind in kinds]
    grown, _ = fit_together(data, fits, features, settings.trees, settings.depth, settings.bins)
    return {fit.kind: grown[fit] for fit in fits}


def fit(kind: str, training: DataFrame, learning_rate: float, settings: TreeSettings = TreeSettings()) -> Ensemble:
    """One model of ``kind`` on the whole training table."""
    return fit_kinds(training, learning_rate, settings, (kind,))[kind]


def chance(log_odds: Column) -> Column:
    """The probability that belongs to the classifier's raw score."""
    return 1 / (1 + F.exp(-log_odds))


def predict_spend(model: Ensemble, df: DataFrame) -> DataFrame:
    """Adds ``pred_trans`` (unclipped; may be negative; null if a feature is missing)."""
    return df.withColumn("pred_trans", model.score_column())


def predict_propensity(model: Ensemble, df: DataFrame) -> DataFrame:
    """Adds ``pred_prob``, the probability of a purchase (null if a feature is missing)."""
    return df.withColumn("pred_prob", chance(model.score_column()))


def score(spend: Ensemble, propensity: Ensemble, df: DataFrame) -> DataFrame:
    """Adds both predictions to every row; other columns pass through."""
    return predict_propensity(propensity, predict_spend(spend, df))
