"""From raw log to customer lists in one run.

Stages, in order:

1. ``ingest``: new raw log files loaded exactly once into the transactions
   table (with quarantine);
2. ``training_table``: RFM features before the 90-day holdout and labels, of the
   transactions just loaded;
3. ``tune_spend`` and ``tune_propensity``: the learning-rate search, which grows both
   models together, and the saved models;
4. ``predictions``: every training customer scored with both models;
5. ``importance``: average split gain per feature of both models;
6. ``lists``: top spenders, at-risk customers and missed opportunities.

Only ``log_lines`` is read. Each stage writes its output below the run folder and then
a one-row marker table; a rerun after a stop skips every stage with a marker and
continues from the first unfinished one. Log files that have arrived since are always
loaded, and give new models. Stage outputs are written tables, so nothing depends on
lineage or executor-local state from an earlier attempt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.modeling.boosted import FLAG_LABEL, KINDS, TreeSettings
from spendcast.plans import ingest, models
from spendcast.plans.common import output_dir
from spendcast.session import table_written
from spendcast.sources import tables


class OneClassTrainingTable(ValueError):
    """Raised when all customers have the same purchase flag, so that there is nothing to tell apart."""


def _run_dir(spark: SparkSession, data_dir: str, settings: TreeSettings) -> str:
    return f"{output_dir(spark, data_dir, tables.LOG_LINES)}/log_models-{settings.key}"


def _training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table of the log; refuses one without rows or with one flag value only."""
    training = ingest.ingest_then_train(spark, data_dir)
    flags = training.agg(F.min(FLAG_LABEL), F.max(FLAG_LABEL)).first()
    if flags[0] == flags[1]:
        raise OneClassTrainingTable(f"all customers of the log have {FLAG_LABEL} = {flags[0]}; no model can learn from that")
    return training


def train_and_score_log(
    spark: SparkSession, data_dir: str, settings: TreeSettings = models.DEFAULT_SETTINGS
) -> DataFrame:
    """Tunes both models on the customers of the raw log and scores them.

    Writes the loaded transactions and rejected lines, both models with their
    importance tables, and the predictions, which are returned. Finished work over
    the same log is reused.
    """
    root = _run_dir(spark, data_dir, settings)
    training = _training_table(spark, data_dir)
    fitted = models.tune(spark, root, lambda: training, KINDS, settings)
    models.save_importance(spark, root)
    return models.predict(spark, root, training, fitted)


def _stages(spark: SparkSession, data_dir: str, root: str, settings: TreeSettings) -> list[tuple[str, Callable[[], DataFrame]]]:
    def tuning(kind: str) -> DataFrame:
        models.tune(spark, root, lambda: _training_table(spark, data_dir), KINDS, settings)
        return spark.read.parquet(f"{root}/{kind}_tuning")

    return [
        ("ingest", lambda: ingest.append_new_log_files(spark, data_dir)),
        ("training_table", lambda: _training_table(spark, data_dir)),
        *[(f"tune_{kind}", lambda kind=kind: tuning(kind)) for kind in KINDS],
        ("predictions", lambda: train_and_score_log(spark, data_dir, settings)),
        ("importance", lambda: models.save_importance(spark, root)),
        ("lists", lambda: models.save_action_lists(spark, root, train_and_score_log(spark, data_dir, settings))),
    ]


def clv_run(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = models.DEFAULT_SETTINGS,
    stop_after: str | None = None,
) -> DataFrame:
    """Runs (or resumes) the whole pipeline; returns one row per stage run.

    Output: ``stage, position, rows, resumed, finished_at`` where ``resumed``
    tells whether the stage was already finished by an earlier run.
    ``stop_after`` names the last stage to run (for example to build the
    training table without tuning); a later call continues from there.
    """
    run_dir = _run_dir(spark, data_dir, settings)
    stages = _stages(spark, data_dir, run_dir, settings)
    if stop_after is not None and stop_after not in [name for name, _ in stages]:
        raise ValueError(f"unknown stage {stop_after!r}")
    summary = []
    for position, (name, stage) in enumerate(stages, start=1):
        marker = f"{run_dir}/stages/{name}"
        if table_written(spark, marker):
            row = spark.read.parquet(marker).first()
            summary.append((name, position, row["rows"], True, row["finished_at"]))
            if name == stop_after:
                break
            continue
        rows = stage().count()
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(name, rows, finished)], "stage string, rows long, finished_at timestamp").coalesce(
            1
        ).write.mode("overwrite").parquet(marker)
        summary.append((name, position, rows, False, finished))
        if name == stop_after:
            break
    return spark.createDataFrame(
        summary, "stage string, position int, rows long, resumed boolean, finished_at timestamp"
    )
