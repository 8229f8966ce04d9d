"""Whether the rows being scored still resemble those the models learnt from."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.modeling.boosted import FEATURES
from spendcast.operators.ranking import running_totals

_KEYS = ["scored_set", "feature"]


def _counted(df: DataFrame, name: str, training: int) -> DataFrame:
    """One row per feature value of ``df``, counted as a training or a scored row."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES]
    return df.select(F.inline(F.array(*entries))).select(
        F.lit(name).alias("scored_set"),
        "feature",
        "value",
        F.lit(training).cast("long").alias("training"),
        F.lit(1 - training).cast("long").alias("scored"),
    )


def input_drift(training: DataFrame, scored: Mapping[str, DataFrame]) -> DataFrame:
    """Per scored set and feature, its distance from the training rows.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic: the largest
    difference between the shares of rows up to any value (null if either side is
    empty). ``outside_rows`` counts scored rows beyond the range of the training
    values (null without training rows). Rows are counted per value before anything
    is sorted.
    """
    sides = [_counted(df, name, side) for name, rows in scored.items() for df, side in ((training, 1), (rows, 0))]
    counts = reduce(DataFrame.unionByName, sides).groupBy(*_KEYS, "value").agg(
        F.sum("training").alias("training"), F.sum("scored").alias("scored")
    )
    upto = running_totals(counts, ["training", "scored"], _KEYS, "value")
    trained = F.when(F.col("training") > 0, F.col("value"))
    totals = upto.groupBy(*_KEYS).agg(
        F.sum("training").alias("_trained"),
        F.sum("scored").alias("scored_rows"),
        F.min(trained).alias("_low"),
        F.max(trained).alias("_high"),
    )
    gap = F.abs(F.col("training_upto") / F.col("_trained") - F.col("scored_upto") / F.col("scored_rows"))
    outside = (F.col("value") < F.col("_low")) | (F.col("value") > F.col("_high"))
    measured = upto.join(F.broadcast(totals), _KEYS).groupBy(*_KEYS).agg(
        F.max("scored_rows").alias("scored_rows"),
        F.max(F.when((F.col("_trained") > 0) & (F.col("scored_rows") > 0), gap)).alias("distance"),
        F.when(F.max("_trained") > 0, F.sum(F.when(outside, F.col("scored")).otherwise(0))).alias("outside_rows"),
    )
    every = training.sparkSession.createDataFrame([(s, f) for s in scored for f in FEATURES], "scored_set string, feature string")
    return every.join(measured, _KEYS, "left").select(
        *_KEYS, F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), "distance", "outside_rows"
    )
