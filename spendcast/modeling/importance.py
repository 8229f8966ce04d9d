"""Feature importance of saved models: average gain per split.

The importance of a feature is the mean loss reduction over the tree nodes that
split on it. Features a model never splits on are absent. The values are not
normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.modeling.trees import feature_gains


def feature_importance(spark: SparkSession, model_path: str, model_name: str) -> DataFrame:
    """``model, feature, value, rank``: average gain per used feature, rank 1 highest."""
    w = Window.partitionBy("model").orderBy(F.col("value").desc(), F.col("feature").asc())
    gains = feature_gains(spark.read.parquet(model_path))
    ranked = gains.select(F.lit(model_name).alias("model"), "feature", "value")
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))
