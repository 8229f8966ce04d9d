"""Saving and loading the scored-customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_predictions(predictions: DataFrame, path: str) -> None:
    """Writes the predictions as Parquet, replacing any earlier copy at ``path``."""
    predictions.write.mode("overwrite").parquet(path)


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Reads a predictions table written by :func:`save_predictions`."""
    return spark.read.parquet(path)


def save_importance(importance: DataFrame, path: str) -> None:
    """Writes a feature-importance table (``model, feature, value, rank``), replacing ``path``."""
    importance.coalesce(1).write.mode("overwrite").parquet(path)


def load_importance(spark: SparkSession, path: str) -> DataFrame:
    """Reads an importance table written by :func:`save_importance`."""
    return spark.read.parquet(path)
