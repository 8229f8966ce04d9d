"""Typed tables in a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PURCHASES = "purchases"
LOG_LINES = "log_lines"
SCORE_REQUESTS = "score_requests"
WATCHED_CUSTOMERS = "watched_customers"
CUSTOMER_PROFILES = "customer_profiles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed purchase log: one row per delivered purchase line."""
    return read_table(spark, data_dir, PURCHASES)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase-log text: one row per line, with its file and line id."""
    return read_table(spark, data_dir, LOG_LINES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if scoring requests, one row per request."""
    return read_table(spark, data_dir, SCORE_REQUESTS)


def watched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers put on review lists, one row per listing."""
    return read_table(spark, data_dir, WATCHED_CUSTOMERS)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and channel of customers, one row per change."""
    return read_table(spark, data_dir, CUSTOMER_PROFILES)
