"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.cleaning import complete_transactions
from spendcast.session import job_dir, state_dir
from spendcast.sources import tables


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete purchase rows of the data folder: the cleaned transaction set."""
    return complete_transactions(tables.purchases(spark, data_dir))


def output_dir(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder for finished results over the given tables of ``data_dir``, which change with the tables."""
    return job_dir(spark, *(tables.table_path(data_dir, n) for n in names or (tables.PURCHASES,)))


def memory_dir(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Folder for what incremental jobs over the given tables remember; it stays while files arrive."""
    return state_dir(spark, *(tables.table_path(data_dir, n) for n in names or (tables.PURCHASES,)))


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names. The jobs' own tests compare each job with the SQL of the same
# name; every statement starts from this definition of a transaction.
TRANSACTIONS_CTE = """
tx AS (
  SELECT purchase_id, customer_id, purchase_date, trans_number, trans_amount,
         CAST(trans_amount AS DECIMAL(18,2)) AS amt
  FROM purchases
  WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
    AND trans_number IS NOT NULL AND trans_amount IS NOT NULL
    AND NOT isnan(trans_amount))"""
