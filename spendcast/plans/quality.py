"""Jobs: cleaning and data-quality checks of the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import cleaning
from spendcast.plans.common import TRANSACTIONS_CTE, transactions
from spendcast.sources import tables


def complete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete purchase rows, the cleaned set every analysis starts from."""
    return transactions(spark, data_dir)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and present-value counts per column, before and after cleaning."""
    return cleaning.column_profile(tables.purchases(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines delivered more than once, with their copy count."""
    return cleaning.duplicate_deliveries(tables.purchases(spark, data_dir))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month, how late rows arrive after their purchase day."""
    return cleaning.late_arrivals_by_month(tables.purchases(spark, data_dir))


COMPLETE_PURCHASES_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT purchase_id, customer_id, purchase_date, trans_number, trans_amount FROM tx"""

COLUMN_PROFILE_SQL = """
WITH p AS (
  SELECT *, (customer_id IS NOT NULL AND purchase_date IS NOT NULL AND trans_number IS NOT NULL
             AND trans_amount IS NOT NULL AND NOT isnan(trans_amount)) AS ok
  FROM purchases),
s AS (SELECT 'raw' AS stage, * FROM p UNION ALL SELECT 'clean', * FROM p WHERE ok)
SELECT stage, 'customer_id' AS column_name, count(*) AS rows, count(customer_id) AS non_null FROM s GROUP BY stage
UNION ALL SELECT stage, 'purchase_date', count(*), count(purchase_date) FROM s GROUP BY stage
UNION ALL SELECT stage, 'trans_number', count(*), count(trans_number) FROM s GROUP BY stage
UNION ALL SELECT stage, 'trans_amount', count(*),
  count(*) FILTER (WHERE trans_amount IS NOT NULL AND NOT isnan(trans_amount)) FROM s GROUP BY stage"""

DUPLICATE_DELIVERIES_SQL = """
SELECT purchase_id, count(*) AS copies, min(source_file) AS source_file
FROM purchases GROUP BY purchase_id HAVING count(*) > 1"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(epoch_us(ingested_at) - epoch_us(CAST(purchase_date AS TIMESTAMP)) AS DOUBLE)
           / CAST(86400000000 AS DOUBLE) AS delay
  FROM purchases WHERE purchase_date IS NOT NULL)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows, max(delay) AS max_delay_days
FROM d GROUP BY month"""
