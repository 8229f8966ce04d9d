"""Jobs: the streaming pipelines run over a data folder's tables.

Each job streams its table (a micro-batch takes up to
:data:`FILES_PER_BATCH` files), runs until it has caught up with all available input, folds the
update batches into a snapshot once enough have piled up, and returns the
resulting table. Rerunning resumes from the checkpoint and, with
no new input, leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.plans.common import TRANSACTIONS_CTE, memory_dir
from spendcast.modeling.boosted import TreeSettings
from spendcast.plans.models import DEFAULT_SETTINGS, tuned_models
from spendcast.sources import tables
from spendcast.streaming import logs, purchases, requests
from spendcast.streaming.common import compact, parquet_stream, run_update_stream

FILES_PER_BATCH = 1000


def _purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, tables.table_path(data_dir, tables.PURCHASES), FILES_PER_BATCH)


def _stream_dir(spark: SparkSession, data_dir: str, name: str, *table_names: str) -> str:
    return f"{memory_dir(spark, data_dir, *(table_names or (tables.PURCHASES,)))}/streams/{name}"


def monthly_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue kept current as rows arrive, late rows apart."""
    out = _stream_dir(spark, data_dir, "monthly_revenue")
    run_update_stream(purchases.monthly_revenue_updates(_purchase_stream(spark, data_dir)), out, f"{out}/checkpoint")
    compact(spark, out, *purchases.MONTHLY_REVENUE_STATE)
    return purchases.monthly_revenue_result(spark, out)


def first_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First purchase per customer, correct whatever the arrival order."""
    out = _stream_dir(spark, data_dir, "first_purchases")
    run_update_stream(purchases.first_purchase_updates(_purchase_stream(spark, data_dir)), out, f"{out}/checkpoint")
    compact(spark, out, *purchases.FIRST_PURCHASE_STATE)
    return purchases.first_purchases_result(spark, out)


def customer_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-customer rows, spend, first and last purchase date."""
    out = _stream_dir(spark, data_dir, "customer_totals")
    run_update_stream(purchases.customer_total_updates(_purchase_stream(spark, data_dir)), out, f"{out}/checkpoint")
    compact(spark, out, *purchases.CUSTOMER_TOTALS_STATE)
    return purchases.customer_totals_result(spark, out)


def daily_revenue_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue counting each re-delivered purchase line once."""
    out = _stream_dir(spark, data_dir, "daily_revenue_dedup")
    run_update_stream(purchases.unique_purchase_updates(_purchase_stream(spark, data_dir)), out, f"{out}/checkpoint")
    compact(spark, out, *purchases.UNIQUE_PURCHASE_STATE)
    return purchases.daily_revenue_result(spark, out)


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log files ingested as they land, into transactions and a quarantine."""
    out = _stream_dir(spark, data_dir, "log_ingest", tables.LOG_LINES)
    lines = parquet_stream(spark, tables.table_path(data_dir, tables.LOG_LINES), FILES_PER_BATCH)
    logs.run_log_ingest(lines, out)
    return logs.ingested(spark, out)


def score_requests_stream(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """What-if requests scored continuously with the tuned models."""
    spend, propensity = tuned_models(spark, data_dir, settings)
    name = f"score_requests-{settings.key}"
    out = _stream_dir(spark, data_dir, name, tables.SCORE_REQUESTS, tables.PURCHASES)
    stream = parquet_stream(spark, tables.table_path(data_dir, tables.SCORE_REQUESTS), FILES_PER_BATCH)
    requests.run_request_scoring(stream, spend, propensity, out)
    return spark.read.parquet(f"{out}/scored")


MONTHLY_REVENUE_STREAM_SQL = f"""
WITH {TRANSACTIONS_CTE},
l AS (
  SELECT date_trunc('month', t.purchase_date) AS m, t.amt,
         epoch_us(p.ingested_at) > epoch_us(CAST(date_trunc('month', t.purchase_date)
                                         + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)) AS late
  FROM tx t JOIN (SELECT DISTINCT purchase_id, ingested_at FROM purchases) p USING (purchase_id))
SELECT CAST(m AS DATE) AS month,
       CAST(coalesce(sum(amt) FILTER (WHERE NOT late), 0) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE NOT late) AS rows,
       CAST(coalesce(sum(amt) FILTER (WHERE late), 0) AS DOUBLE) AS late_revenue,
       count(*) FILTER (WHERE late) AS late_rows
FROM l GROUP BY m"""

CUSTOMER_TOTALS_STREAM_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT customer_id, count(*) AS transactions, CAST(sum(amt) AS DOUBLE) AS total,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM tx GROUP BY customer_id"""

DAILY_REVENUE_DEDUP_STREAM_SQL = f"""
WITH {TRANSACTIONS_CTE},
u AS (SELECT purchase_id, min(purchase_date) AS d, min(amt) AS a, count(*) AS c FROM tx GROUP BY purchase_id)
SELECT d AS purchase_date, count(*) AS purchases, CAST(sum(a) AS DOUBLE) AS revenue,
       sum(c) - count(*) AS duplicates_dropped
FROM u GROUP BY d"""
