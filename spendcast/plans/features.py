"""Jobs: holdout split, RFM features and training tables over purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import holdout
from spendcast.plans.common import TRANSACTIONS_CTE, output_dir, transactions
from spendcast.session import path_lock, table_written


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction labelled history or holdout around the 90-day cutoff."""
    return holdout.holdout_split(transactions(spark, data_dir))


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout spend and purchase flag of every customer buying in the holdout."""
    return holdout.holdout_targets(transactions(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary features from the history period."""
    return holdout.rfm_features(transactions(spark, data_dir))


def recency_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the latest history date to each customer's last history date."""
    return rfm_features(spark, data_dir).select("customer_id", "recency")


def frequency_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """History purchase rows per customer."""
    return rfm_features(spark, data_dir).select("customer_id", "frequency")


def monetary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History spend and spend per purchase row per customer."""
    return rfm_features(spark, data_dir).select("customer_id", "transAmount_sum", "transAmount_mean")


def holdout_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying only inside the holdout, who drop out of training."""
    return holdout.holdout_only_customers(transactions(spark, data_dir))


def holdout_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-table size, buyers, spend and dropped customers for 30/60/90/180 days."""
    return holdout.horizon_sweep(transactions(spark, data_dir))


def training_tables_at_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tables at six cutoffs 30 days apart, for backtests."""
    return holdout.training_tables_at_cutoffs(transactions(spark, data_dir))


def rfm_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM over the whole log, input for a forward forecast."""
    return holdout.rfm_full_history(transactions(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and spend over the whole log."""
    return holdout.rfm_scores(holdout.rfm_full_history(transactions(spark, data_dir)))


def training_table_path(spark: SparkSession, data_dir: str, n_days: int = 90) -> str:
    return f"{output_dir(spark, data_dir)}/training_table_{n_days}d"


def build_training_table(spark: SparkSession, data_dir: str, n_days: int = 90) -> DataFrame:
    """Builds and writes the training table, then returns it as written.

    The written table cuts the lineage for everything downstream (folds,
    model search, scoring): later jobs read it instead of re-aggregating the
    log, and a lost executor only costs the tasks it was running.
    """
    path = training_table_path(spark, data_dir, n_days)
    with path_lock(path):
        if not table_written(spark, path):
            holdout.training_table(transactions(spark, data_dir), n_days).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: ordered feature array and both labels."""
    return holdout.model_inputs(build_training_table(spark, data_dir))


HOLDOUT_CTES = """
b AS (SELECT max(purchase_date) - 90 AS cutoff FROM tx),
hist AS (SELECT tx.* FROM tx, b WHERE purchase_date <= cutoff),
anchor AS (SELECT max(purchase_date) AS anchor FROM hist),
rfm AS (
  SELECT customer_id,
         CAST(max(purchase_date) - (SELECT anchor FROM anchor) AS DOUBLE) AS recency,
         count(*) AS frequency,
         CAST(sum(amt) AS DOUBLE) AS transAmount_sum,
         CAST(sum(amt) AS DOUBLE) / count(*) AS transAmount_mean
  FROM hist GROUP BY customer_id),
targets AS (
  SELECT customer_id, sum(amt) AS total, count(*) AS n
  FROM tx, b WHERE purchase_date > cutoff GROUP BY customer_id)"""

_BOUNDS = f"{TRANSACTIONS_CTE},{HOLDOUT_CTES}"

HOLDOUT_SPLIT_SQL = f"""
WITH {_BOUNDS}
SELECT purchase_id, customer_id, purchase_date,
       CASE WHEN purchase_date <= cutoff THEN 'history' ELSE 'holdout' END AS period,
       CAST(cutoff AS DATE) AS cutoff
FROM tx, b"""

HOLDOUT_TARGETS_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id, CAST(total AS DOUBLE) AS trans_90_total, 1 AS trans_90_flag FROM targets"""

RFM_FEATURES_SQL = f"""
WITH {_BOUNDS}
SELECT * FROM rfm"""

RECENCY_FEATURE_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id, recency FROM rfm"""

FREQUENCY_FEATURE_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id, frequency FROM rfm"""

MONETARY_FEATURES_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id, transAmount_sum, transAmount_mean FROM rfm"""

TRAINING_ROWS = """
SELECT rfm.*, CAST(coalesce(total, 0) AS DOUBLE) AS trans_90_total,
       CAST(total IS NOT NULL AS INTEGER) AS trans_90_flag
FROM rfm LEFT JOIN targets USING (customer_id)"""

TRAINING_TABLE_SQL = f"""
WITH {_BOUNDS}{TRAINING_ROWS}"""

MODEL_INPUTS_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id,
       [recency, CAST(frequency AS DOUBLE), transAmount_sum, transAmount_mean] AS features,
       CAST(coalesce(total, 0) AS DOUBLE) AS label_spend,
       CAST(total IS NOT NULL AS INTEGER) AS label_flag
FROM rfm LEFT JOIN targets USING (customer_id)"""

HOLDOUT_ONLY_CUSTOMERS_SQL = f"""
WITH {_BOUNDS}
SELECT customer_id, count(*) AS holdout_rows, CAST(sum(amt) AS DOUBLE) AS holdout_total,
       min(purchase_date) AS first_date
FROM tx WHERE customer_id NOT IN (SELECT customer_id FROM hist)
GROUP BY customer_id"""

HOLDOUT_HORIZON_SWEEP_SQL = f"""
WITH {TRANSACTIONS_CTE},
c AS (SELECT n_days, (SELECT max(purchase_date) FROM tx) - n_days AS cutoff
      FROM (VALUES (30), (60), (90), (180)) v(n_days)),
pc AS (
  SELECT c.n_days, tx.customer_id,
         count(*) FILTER (WHERE purchase_date <= cutoff) AS hist,
         count(*) FILTER (WHERE purchase_date > cutoff) AS hold,
         sum(amt) FILTER (WHERE purchase_date > cutoff) AS hold_total
  FROM tx, c GROUP BY c.n_days, tx.customer_id)
SELECT CAST(c.n_days AS INTEGER) AS n_days, CAST(c.cutoff AS DATE) AS cutoff,
       count(pc.customer_id) FILTER (WHERE hist > 0) AS customers,
       count(pc.customer_id) FILTER (WHERE hist > 0 AND hold > 0) AS buyers,
       coalesce(CAST(sum(hold_total) FILTER (WHERE hist > 0) AS DOUBLE), 0) AS holdout_spend,
       count(pc.customer_id) FILTER (WHERE hist = 0 AND hold > 0) AS dropped
FROM c LEFT JOIN pc USING (n_days) GROUP BY c.n_days, c.cutoff"""

TRAINING_TABLES_AT_CUTOFFS_SQL = f"""
WITH {TRANSACTIONS_CTE},
ks AS (SELECT k, (SELECT max(purchase_date) FROM tx) - CAST(90 + 30 * k AS INTEGER) AS cutoff FROM range(6) t(k)),
a AS (SELECT ks.k, max(purchase_date) AS anchor FROM ks JOIN tx ON purchase_date <= cutoff GROUP BY ks.k),
pc AS (
  SELECT ks.k, ks.cutoff, customer_id,
         count(*) FILTER (WHERE purchase_date <= cutoff) AS frequency,
         max(purchase_date) FILTER (WHERE purchase_date <= cutoff) AS last_h,
         sum(amt) FILTER (WHERE purchase_date <= cutoff) AS hs,
         count(*) FILTER (WHERE purchase_date > cutoff) AS hold,
         sum(amt) FILTER (WHERE purchase_date > cutoff) AS ht
  FROM ks JOIN tx ON purchase_date <= cutoff + CAST(90 AS INTEGER)
  GROUP BY ks.k, ks.cutoff, customer_id)
SELECT CAST(pc.k AS INTEGER) AS k, CAST(cutoff AS DATE) AS cutoff, customer_id,
       CAST(last_h - anchor AS DOUBLE) AS recency, frequency,
       CAST(hs AS DOUBLE) AS transAmount_sum, CAST(hs AS DOUBLE) / frequency AS transAmount_mean,
       CAST(coalesce(ht, 0) AS DOUBLE) AS trans_90_total, CAST(hold > 0 AS INTEGER) AS trans_90_flag
FROM pc JOIN a USING (k) WHERE frequency > 0"""

RFM_FULL_HISTORY_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT customer_id,
       CAST(max(purchase_date) - (SELECT max(purchase_date) FROM tx) AS DOUBLE) AS recency,
       count(*) AS frequency, CAST(sum(amt) AS DOUBLE) AS transAmount_sum,
       CAST(sum(amt) AS DOUBLE) / count(*) AS transAmount_mean
FROM tx GROUP BY customer_id"""

RFM_SCORES_SQL = f"""
WITH r AS ({RFM_FULL_HISTORY_SQL}),
s AS (
  SELECT customer_id,
         CAST(1 + (5 * (rank() OVER (ORDER BY recency) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
         CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
         CAST(1 + (5 * (rank() OVER (ORDER BY transAmount_sum) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
  FROM r)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_cell FROM s"""
