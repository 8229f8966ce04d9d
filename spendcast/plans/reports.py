"""Jobs: descriptive reports over the cleaned purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import reports
from spendcast.operators.holdout import FEATURES
from spendcast.plans.common import TRANSACTIONS_CTE, output_dir, transactions
from spendcast.plans.features import build_training_table
from spendcast.sources import tables


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first purchase row."""
    return reports.first_purchases(transactions(spark, data_dir))


def cohort_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest first-purchase dates."""
    return reports.cohort_range(transactions(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, gaps as zero."""
    return reports.monthly_revenue(transactions(spark, data_dir))


def first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten customers in order of appearance."""
    return reports.first_customers(transactions(spark, data_dir))


def sample_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history of the first ten customers."""
    return reports.sample_customer_history(transactions(spark, data_dir))


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day: quantity and spend."""
    return reports.daily_history(transactions(spark, data_dir))


def watched_daily_history(spark: SparkSession, data_dir: str, list_name: str = "churn watch") -> DataFrame:
    """Daily history of the customers on a watch list."""
    return reports.watched_daily_history(
        transactions(spark, data_dir), tables.watched_customers(spark, data_dir), list_name
    )


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers acquired per month."""
    return reports.new_customers_by_month(transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition month and later month: customers buying again."""
    return reports.cohort_retention(transactions(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition month and later month: the cohort's revenue."""
    return reports.cohort_revenue(transactions(spark, data_dir))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per acquisition cohort and per cohort customer, by month."""
    return reports.cohort_value_curve(transactions(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per month."""
    return reports.monthly_active_customers(transactions(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct buying customers per month."""
    return reports.approx_monthly_active_customers(transactions(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the four model features over the training table."""
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return reports.approx_quantiles(build_training_table(spark, data_dir), list(FEATURES), deciles)


def write_descriptive_reports(tx: DataFrame, out_dir: str, n_customers: int = 10) -> DataFrame:
    """Writes the four descriptive reports, each to its own folder.

    Earlier runs are overwritten. Returns ``report, rows`` with the row
    count of each written report, read back from its folder.
    """
    spark = tx.sparkSession
    built = {
        "first_purchases": reports.first_purchases(tx),
        "cohort_range": reports.cohort_range(tx),
        "monthly_revenue": reports.monthly_revenue(tx),
        "sample_customer_history": reports.sample_customer_history(tx, n_customers),
    }
    counts = []
    for name, df in built.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows long")


def descriptive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes first purchases, cohort range, monthly revenue and sample history."""
    tx = transactions(spark, data_dir)
    return write_descriptive_reports(tx, f"{output_dir(spark, data_dir)}/reports")


FIRST_PURCHASES_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT customer_id, purchase_date, trans_number, trans_amount, purchase_id
FROM tx QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date, purchase_id) = 1"""

COHORT_RANGE_SQL = f"""
WITH {TRANSACTIONS_CTE},
f AS (SELECT customer_id, min(purchase_date) AS fd FROM tx GROUP BY customer_id)
SELECT min(fd) AS first_cohort_date, max(fd) AS last_cohort_date FROM f"""

_MONTHS = """
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(purchase_date)),
                                     date_trunc('month', max(purchase_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM tx)"""

MONTHLY_REVENUE_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_MONTHS},
m AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, sum(amt) AS revenue FROM tx GROUP BY 1)
SELECT month, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue FROM months LEFT JOIN m USING (month)"""

FIRST_CUSTOMERS_SQL = f"""
WITH {TRANSACTIONS_CTE},
f AS (SELECT customer_id, min(purchase_id) AS first_purchase_id FROM tx GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY first_purchase_id) AS INTEGER) AS position,
       customer_id, first_purchase_id
FROM f QUALIFY position <= 10"""

_DAILY = """
SELECT customer_id, purchase_date, CAST(sum(trans_number) AS BIGINT) AS trans_number,
       CAST(sum(amt) AS DOUBLE) AS trans_amount"""

SAMPLE_CUSTOMER_HISTORY_SQL = f"""
WITH {TRANSACTIONS_CTE},
f AS (SELECT customer_id FROM tx GROUP BY customer_id ORDER BY min(purchase_id) LIMIT 10)
{_DAILY}
FROM tx WHERE customer_id IN (SELECT customer_id FROM f) GROUP BY customer_id, purchase_date"""

DAILY_HISTORY_SQL = f"""
WITH {TRANSACTIONS_CTE}
{_DAILY}
FROM tx GROUP BY customer_id, purchase_date"""

WATCHED_DAILY_HISTORY_SQL = f"""
WITH {TRANSACTIONS_CTE},
w AS (SELECT customer_id FROM watched_customers
      WHERE lower(regexp_replace(list_name, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) = 'churn watch')
{_DAILY}
FROM tx WHERE customer_id IN (SELECT customer_id FROM w) GROUP BY customer_id, purchase_date"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_MONTHS},
f AS (SELECT CAST(date_trunc('month', min(purchase_date)) AS DATE) AS month FROM tx GROUP BY customer_id),
c AS (SELECT month, count(*) AS n FROM f GROUP BY month)
SELECT month, coalesce(n, 0) AS new_customers FROM months LEFT JOIN c USING (month)"""

_COHORTS = """
cm AS (SELECT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
              sum(amt) AS revenue FROM tx GROUP BY 1, 2),
co AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size,
                unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM cm)) + 1)) AS month_offset
         FROM sizes),
act AS (SELECT co.cohort_month, date_diff('month', co.cohort_month, cm.month) AS month_offset,
               count(*) AS active, sum(revenue) AS revenue
        FROM cm JOIN co USING (customer_id) GROUP BY 1, 2)"""

COHORT_RETENTION_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_COHORTS}
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(act.active, 0) AS active_customers
FROM grid g LEFT JOIN act ON g.cohort_month = act.cohort_month AND g.month_offset = act.month_offset"""

COHORT_REVENUE_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_COHORTS}
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset,
       CAST(coalesce(act.revenue, 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN act ON g.cohort_month = act.cohort_month AND g.month_offset = act.month_offset"""

COHORT_VALUE_CURVE_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_COHORTS},
cells AS (
  SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(act.revenue, 0) AS revenue
  FROM grid g LEFT JOIN act ON g.cohort_month = act.cohort_month AND g.month_offset = act.month_offset)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, cohort_size,
       CAST(sum(revenue) OVER w AS DOUBLE) AS cumulative_revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / cohort_size AS revenue_per_customer
FROM cells
WINDOW w AS (PARTITION BY cohort_month ORDER BY month_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_MONTHS},
m AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
             count(DISTINCT customer_id) AS a, count(*) AS t FROM tx GROUP BY 1)
SELECT month, coalesce(a, 0) AS active_customers, coalesce(t, 0) AS transactions
FROM months LEFT JOIN m USING (month)"""

DESCRIPTIVE_REPORTS_SQL = f"""
WITH {TRANSACTIONS_CTE}, {_MONTHS},
f AS (SELECT customer_id FROM tx GROUP BY customer_id ORDER BY min(purchase_id) LIMIT 10)
SELECT 'first_purchases' AS report, count(DISTINCT customer_id) AS rows FROM tx
UNION ALL SELECT 'cohort_range', 1
UNION ALL SELECT 'monthly_revenue', (SELECT count(*) FROM months)
UNION ALL SELECT 'sample_customer_history',
  (SELECT count(DISTINCT (customer_id, purchase_date)) FROM tx WHERE customer_id IN (SELECT customer_id FROM f))"""
