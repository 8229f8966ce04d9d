"""Streaming aggregates over the purchase log as rows arrive.

Input rows arrive in any order and batch size; every job keeps its state in
the checkpoint folder, so a restart neither loses nor double-counts rows,
and its result after all rows equals the batch job over the same rows.
Amounts are summed as exact cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.functions.dates import month_start
from spendcast.functions.money import cents, to_amount
from spendcast.operators.cleaning import complete_transactions, is_complete
from spendcast.streaming.common import latest_state


# Keys and schema of each job's state, as written by its update batches.
MONTHLY_REVENUE_STATE = (["month"], "month date, revenue long, rows long, late_revenue long, late_rows long")
FIRST_PURCHASE_STATE = (
    ["customer_id"],
    "customer_id long, first struct<purchase_date:date,purchase_id:long,trans_number:int,trans_amount:double>",
)
CUSTOMER_TOTALS_STATE = (
    ["customer_id"],
    "customer_id long, transactions long, total long, first_date date, last_date date",
)
UNIQUE_PURCHASE_STATE = (
    ["purchase_date", "purchase_id"],
    "purchase_date date, purchase_id long, copies long, amount long",
)


def late_cutoff_micros(day: str = "purchase_date", grace_days: int = 7) -> F.Column:
    """00:00 UTC of day ``grace_days + 1`` of the month after the purchase month."""
    boundary = F.date_add(F.add_months(month_start(day), 1), grace_days)
    return F.unix_date(boundary).cast("long") * F.lit(86_400_000_000)


def monthly_revenue_updates(stream: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per purchase month: on-time and late revenue and rows.

    A row is late when it arrives after 00:00 UTC on the 8th day of the month
    after its purchase month. State is one row per month.
    """
    late = F.unix_micros("ingested_at") > late_cutoff_micros(grace_days=grace_days)
    tx = stream.where(is_complete(stream))
    amt = cents("trans_amount")
    return tx.groupBy(month_start("purchase_date").alias("month")).agg(
        F.sum(F.when(~late, amt)).alias("revenue"),
        F.count_if(~late).alias("rows"),
        F.sum(F.when(late, amt)).alias("late_revenue"),
        F.count_if(late).alias("late_rows"),
    )


def first_purchase_updates(stream: DataFrame) -> DataFrame:
    """Per customer: the transaction with the earliest date, smallest id on ties."""
    tx = complete_transactions(stream)
    return tx.groupBy("customer_id").agg(
        F.min(F.struct("purchase_date", "purchase_id", "trans_number", "trans_amount")).alias("first")
    )


def customer_total_updates(stream: DataFrame) -> DataFrame:
    """Per customer: rows, exact total, first and last purchase date."""
    tx = complete_transactions(stream)
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(cents("trans_amount")).alias("total"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )


def unique_purchase_updates(stream: DataFrame) -> DataFrame:
    """Per purchase_id: its day, amount and how many copies arrived so far.

    The state holds one row per purchase ever seen, which is what remembers
    re-delivered lines across restarts however late they come.
    """
    tx = complete_transactions(stream)
    return tx.groupBy("purchase_date", "purchase_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(cents("trans_amount")).alias("amount")
    )


def monthly_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    s = latest_state(spark, out_dir, *MONTHLY_REVENUE_STATE)
    return s.select(
        "month",
        F.coalesce(to_amount("revenue"), F.lit(0.0)).alias("revenue"),
        F.col("rows").cast("long"),
        F.coalesce(to_amount("late_revenue"), F.lit(0.0)).alias("late_revenue"),
        F.col("late_rows").cast("long"),
    )


def first_purchases_result(spark: SparkSession, out_dir: str) -> DataFrame:
    s = latest_state(spark, out_dir, *FIRST_PURCHASE_STATE)
    return s.select(
        "customer_id",
        F.col("first.purchase_date").alias("purchase_date"),
        F.col("first.trans_number").alias("trans_number"),
        F.col("first.trans_amount").alias("trans_amount"),
        F.col("first.purchase_id").alias("purchase_id"),
    )


def customer_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    s = latest_state(spark, out_dir, *CUSTOMER_TOTALS_STATE)
    return s.select(
        "customer_id", "transactions", to_amount("total").alias("total"), "first_date", "last_date"
    )


def daily_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: distinct purchases, revenue counting each once, copies dropped."""
    s = latest_state(spark, out_dir, *UNIQUE_PURCHASE_STATE)
    return s.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        to_amount(F.sum("amount")).alias("revenue"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicates_dropped"),
    )
