"""Cleaning and data-quality operators over the typed purchase log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import days_since_utc_midnight, month_start

TRANSACTION_COLUMNS = ("purchase_id", "customer_id", "purchase_date", "trans_number", "trans_amount")
PROFILED_COLUMNS = ("customer_id", "purchase_date", "trans_number", "trans_amount")


def is_present(df: DataFrame, name: str) -> Column:
    """Neither null nor, for floating columns, NaN."""
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_complete(df: DataFrame) -> Column:
    """All four purchase fields present (a NaN amount counts as missing)."""
    cond = F.lit(True)
    for name in PROFILED_COLUMNS:
        cond = cond & is_present(df, name)
    return cond


def complete_transactions(purchases: DataFrame) -> DataFrame:
    """Rows with customer, date, quantity and amount all present.

    Repeated deliveries, zero amounts and refunds (negative amounts) stay:
    only missing values make a row unusable. The filter is a plain predicate,
    so ``IsNotNull`` parts reach the Parquet scan.
    """
    return purchases.where(is_complete(purchases)).select(*TRANSACTION_COLUMNS)


def column_profile(purchases: DataFrame) -> DataFrame:
    """Row count and present-value count per column, raw and cleaned.

    One pass: both stages are conditional counts in a single aggregate.
    Output: ``stage, column_name, rows, non_null``.
    """
    clean = is_complete(purchases)
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.count_if(clean).alias("clean_rows")]
    for name in PROFILED_COLUMNS:
        present = is_present(purchases, name)
        aggs.append(F.count_if(present).alias(f"raw_{name}"))
        aggs.append(F.count_if(present & clean).alias(f"clean_{name}"))
    totals = purchases.agg(*aggs)
    entries = []
    for stage in ("raw", "clean"):
        for name in PROFILED_COLUMNS:
            entries.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(name).alias("column_name"),
                    F.col(f"{stage}_rows").cast("long").alias("rows"),
                    F.col(f"{stage}_{name}").cast("long").alias("non_null"),
                )
            )
    return totals.select(F.inline(F.array(*entries)))


def duplicate_deliveries(purchases: DataFrame) -> DataFrame:
    """purchase_ids delivered more than once, with copy count and source file."""
    return (
        purchases.groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("source_file"))
        .where(F.col("copies") > 1)
    )


def late_arrivals_by_month(purchases: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Per purchase month: rows, late rows, early rows and the largest delay.

    The delay is ``ingested_at`` minus 00:00 UTC of the purchase day, in days.
    """
    dated = purchases.where(F.col("purchase_date").isNotNull()).select(
        month_start("purchase_date").alias("month"),
        days_since_utc_midnight("ingested_at", "purchase_date").alias("delay"),
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
        F.max("delay").alias("max_delay_days"),
    )
