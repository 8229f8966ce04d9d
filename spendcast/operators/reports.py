"""Descriptive reports over cleaned transactions.

Transactions carry ``purchase_id``, whose ascending order is the order of
appearance in the log; it breaks same-day ties and picks the "first"
customers. Every report aggregates with map-side partial aggregation before
its shuffle, so a very large account never lands in one task as raw rows;
joins happen only after aggregation, on tables bounded by customers x months
or by a caller-chosen list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.functions.dates import month_start, months_apart
from spendcast.functions.money import cents, to_amount
from spendcast.session import ensure_checkpoint_dir


def first_purchases(tx: DataFrame) -> DataFrame:
    """Each customer's earliest transaction; the smaller purchase_id wins a day.

    ``min`` over a struct ordered (date, purchase_id) picks the row in one
    partial-aggregating pass: no sort and no window.
    """
    first = tx.groupBy("customer_id").agg(
        F.min(F.struct("purchase_date", "purchase_id", "trans_number", "trans_amount")).alias("r")
    )
    return first.select(
        "customer_id",
        F.col("r.purchase_date").alias("purchase_date"),
        F.col("r.trans_number").alias("trans_number"),
        F.col("r.trans_amount").alias("trans_amount"),
        F.col("r.purchase_id").alias("purchase_id"),
    )


def cohort_range(tx: DataFrame) -> DataFrame:
    """Earliest and latest first-purchase date over all customers (one row)."""
    firsts = tx.groupBy("customer_id").agg(F.min("purchase_date").alias("first_date"))
    return firsts.agg(
        F.min("first_date").alias("first_cohort_date"), F.max("first_date").alias("last_cohort_date")
    )


def fill_months(monthly: DataFrame) -> DataFrame:
    """Add the months missing between those of ``monthly``, with zeros.

    Works on the few aggregated rows, so the log is scanned once.
    """
    following = F.lead("month").over(Window.orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    months = monthly.withColumn("_until", until).withColumn(
        "_each", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))
    )
    values = [F.when(F.col("_each") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in monthly.columns if c != "month"]
    return months.select(F.col("_each").alias("month"), *values)


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per calendar month, months without sales shown as zero."""
    monthly = tx.groupBy(month_start("purchase_date").alias("month")).agg(
        F.sum(cents("trans_amount")).alias("revenue")
    )
    return fill_months(monthly).select("month", to_amount("revenue").alias("revenue"))


def first_customers(tx: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct customers in order of appearance (purchase_id)."""
    firsts = tx.groupBy("customer_id").agg(F.min("purchase_id").alias("first_purchase_id"))
    order = [F.col("first_purchase_id"), F.col("customer_id")]
    head = firsts.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "first_purchase_id",
    )


def for_customers(tx: DataFrame, customers: DataFrame, broadcast_ids: bool = False) -> DataFrame:
    """Transactions of the listed customers (a left semi join on customer_id).

    ``broadcast_ids`` is for lists of a known small size (such as the first
    ``n`` customers); otherwise the planner decides from measured sizes.
    """
    ids = customers.select("customer_id").distinct()
    return tx.join(F.broadcast(ids) if broadcast_ids else ids, "customer_id", "left_semi")


def daily_history(tx: DataFrame) -> DataFrame:
    """Per customer and day: total quantity and spend."""
    return tx.groupBy("customer_id", "purchase_date").agg(
        F.sum("trans_number").cast("long").alias("trans_number"),
        to_amount(F.sum(cents("trans_amount"))).alias("trans_amount"),
    )


def sample_customer_history(tx: DataFrame, n: int = 10) -> DataFrame:
    """Daily history of the first ``n`` customers in order of appearance."""
    return daily_history(for_customers(tx, first_customers(tx, n), broadcast_ids=True))


def watch_list(watched: DataFrame, list_name: str) -> DataFrame:
    """Distinct customers on ``list_name`` (trimmed, compared ignoring case)."""
    trimmed = F.regexp_replace(F.col("list_name"), r"^\s+|\s+$", "")
    match = F.lower(trimmed) == F.lit(list_name.strip().lower())
    return watched.where(match).select("customer_id").distinct()


def watched_daily_history(tx: DataFrame, watched: DataFrame, list_name: str = "churn watch") -> DataFrame:
    """Daily history of the customers on a watch list.

    A semi join on the deduplicated list: the planner pushes it below the
    daily aggregation, so only listed customers' rows are aggregated, and it
    broadcasts the list when it is small; a large list falls back to a
    shuffle join whose hot keys adaptive skew handling splits.
    """
    return daily_history(tx).join(watch_list(watched, list_name), "customer_id", "left_semi")


def customer_months(tx: DataFrame) -> DataFrame:
    """Per customer and month: rows and spend, plus the customer's cohort month.

    The cohort (first) month comes from a window over the aggregated table,
    which holds at most one row per customer and month.
    """
    cm = tx.groupBy("customer_id", month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(cents("trans_amount")).alias("revenue")
    )
    return cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def new_customers_by_month(tx: DataFrame) -> DataFrame:
    """Customers whose first purchase falls in each month, gaps as zero.

    Customers' last months are counted as months without new customers, so that the
    months reach to the end of the log in one scan.
    """
    spans = tx.groupBy("customer_id").agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    ends = F.array(
        F.struct(month_start("first").alias("month"), F.lit(1).alias("new")),
        F.struct(month_start("last").alias("month"), F.lit(0).alias("new")),
    )
    monthly = spans.select(F.inline(ends)).groupBy("month").agg(F.sum("new").alias("new_customers"))
    return fill_months(monthly).select("month", F.col("new_customers").cast("long").alias("new_customers"))


def _cohort_months(tx: DataFrame) -> tuple[DataFrame, object]:
    """Per cohort month and offset: active customers and revenue, plus the latest month.

    The aggregate holds at most (months x months) rows. It is checkpointed
    (reliably, to the shared checkpoint folder) so the latest month and the
    grid of all offsets are read from it without scanning the log again.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    cm = customer_months(tx).withColumn("month_offset", months_apart("month", "cohort_month"))
    per_offset = (
        cm.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("month", F.add_months("cohort_month", F.col("month_offset")))
        .checkpoint(eager=True)
    )
    latest = per_offset.agg(F.max("month")).first()[0]
    return per_offset, latest


def _cohort_grid(per_offset: DataFrame, latest) -> DataFrame:
    """Every (cohort_month, month_offset) from 0 up to the latest month."""
    return per_offset.select("cohort_month").distinct().select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), months_apart(F.lit(latest).cast("date"), "cohort_month"))).alias(
            "month_offset"
        ),
    )


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per cohort month and offset: cohort size and customers active that month."""
    per_offset, latest = _cohort_months(tx)
    sizes = per_offset.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        _cohort_grid(per_offset, latest)
        .join(sizes, "cohort_month")
        .join(per_offset, ["cohort_month", "month_offset"], "left")
        .select(
            "cohort_month",
            F.col("month_offset").cast("int"),
            F.col("cohort_size").cast("long"),
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        )
    )


def cohort_revenue(tx: DataFrame) -> DataFrame:
    """Per cohort month and offset: the cohort's revenue in that month."""
    per_offset, latest = _cohort_months(tx)
    return (
        _cohort_grid(per_offset, latest)
        .join(per_offset, ["cohort_month", "month_offset"], "left")
        .select(
            "cohort_month",
            F.col("month_offset").cast("int"),
            F.coalesce(to_amount("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def cohort_value_curve(tx: DataFrame) -> DataFrame:
    """Cumulative revenue of each acquisition cohort by months since acquisition.

    Per cohort month and offset: the cohort's size, its revenue from the
    first month up to that offset, and that revenue per cohort customer: the
    observed counterpart of the 90-day spend forecast. The running sum is a
    window within each cohort over the (months x months) cohort table.
    """
    per_offset, latest = _cohort_months(tx)
    sizes = per_offset.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    upto = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    grid = (
        _cohort_grid(per_offset, latest)
        .join(sizes, "cohort_month")
        .join(per_offset.select("cohort_month", "month_offset", "revenue"), ["cohort_month", "month_offset"], "left")
        .withColumn("cumulative", F.sum(F.coalesce("revenue", F.lit(0))).over(upto))
    )
    return grid.select(
        "cohort_month",
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        to_amount("cumulative").alias("cumulative_revenue"),
        (to_amount("cumulative") / F.col("cohort_size")).alias("revenue_per_customer"),
    )


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Distinct buying customers and transaction rows per month, gaps as zero."""
    monthly = tx.groupBy(month_start("purchase_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("transactions")
    )
    return fill_months(monthly).select(
        "month", F.col("active_customers").cast("long"), F.col("transactions").cast("long")
    )


def approx_monthly_active_customers(tx: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month, exact row counts.

    Fixed-size sketches merge map-side, so the cost is one scan and a tiny
    shuffle whatever the number of customers; ``rsd`` 0.02 keeps every month
    well within 10 % of the exact count.
    """
    return tx.groupBy(month_start("purchase_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers_est"),
        F.count(F.lit(1)).alias("transactions"),
    )


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of several columns in one pass.

    ``percentile_approx`` keeps a bounded sketch per column and partition;
    with ``accuracy`` 10 000 the rank error is at most 1/10 000 of the rows.
    Output: ``feature, p, value``.
    """
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    sketch = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(c) for c in columns]
    )
    entries = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"), F.col(c)[i].alias("value"))
        for c in columns
        for i, p in enumerate(probabilities)
    ]
    return sketch.select(F.inline(F.array(*entries)))
