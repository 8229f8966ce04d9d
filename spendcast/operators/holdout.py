"""Time-based holdout and RFM features.

The latest transaction date minus ``n_days`` is the *cutoff*. Rows on or
before it are *history*, rows after it are the *holdout*. Features come from
history, labels from the holdout:

* recency: days from the *anchor* (the latest history date over all
  customers, not the cutoff) to the customer's last history date, so <= 0;
* frequency: history rows (repeated rows and same-day purchases each count);
* transAmount_sum / transAmount_mean: history spend and spend per row;
* trans_90_total / trans_90_flag: holdout spend (0 if none) and whether the
  customer has any holdout row.

Dates reach the driver only as the sorted list of distinct purchase days (a
calendar, bounded by the number of days the log spans, not by its rows);
cutoffs and anchors are then literals, so Parquet can prune by date. All
per-customer numbers come from one ``groupBy`` with conditional aggregates:
one shuffle with map-side partial aggregation, so even an account holding a
third of all rows reaches the reducers as one partial row per map task.
Several cutoffs are computed in the same single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.money import cents, to_amount
from spendcast.operators.ranking import values_at
from spendcast.session import ensure_checkpoint_dir

TRAINING_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "transAmount_sum",
    "transAmount_mean",
    "trans_90_total",
    "trans_90_flag",
)
FEATURES = ("recency", "frequency", "transAmount_sum", "transAmount_mean")


@dataclass(frozen=True)
class Holdout:
    """One history / holdout split of the log."""

    key: int
    cutoff: dt.date
    end: dt.date | None
    anchor: dt.date | None
    has_history: bool
    has_holdout: bool

    @property
    def usable(self) -> bool:
        return self.has_history and self.has_holdout


def purchase_days(tx: DataFrame) -> list[dt.date]:
    """Sorted distinct purchase dates of the transactions (a calendar)."""
    return sorted(r[0] for r in tx.select("purchase_date").distinct().collect())


def plan_holdout(days: Sequence[dt.date], cutoff: dt.date, end: dt.date | None = None, key: int = 0) -> Holdout:
    """The split at ``cutoff`` (holdout up to ``end`` inclusive, or open)."""
    hist = [d for d in days if d <= cutoff]
    hold = [d for d in days if d > cutoff and (end is None or d <= end)]
    return Holdout(key, cutoff, end, max(hist) if hist else None, bool(hist), bool(hold))


def latest_holdout(days: Sequence[dt.date], n_days: int = 90, key: int = 0) -> Holdout | None:
    """The split whose holdout is the last ``n_days`` days of the log."""
    if not days:
        return None
    return plan_holdout(days, max(days) - dt.timedelta(days=n_days), None, key)


PERIOD_FIELDS = ("frequency", "last_history", "history_total", "holdout_rows", "holdout_total", "first_holdout")
TRAINING_FIELDS = ("frequency", "last_history", "history_total", "holdout_rows", "holdout_total")


def period_aggregates(
    tx: DataFrame, holdouts: Sequence[Holdout], fields: Sequence[str] = PERIOD_FIELDS
) -> DataFrame:
    """Per split and customer: history and holdout counts, totals and dates.

    Output: ``key, customer_id`` and the requested ``fields`` out of
    ``frequency, last_history, history_total, holdout_rows, holdout_total,
    first_holdout`` (totals in exact cents). Only requested aggregates are
    computed.
    """
    d = F.col("purchase_date")
    amt = cents("trans_amount")
    source = tx
    if holdouts and all(h.end is not None for h in holdouts):
        source = tx.where(d <= F.lit(max(h.end for h in holdouts)))
    aggs: list[Column] = []
    for h in holdouts:
        hist = d <= F.lit(h.cutoff)
        hold = d > F.lit(h.cutoff)
        if h.end is not None:
            hold = hold & (d <= F.lit(h.end))
        k = h.key
        available = {
            "frequency": F.count_if(hist),
            "last_history": F.max(F.when(hist, d)),
            "history_total": F.sum(F.when(hist, amt)),
            "holdout_rows": F.count_if(hold),
            "holdout_total": F.sum(F.when(hold, amt)),
            "first_holdout": F.min(F.when(hold, d)),
        }
        aggs += [available[name].alias(f"{name}_{k}") for name in fields]
    per_customer = source.groupBy("customer_id").agg(*aggs)
    entries = [
        F.struct(F.lit(h.key).alias("key"), *[F.col(f"{name}_{h.key}").alias(name) for name in fields])
        for h in holdouts
    ]
    return per_customer.select("customer_id", F.inline(F.array(*entries)))


def _key_map(holdouts: Sequence[Holdout], value) -> Column:
    pairs: list[Column] = []
    for h in holdouts:
        pairs += [F.lit(h.key), F.lit(value(h))]
    return F.element_at(F.create_map(*pairs), F.col("key"))


def training_rows(aggs: DataFrame, holdouts: Sequence[Holdout]) -> DataFrame:
    """Training-table rows of every usable split, keyed by ``key``."""
    usable = [h for h in holdouts if h.usable]
    if not usable:
        return aggs.where(F.lit(False)).select(
            "key",
            "customer_id",
            F.lit(None).cast("double").alias("recency"),
            F.col("frequency").cast("long"),
            F.lit(None).cast("double").alias("transAmount_sum"),
            F.lit(None).cast("double").alias("transAmount_mean"),
            F.lit(None).cast("double").alias("trans_90_total"),
            F.lit(None).cast("int").alias("trans_90_flag"),
        )
    anchor = _key_map(usable, lambda h: h.anchor)
    total = to_amount("history_total")
    return aggs.where(F.col("key").isin([h.key for h in usable]) & (F.col("frequency") > 0)).select(
        "key",
        "customer_id",
        F.datediff(F.col("last_history"), anchor).cast("double").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        total.alias("transAmount_sum"),
        (total / F.col("frequency")).alias("transAmount_mean"),
        F.coalesce(to_amount("holdout_total"), F.lit(0.0)).alias("trans_90_total"),
        (F.col("holdout_rows") > 0).cast("int").alias("trans_90_flag"),
    )


def training_table(tx: DataFrame, n_days: int = 90, days: Sequence[dt.date] | None = None) -> DataFrame:
    """One row per customer with history: RFM features and holdout labels.

    Customers seen only in the holdout are absent. If history or holdout is
    empty the table is empty.
    """
    days = purchase_days(tx) if days is None else days
    h = latest_holdout(days, n_days)
    holdouts = [h] if h is not None else [Holdout(0, dt.date(1970, 1, 1), None, None, False, False)]
    return training_rows(period_aggregates(tx, holdouts, TRAINING_FIELDS), holdouts).select(*TRAINING_COLUMNS)


def rfm_features(tx: DataFrame, n_days: int = 90) -> DataFrame:
    """Recency, frequency and monetary features of every customer with history."""
    days = purchase_days(tx)
    h = latest_holdout(days, n_days)
    if h is None or not h.has_history:
        return training_table(tx, n_days, days).select(*(("customer_id",) + FEATURES))
    holdouts = [Holdout(h.key, h.cutoff, h.end, h.anchor, True, True)]
    aggs = period_aggregates(tx, holdouts, TRAINING_FIELDS)
    return training_rows(aggs, holdouts).select(*(("customer_id",) + FEATURES))


def holdout_split(tx: DataFrame, n_days: int = 90, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Every transaction labelled ``history`` or ``holdout``, with the cutoff.

    A narrow projection: no shuffle beyond the one that finds the calendar.
    """
    days = purchase_days(tx) if days is None else days
    h = latest_holdout(days, n_days)
    cutoff = F.lit(h.cutoff if h else None).cast("date")
    period = F.when(F.col("purchase_date") <= cutoff, F.lit("history")).otherwise(F.lit("holdout"))
    return tx.select(
        "purchase_id", "customer_id", "purchase_date", period.alias("period"), cutoff.alias("cutoff")
    )


def holdout_targets(tx: DataFrame, n_days: int = 90) -> DataFrame:
    """Customers with holdout rows (with or without history): spend and flag 1."""
    h = latest_holdout(purchase_days(tx), n_days)
    if h is None:
        return tx.where(F.lit(False)).select(
            "customer_id",
            F.lit(0.0).alias("trans_90_total"),
            F.lit(1).alias("trans_90_flag"),
        )
    aggs = period_aggregates(tx.where(F.col("purchase_date") > F.lit(h.cutoff)), [h], ("holdout_rows", "holdout_total"))
    return aggs.where(F.col("holdout_rows") > 0).select(
        "customer_id",
        to_amount("holdout_total").alias("trans_90_total"),
        F.lit(1).alias("trans_90_flag"),
    )


def holdout_only_customers(tx: DataFrame, n_days: int = 90) -> DataFrame:
    """Customers with holdout rows and no history, who drop out of training."""
    h = latest_holdout(purchase_days(tx), n_days)
    if h is None:
        h = Holdout(0, dt.date(1970, 1, 1), None, None, False, False)
    aggs = period_aggregates(tx, [h], ("frequency", "holdout_rows", "holdout_total", "first_holdout"))
    return aggs.where((F.col("frequency") == 0) & (F.col("holdout_rows") > 0)).select(
        "customer_id",
        F.col("holdout_rows").cast("long").alias("holdout_rows"),
        to_amount("holdout_total").alias("holdout_total"),
        F.col("first_holdout").alias("first_date"),
    )


def horizon_sweep(tx: DataFrame, horizons: Sequence[int] = (30, 60, 90, 180)) -> DataFrame:
    """Training-table size, buyers, holdout spend and dropped customers per horizon.

    All horizons come from one pass over the transactions.
    """
    spark = tx.sparkSession
    days = purchase_days(tx)
    holdouts = [h for h in (latest_holdout(days, n, key=n) for n in horizons) if h is not None]
    spine = spark.createDataFrame(
        [(int(n), (max(days) - dt.timedelta(days=n)) if days else None) for n in horizons],
        "n_days int, cutoff date",
    )
    if not holdouts:
        return spine.select(
            "n_days",
            "cutoff",
            F.lit(0).cast("long").alias("customers"),
            F.lit(0).cast("long").alias("buyers"),
            F.lit(0.0).alias("holdout_spend"),
            F.lit(0).cast("long").alias("dropped"),
        )
    aggs = period_aggregates(tx, holdouts, ("frequency", "holdout_rows", "holdout_total"))
    usable = [h.key for h in holdouts if h.usable]
    in_table = F.col("key").isin(usable) & (F.col("frequency") > 0)
    summary = aggs.groupBy(F.col("key").alias("n_days")).agg(
        F.count_if(in_table).alias("customers"),
        F.count_if(in_table & (F.col("holdout_rows") > 0)).alias("buyers"),
        F.sum(F.when(in_table, F.col("holdout_total"))).alias("spend"),
        F.count_if((F.col("frequency") == 0) & (F.col("holdout_rows") > 0)).alias("dropped"),
    )
    return spine.join(F.broadcast(summary), "n_days", "left").select(
        F.col("n_days").cast("int"),
        "cutoff",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce(to_amount("spend"), F.lit(0.0)).alias("holdout_spend"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
    )


def rolling_cutoffs(days: Sequence[dt.date], n_days: int = 90, step_days: int = 30, count: int = 6) -> list[Holdout]:
    """Splits at cutoffs L - n_days - step_days * k for k = 0..count-1.

    Each holdout is the ``n_days`` after its cutoff, so every split looks as
    far ahead as the latest one; k = 0 is the usual latest split.
    """
    if not days:
        return []
    latest = max(days)
    out = []
    for k in range(count):
        cutoff = latest - dt.timedelta(days=n_days + step_days * k)
        out.append(plan_holdout(days, cutoff, cutoff + dt.timedelta(days=n_days), key=k))
    return out


def training_tables_at_cutoffs(
    tx: DataFrame, n_days: int = 90, step_days: int = 30, count: int = 6
) -> DataFrame:
    """Training tables at ``count`` cutoffs spaced ``step_days`` apart, in one pass."""
    holdouts = rolling_cutoffs(purchase_days(tx), n_days, step_days, count)
    if not holdouts:
        holdouts = [Holdout(0, dt.date(1970, 1, 1), None, None, False, False)]
    rows = training_rows(period_aggregates(tx, holdouts, TRAINING_FIELDS), holdouts)
    cutoff = _key_map(holdouts, lambda h: h.cutoff)
    return rows.select(
        F.col("key").cast("int").alias("k"), cutoff.alias("cutoff"), *TRAINING_COLUMNS
    )


def rfm_full_history(tx: DataFrame) -> DataFrame:
    """RFM over the whole log (anchor = latest date), for a forward forecast."""
    latest = tx.agg(F.max("purchase_date")).first()[0]
    per_customer = tx.groupBy("customer_id").agg(
        F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(cents("trans_amount")).alias("total"),
    )
    total = to_amount("total")
    return per_customer.select(
        "customer_id",
        F.datediff(F.col("last_date"), F.lit(latest).cast("date")).cast("double").alias("recency"),
        F.col("frequency").cast("long"),
        total.alias("transAmount_sum"),
        (total / F.col("frequency")).alias("transAmount_mean"),
    )


def rfm_scores(features: DataFrame, scores: int = 5) -> DataFrame:
    """Scores every customer from 1 to ``scores`` on each RFM feature, equal values alike.

    A value scores ``1 + floor(scores * s / n)`` with ``s`` of the ``n`` customers
    below it. That is one more than the number of bounds it exceeds, where the bounds
    are the values at a few fixed positions of the column's order.
    """
    ensure_checkpoint_dir(features.sparkSession)
    features = features.select("customer_id", "recency", "frequency", "transAmount_sum").checkpoint()
    n = features.count()
    positions = [-(-i * n // scores) for i in range(1, scores)] if n else []

    def score(column: str) -> Column:
        bounds = values_at(features, column, "customer_id", positions)
        return sum(((F.col(column) > F.lit(v)).cast("int") for v in bounds), F.lit(1))

    names = {"recency_score": "recency", "frequency_score": "frequency", "monetary_score": "transAmount_sum"}
    return features.select("customer_id", *[score(c).alias(name) for name, c in names.items()]).withColumn(
        "rfm_cell", F.concat(*[F.col(name).cast("string") for name in names])
    )


def training_differences(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Every value that differs between two training tables, as ``customer_id, column_name`` and both values.

    A customer missing from one table differs in all columns, with nulls on that side.
    """
    compared = [c for c in TRAINING_COLUMNS if c != "customer_id"]
    sides = [
        df.select("customer_id", F.struct(*[F.col(c).cast("double").alias(c) for c in compared]).alias(name))
        for df, name in zip((one, other), names, strict=True)
    ]
    values = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}.{c}").alias(name) for name in names]) for c in compared
    ]
    pairs = sides[0].join(sides[1], "customer_id", "full").select("customer_id", F.inline(F.array(*values)))
    return pairs.where(~F.col(names[0]).eqNullSafe(F.col(names[1])))


def model_inputs(training: DataFrame) -> DataFrame:
    """Model-ready rows: the four features as one ordered array plus both labels."""
    return training.select(
        "customer_id",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col("trans_90_total").cast("double").alias("label_spend"),
        F.col("trans_90_flag").cast("int").alias("label_flag"),
    )
