"""Unshuffled cross-validation folds.

Plain folds cut the customers, in customer_id order, into ``k`` contiguous
folds, the first ``n mod k`` one row larger. Stratified folds keep the label
mix: with all labels sorted ascending, fold i gets as many 0s and 1s as
positions i, i+k, i+2k, ... of that list hold, and within each label the
customers fill fold 0, then 1, and so on in customer_id order.

One distributed sort counts the rows of each label up to every customer, which gives
both positions; fold boundaries are computed from two or three counts on the driver
and applied as a ``CASE`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.operators.ranking import running_totals


def plain_fold_sizes(n: int, k: int = 5) -> list[int]:
    return [n // k + (1 if i < n % k else 0) for i in range(k)]


def stratified_fold_sizes(counts: dict[int, int], k: int = 5) -> dict[int, list[int]]:
    """Per label, how many of its rows each fold holds."""
    sizes: dict[int, list[int]] = {}
    start = 0
    for label in sorted(counts):
        n = counts[label]
        per = [0] * k
        for i in range(k):
            first = start + ((i - start) % k)
            per[i] = 0 if first >= start + n else (start + n - 1 - first) // k + 1
        sizes[label] = per
        start += n
    return sizes


def fold_of(position: Column, sizes: list[int]) -> Column:
    """Fold whose cumulative range holds the 1-based ``position``."""
    expr = None
    bound = 0
    for i, size in enumerate(sizes):
        bound += size
        cond = position <= F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(sizes) - 1))


def assign_folds(training: DataFrame, k: int = 5, label: str = "trans_90_flag") -> DataFrame:
    """Adds ``fold`` (plain) and ``fold_stratified`` (on ``label``), 0..k-1."""
    base = training.select("customer_id", F.col(label).cast("int").alias(label))
    counts = {int(r[0]): int(r[1]) for r in base.groupBy(label).count().collect()}
    seen = {lab: f"_seen_{i}" for i, lab in enumerate(sorted(counts))}
    marks = [(F.col(label) == lab).cast("long").alias(c) for lab, c in seen.items()]
    placed = running_totals(base.select("*", *marks), list(seen.values()), [], "customer_id")
    position, stratified = F.lit(0), F.lit(0)
    for lab, sizes in stratified_fold_sizes(counts, k).items():
        upto = F.col(f"{seen[lab]}_upto")
        position = position + upto
        stratified = F.when(F.col(label) == lab, fold_of(upto, sizes)).otherwise(stratified)
    plain = fold_of(position, plain_fold_sizes(sum(counts.values()), k))
    folds = [plain.cast("int").alias("fold"), stratified.cast("int").alias("fold_stratified")]
    return placed.select("customer_id", label, *folds)
