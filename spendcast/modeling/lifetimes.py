"""How likely each customer is still active, judged by purchase timing alone.

The beta-geometric / negative binomial model (Fader, Hardie and Lee, 2005): an
active customer buys at random at their own rate and may stop for good after any
purchase. Its four parameters hold for all customers and are fitted by maximum
likelihood.

A customer enters the likelihood through three numbers of days, so customers are
counted by them first. The gamma functions depend on the repeat days alone, of
which there are no more than days in the log; the driver sums those. All else is summed
by the tasks, for many parameter sets in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.money import exact_sum
from spendcast.session import ensure_checkpoint_dir

TIMING = ("repeat_days", "active_days", "observed_days")

_STEP = 1e-3  # distance of the points that derivatives are taken from
_LIMIT = 15.0  # largest absolute logarithm of a parameter
_DAMPING = (0.0, 1e-6, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0)


def purchase_timing(tx: DataFrame) -> DataFrame:
    """Per customer: purchase days after the first, days from first to last, and from first to the end of the log."""
    return _per_customer(tx, tx.select("customer_id", "purchase_date").distinct())


def purchase_timing_and_spend(tx: DataFrame) -> DataFrame:
    """``purchase_timing`` with ``spent_cents``, the total of all amounts, from the same pass."""
    days = tx.groupBy("customer_id", "purchase_date").agg(exact_sum("trans_amount").alias("cents"))
    return _per_customer(tx, days, F.sum("cents").alias("spent_cents"))


def _per_customer(tx: DataFrame, days: DataFrame, *totals: Column) -> DataFrame:
    latest = tx.agg(F.max("purchase_date")).first()[0]
    first, last = F.min("purchase_date"), F.max("purchase_date")
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_days"),
        F.datediff(last, first).alias("active_days"),
        F.datediff(F.lit(latest).cast("date"), first).alias("observed_days"),
        *totals,
    )


def _log_terms(log: Callable, x, active_days, observed_days, logs) -> tuple:
    """Logarithms of the likelihood of still being active, and of having stopped (for ``x`` above 0).

    Works on columns, and on arrays with one column per parameter set.
    """
    r, alpha, b = (np.exp(logs[i]) for i in (0, 1, 3))
    active = -(x + r) * log(observed_days + alpha)
    return active, logs[2] - log(x + b - 1) - (x + r) * log(active_days + alpha)


def _log_likelihoods(counts: DataFrame, repeats: dict[int, int], points: np.ndarray) -> np.ndarray:
    """Mean log likelihood of a customer at each of ``points``, from one pass over ``counts``."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, t, observed, customers = (batch[c].to_numpy("float64")[:, None] for c in (*TIMING, "customers"))
            with np.errstate(invalid="ignore", divide="ignore"):
                active, stopped = _log_terms(np.log, x, t, observed, points.T)
            likelihood = np.logaddexp(active, np.where(x > 0, stopped, -np.inf))
            yield pd.DataFrame({"point": range(len(points)), "total": (customers * likelihood).sum(axis=0)})

    totals = counts.mapInPandas(sums, "point int, total double").groupBy("point").agg(F.sum("total"))
    found = np.zeros(len(points))
    for point, total in totals.collect():
        r, alpha, a, b = np.exp(points[point]).tolist()
        fixed = r * math.log(alpha) - math.lgamma(r) + math.lgamma(a + b) - math.lgamma(b)
        for x, n in repeats.items():
            total += n * (fixed + math.lgamma(r + x) + math.lgamma(b + x) - math.lgamma(a + b + x))
        found[point] = total / sum(repeats.values())
    return found


def _derivatives(values: np.ndarray, pairs: Sequence[tuple[int, int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian from the values at a point, a step along each axis and both ways along each pair."""
    here, up, down = values[0], values[1 : size + 1], values[size + 1 : 2 * size + 1]
    hessian = np.diag((up + down - 2 * here) / _STEP**2)
    ahead, back = np.split(values[2 * size + 1 :], 2)
    for (i, j), p, m in zip(pairs, ahead, back, strict=True):
        hessian[i, j] = hessian[j, i] = (p + m + 2 * here - up[i] - down[i] - up[j] - down[j]) / (2 * _STEP**2)
    return (up - down) / (2 * _STEP), hessian


def maximise(values_at: Callable[[np.ndarray], np.ndarray], start: np.ndarray, max_steps: int = 50) -> np.ndarray:
    """The point near ``start`` where a function is largest; ``values_at`` gives its values at many points at once.

    Newton steps with damping; the best of several dampings is taken, so that the
    value never falls.
    """
    point, size = start, len(start)
    axes = np.eye(size) * _STEP
    pairs = [(i, j) for i in range(size) for j in range(i)]
    diagonals = np.array([axes[i] + axes[j] for i, j in pairs])
    around = np.concatenate([np.zeros((1, size)), axes, -axes, diagonals, -diagonals])
    for _ in range(max_steps):
        values = values_at(point + around)
        gradient, hessian = _derivatives(values, pairs, size)
        curvature, directions = np.linalg.eigh(hessian)
        along = directions.T @ gradient
        steps = [directions @ (along / (np.abs(curvature) + damping + 1e-12)) for damping in _DAMPING]
        steps = [s * min(1.0, 2.0 / max(np.abs(s).max(), 1e-300)) for s in steps]
        tried = np.clip(point + np.array(steps), -_LIMIT, _LIMIT)
        reached = values_at(tried)
        best = int(reached.argmax())
        if reached[best] <= values[0]:
            break
        moved = np.abs(tried[best] - point).max()
        point = tried[best]
        if moved < 1e-5:
            break
    return point


def fit_timing_model(timing: DataFrame) -> np.ndarray:
    """Logarithms of the parameters r, alpha, a and b under which ``timing`` is likeliest."""
    ensure_checkpoint_dir(timing.sparkSession)
    counts = timing.groupBy(*TIMING).agg(F.count(F.lit(1)).alias("customers")).checkpoint()
    repeats = {r[0]: r[1] for r in counts.groupBy("repeat_days").agg(F.sum("customers")).collect()}
    start = np.array([0.0, math.log(30.0), 0.0, 1.0])
    if not any(repeats):
        return start  # nobody came back, so all are active under any parameters
    return maximise(lambda points: _log_likelihoods(counts, repeats, points), start)


def active_probability(timing: DataFrame, logs: np.ndarray | None = None) -> DataFrame:
    """Adds ``p_active``, the chance that a customer has not stopped buying; 1 without a repeat purchase.

    ``logs`` are the parameters of a model fitted before; without them one is fitted to ``timing``.
    """
    days = [F.col(c) for c in TIMING]
    logs = fit_timing_model(timing) if logs is None else logs
    active, stopped = _log_terms(F.log, *days, logs.tolist())
    return timing.withColumn("p_active", F.when(days[0] > 0, 1 / (1 + F.exp(stopped - active))).otherwise(1.0))
