"""What each customer will spend in a coming period, from purchase timing and amounts alone.

Expected purchase days come from the timing model of :mod:`spendcast.modeling.lifetimes`.
What a customer spends on such a day comes from the gamma-gamma model (Fader and Hardie,
2013): amounts vary around a customer's own mean, and the means vary between
customers. A customer with few purchases is thereby drawn towards the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.money import to_amount
from spendcast.modeling.lifetimes import active_probability, fit_timing_model, maximise
from spendcast.session import ensure_checkpoint_dir

_NODES = 96


@lru_cache(maxsize=4096)
def beta_nodes(a: float, b: float, size: int = _NODES) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights whose weighted sum is the mean of a smooth function under a beta distribution.

    Gauss-Jacobi quadrature: the points are the eigenvalues of the matrix of the
    recurrence between the distribution's orthogonal polynomials.
    """
    p, q = b - 1, a - 1
    n = np.arange(1, size)
    s = 2 * n + p + q
    middle = np.append((q - p) / (p + q + 2), (q - p) * (q + p) / (s * (s + 2)))
    # At n = 1 the factors n + p + q and s - 1 are equal; without them nothing is divided by zero at a + b = 1.
    ratio = np.append(1.0, (n[1:] + p + q) / (s[1:] - 1))
    side = np.sqrt(4 * n * (n + p) * (n + q) * ratio / (s * s * (s + 1)))
    places, vectors = np.linalg.eigh(np.diag(middle) + np.diag(side, 1) + np.diag(side, -1))
    return np.clip((places + 1) / 2, 1e-300, 1.0), vectors[0] ** 2


def expected_days(repeat_days: np.ndarray, observed_days: np.ndarray, logs: np.ndarray, horizon: int) -> np.ndarray:
    """Purchase days within ``horizon`` days that a customer who is still active can expect."""
    r, alpha, a, b = np.exp(logs).tolist()
    out = np.zeros(len(repeat_days))
    for x in np.unique(repeat_days).tolist():
        own = np.flatnonzero(repeat_days == x)
        stop, weight = beta_nodes(a, b + x)
        ahead = horizon / (alpha + observed_days[own])
        out[own] = -np.expm1(-(r + x) * np.log1p(ahead[:, None] * stop)) / stop @ weight
    return out


def fit_spend_per_day(spend: DataFrame) -> np.ndarray | None:
    """Logarithms of the parameters p, q and c under which the totals are likeliest; None without a total above 0.

    ``spend`` holds ``days`` and ``spent`` of each customer. As in the timing model the
    driver sums the gamma functions, which depend on the number of days alone.
    """
    ensure_checkpoint_dir(spend.sparkSession)
    paid = spend.where("spent > 0").select("days", "spent").checkpoint()
    by_days = {r[0]: r[1:] for r in paid.groupBy("days").agg(F.count("*"), F.sum("spent")).collect()}
    if not by_days:
        return None
    customers = sum(n for n, _ in by_days.values())
    typical = sum(total for _, total in by_days.values()) / sum(days * n for days, (n, _) in by_days.items())

    def values_at(points: np.ndarray) -> np.ndarray:
        p, q, c = np.exp(points).T

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                days, spent = (batch[name].to_numpy("float64")[:, None] for name in ("days", "spent"))
                each = -p * days * np.log1p(c / spent) - q * np.log1p(spent / c)
                yield pd.DataFrame({"point": range(len(points)), "total": each.sum(axis=0)})

        totals = dict(map(tuple, paid.mapInPandas(sums, "point int, total double").groupBy("point").agg(F.sum("total")).collect()))
        gammas = [
            sum(n * (math.lgamma(u * days + v) - math.lgamma(u * days) - math.lgamma(v)) for days, (n, _) in by_days.items())
            for u, v in zip(p.tolist(), q.tolist(), strict=True)
        ]
        return np.array([(totals[i] + g) / customers for i, g in enumerate(gammas)])

    return maximise(values_at, np.array([0.0, math.log(2.0), math.log(typical)]))


def lifetime_value(customers: DataFrame, horizon: int = 365) -> DataFrame:
    """Expected purchase days, spend per such day and their product for the next ``horizon`` days.

    ``customers`` is the result of ``purchase_timing_and_spend``. A customer whose
    amounts add up to nothing or less is expected to spend nothing. Nothing is discounted.
    """
    customers = customers.withColumns({"days": F.col("repeat_days") + 1, "spent": to_amount("spent_cents")})
    timing, spend = fit_timing_model(customers), fit_spend_per_day(customers)

    @F.pandas_udf("double")
    def days_ahead(repeat_days: pd.Series, observed_days: pd.Series) -> pd.Series:
        return pd.Series(expected_days(repeat_days.to_numpy(), observed_days.to_numpy(), timing, horizon))

    per_day = F.lit(0.0)
    if spend is not None:
        p, q, c = np.exp(spend).tolist()
        mean = p * (F.col("spent") + c) / (p * F.col("days") + q - 1)
        per_day = F.when(F.col("spent") > 0, mean).otherwise(0.0)
    future = F.col("p_active") * days_ahead("repeat_days", "observed_days")
    out = active_probability(customers, timing).select("customer_id", future.alias("future_days"), per_day.alias("value_per_day"))
    return out.withColumn("lifetime_value", F.col("future_days") * F.col("value_per_day"))
