"""The timing model against its likelihood written out plainly, on made-up purchase days."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from spendcast.modeling.lifetime_value import expected_days, fit_spend_per_day, lifetime_value
from spendcast.modeling.lifetimes import active_probability, fit_timing_model, purchase_timing, purchase_timing_and_spend


def _terms(logs, x, t, observed):
    r, alpha, a, b = (math.exp(v) for v in logs)
    active = (alpha + observed) ** -(r + x)
    return active, a / (b + x - 1) * (alpha + t) ** -(r + x) if x else 0.0


def _log_likelihood(logs, rows):
    r, alpha, a, b = (math.exp(v) for v in logs)
    g = math.lgamma
    total = 0.0
    for x, t, observed in rows:
        total += g(r + x) - g(r) + r * math.log(alpha) + g(b + x) - g(a + b + x) + g(a + b) - g(b)
        total += math.log(sum(_terms(logs, x, t, observed)))
    return total / len(rows)


def _purchases(spark, customers=400):
    """Customers who buy at their own rate and stop by chance; some days repeat."""
    rng, start, rows = random.Random(7), dt.date(2020, 1, 1), []
    for customer in range(customers):
        day, rate, stop = rng.randrange(300), rng.gammavariate(1.5, 1 / 40), rng.betavariate(1, 3)
        while day <= 720:
            rows += [(customer, start + dt.timedelta(days=int(day)))] * rng.choice([1, 1, 2])
            if rng.random() < stop:
                break
            day += 1 + rng.expovariate(rate)
    return spark.createDataFrame(rows, "customer_id long, purchase_date date")


def test_no_other_parameters_are_likelier(spark):
    timing = purchase_timing(_purchases(spark)).cache()
    rows = [tuple(r)[1:] for r in timing.collect()]
    best = fit_timing_model(timing)
    top = _log_likelihood(best, rows)
    rng = random.Random(1)
    for size in (0.01, 0.1, 1.0):
        for _ in range(200):
            assert _log_likelihood([v + rng.gauss(0, size) for v in best], rows) <= top + 1e-9
    for _, x, t, observed, p in active_probability(timing).collect():
        active, stopped = _terms(best, x, t, observed)
        assert abs(p - active / (active + stopped)) < 1e-6


def test_single_purchases_and_no_purchases(spark):
    days = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 5))],
        "customer_id long, purchase_date date",
    )
    got = {tuple(r) for r in active_probability(purchase_timing(days)).collect()}
    assert got == {(1, 0, 0, 4, 1.0), (2, 0, 0, 0, 1.0)}
    assert active_probability(purchase_timing(days.where("false"))).collect() == []


@pytest.mark.parametrize("logs", [(0.2, 3.5, -0.5, 1.0), (-1.5, 1.0, 0.0, 0.0), (0.5, 4.0, -0.7, -0.69), (1.0, 5.0, 1.5, 2.0)])
def test_expected_days_equal_their_mean_over_drawn_customers(logs):
    rng = np.random.default_rng(5)
    r, alpha, a, b = np.exp(logs)
    for x, observed in ((0, 0), (0, 500), (3, 200), (40, 700)):
        rate, stop = rng.gamma(r + x, 1 / (alpha + observed), 400_000), rng.beta(a, b + x, 400_000)
        drawn = np.where(stop > 1e-12, -np.expm1(-365 * rate * stop) / np.maximum(stop, 1e-300), 365 * rate)
        got = expected_days(np.array([x]), np.array([observed]), np.array(logs), 365)[0]
        assert abs(got - drawn.mean()) < 6 * drawn.std() / len(drawn) ** 0.5 + 1e-9


def _spend_log_likelihood(logs, rows):
    p, q, c = (math.exp(v) for v in logs)
    g = math.lgamma
    return sum(
        g(p * n + q) - g(p * n) - g(q) + q * math.log(c) + p * n * math.log(m) - (p * n + q) * math.log(c + m) for n, m in rows
    ) / len(rows)


def test_no_other_spend_parameters_are_likelier(spark):
    rng, rows = random.Random(3), []
    for _ in range(800):
        days, scale = rng.randint(1, 12), rng.gammavariate(4, 1 / 60)
        rows.append((days, round(sum(rng.gammavariate(2, 1 / scale) for _ in range(days)), 2)))
    best = fit_spend_per_day(spark.createDataFrame([*rows, (3, 0.0), (1, -5.0)], "days long, spent double"))
    top = _spend_log_likelihood(best, rows)
    for size in (0.01, 0.1, 1.0):
        for _ in range(200):
            assert _spend_log_likelihood([v + rng.gauss(0, size) for v in best], rows) <= top + 1e-9


def test_lifetime_value_of_odd_customers(spark):
    def value(rows):
        tx = spark.createDataFrame(rows, "customer_id long, purchase_date date, trans_amount double")
        return {r.customer_id: r for r in lifetime_value(purchase_timing_and_spend(tx)).collect()}

    day = dt.date(2020, 1, 1)
    buyers = [(i, day + dt.timedelta(days=7 * k * (i % 5 + 1)), 10.0 + i % 7 + k) for i in range(60) for k in range(i % 4 + 1)]
    got = value([*buyers, (60, day, 5.0), (60, day, -5.0), (61, day, -3.0)])
    assert len(got) == 62 and all(r.future_days > 0 for r in got.values())
    assert got[60].lifetime_value == got[61].lifetime_value == 0
    assert all(r.lifetime_value == pytest.approx(r.future_days * r.value_per_day) and r.value_per_day > 0 for i, r in got.items() if i < 60)
    assert value([(1, day, 0.0)])[1].lifetime_value == 0
    assert value([]) == {}
