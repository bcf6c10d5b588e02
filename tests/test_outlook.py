"""Customer outlook: the model against plain numerical integration and simulated customers, and its laws."""

import math

import numpy as np
import pytest

from tillroll import queries as q
from tillroll.operators import lifetimes as life
from tillroll.plans.outlook import customer_outlook
from tillroll.sources.tables import Star

PARAMS = np.array([1.4, 30.0, 0.8, 2.5])


def _grid():
    """Rates and leaving chances with their weights under PARAMS, as midpoints of a fine grid."""
    shape, scale, leave, stay = PARAMS
    u = (np.arange(3000) + 0.5) / 3000
    r, p = 0.8 * u ** 2, u ** 3  # denser near zero
    wr = r ** (shape - 1) * np.exp(-scale * r) * 1.6 * u
    wp = p ** (leave - 1) * (1 - p) ** (stay - 1) * 3 * u ** 2
    return r[:, None], p[None, :], (wr / wr.sum())[:, None] * (wp / wp.sum())[None, :]


@pytest.mark.parametrize("repeats,last_day,observed", [(0, 0, 1), (0, 0, 200), (3, 40, 60), (12, 300, 301)])
def test_formulas_match_integration(repeats, last_day, observed):
    r, p, weight = _grid()
    active = weight * r ** repeats * (1 - p) ** (repeats + 1) * np.exp(-r * observed)
    left = weight * r ** repeats * (1 - p) ** repeats * p * np.exp(-r * last_day)
    history = [np.array([v]) for v in (repeats, last_day, observed)]
    assert math.isclose(life.log_likelihood(PARAMS, *history)[0], math.log(active.sum() + left.sum()), abs_tol=2e-3)
    chance = 1 / (1 + np.exp(life._log_odds_left(PARAMS, *history)[0]))
    assert math.isclose(chance, active.sum() / (active + left).sum(), rel_tol=2e-3)
    expected = (active * -np.expm1(-r * p * 90) / p).sum() / active.sum()
    assert math.isclose(life.expected_purchases(PARAMS, history[0], history[2], 90)[0], expected, rel_tol=2e-3)


def test_fit_finds_the_best_parameters(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(4000):  # simulated customers
        rate, leaves, observed = rng.gamma(PARAMS[0], 1 / PARAMS[1]), rng.beta(*PARAMS[2:]), int(rng.integers(100, 700))
        day, repeats = 0.0, 0
        while rng.random() >= leaves and (following := day + rng.exponential(1 / rate)) < observed:
            day, repeats = following, repeats + 1
        rows.append((repeats, day, float(observed), 1))
    found = life.fit_lifetimes(spark.createDataFrame(rows, "repeats long, last_day double, observed double, customers long"))
    assert np.all(np.abs(np.log(found / PARAMS)) < 0.4)
    history = [np.array(column) for column in list(zip(*rows))[:3]]
    best = life.log_likelihood(found, *history).sum()
    assert best >= life.log_likelihood(PARAMS, *history).sum()
    for i in range(4):
        for factor in (0.99, 1.01):
            near = found.copy()
            near[i] *= factor
            assert life.log_likelihood(near, *history).sum() < best


def test_outlook_of_all_customers(spark, sf001):
    rows = q.customer_outlook(spark, sf001).toPandas()
    assert len(rows) == q.customer_base(spark, sf001).count() and not rows.isna().any().any()
    assert rows.alive.between(0, 1).all() and (rows.expected_days >= 0).all()


def test_later_last_purchase_means_more_likely_active():
    last_day = np.arange(30, 300)
    odds = life._log_odds_left(PARAMS, np.full(270, 4), last_day, np.full(270, 300))
    assert (np.diff(odds) < 0).all()


def test_few_or_no_customers(spark, sf001, odd_dir):
    star = Star.load(spark, sf001)
    assert customer_outlook(star.invoice_items.limit(0), star.invoices).count() == 0
    assert customer_outlook(star.invoice_items.limit(3), star.invoices).where("alive between 0 and 1").count() > 0
    assert q.customer_outlook(spark, odd_dir).count() == q.customer_base(spark, odd_dir).count()
