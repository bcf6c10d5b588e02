"""Purchase rates and lifetimes of customers who leave without notice.

An active customer waits exponentially distributed times with rate r between purchase days and, after each of them, the first
included, leaves for good with chance p.  Over customers r is gamma distributed (``shape``, ``scale``) and p beta distributed
(``leave``, ``stay``): the modified BG/NBD model of Batislam, Denizel and Filiztekin (2007).  A customer's history is
``repeats`` (purchase days after the first), ``last_day`` and ``observed`` (days from the first purchase day to the last one and
to the snapshot).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.session import ship_package

LOG_BOUND = 12.0  # parameters stay within exp(-12) and exp(12), since with few customers the best may be infinite
STENCIL = 1e-3  # distance of the trial points around the current parameters, in logarithms


def _log_odds_left(params: np.ndarray, repeats, last_day, observed) -> np.ndarray:
    """Logarithm of the chance that a customer has left over the chance that it is active."""
    shape, scale, leave, stay = params
    return np.log(leave / (stay + repeats)) + (shape + repeats) * np.log((scale + observed) / (scale + last_day))


def log_likelihood(params: np.ndarray, repeats, last_day, observed) -> np.ndarray:
    """Log likelihood of each history (arrays; ``repeats`` integers)."""
    shape, scale, leave, stay = params
    i = np.arange(repeats.max() + 1)
    orders = np.concatenate([[0.0], np.cumsum(np.log(shape + i))])[repeats]  # log of gamma(shape + repeats) / gamma(shape)
    stayed = np.cumsum(np.log((stay + i) / (leave + stay + i)))[repeats]  # still active after every purchase day
    return (orders + stayed + shape * np.log(scale) - (shape + repeats) * np.log(scale + observed)
            + np.logaddexp(0.0, _log_odds_left(params, repeats, last_day, observed)))


def _totals(histories: DataFrame, trials: np.ndarray) -> np.ndarray:
    """Log likelihood of all customers at each of the ``trials`` (logarithms of parameters), in one pass."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(trials))
        for rows in batches:
            if len(rows):
                history = [rows[c].to_numpy() for c in ("repeats", "last_day", "observed")]
                totals += [rows["customers"].to_numpy() @ log_likelihood(np.exp(t), *history) for t in trials]
        yield pd.DataFrame({"trial": np.arange(len(trials)), "total": totals})

    sums = histories.mapInPandas(run, "trial int, total double").groupBy("trial").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(sums)])


def _slopes(histories: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Value, gradient and curvature of the log likelihood at ``at``, from central differences."""
    k, step = len(at), STENCIL * np.eye(len(at))
    pairs = [(i, j) for i in range(k) for j in range(i)]
    trials = [at, *(at + step), *(at - step)]
    for i, j in pairs:
        trials += [at + step[i] + step[j], at - step[i] - step[j]]
    totals = _totals(histories, np.array(trials))
    value, up, down, crossed = totals[0], totals[1:k + 1], totals[k + 1:2 * k + 1], totals[2 * k + 1:].reshape(-1, 2)
    curvature = np.diag(up + down - 2 * value)
    for (i, j), (plus, minus) in zip(pairs, crossed):
        both = (plus + minus - 2 * value - curvature[i, i] - curvature[j, j]) / 2
        curvature[i, j] = curvature[j, i] = both
    return value, (up - down) / (2 * STENCIL), curvature / STENCIL ** 2


def fit_lifetimes(histories: DataFrame, tolerance: float = 1e-10, max_steps: int = 100) -> np.ndarray | None:
    """The parameters (shape, scale, leave, stay) that maximise the likelihood; None without customers.

    ``histories`` has ``repeats``, ``last_day``, ``observed`` and ``customers``, the number of customers with this history.
    Newton steps of several lengths are tried in one pass over them; only sums reach the driver.
    """
    ship_package(histories.sparkSession)
    mean = histories.agg(F.sum(F.col("customers") * F.col("observed")) / F.sum("customers")).first()[0]
    if mean is None:
        return None
    at = np.clip(np.log([1.0, mean, 1.0, 2.0]), -LOG_BOUND, LOG_BOUND)
    for _ in range(max_steps):
        value, gradient, curvature = _slopes(histories, at)
        sizes, axes = np.linalg.eigh(curvature)
        along = axes.T @ gradient
        damping = np.abs(sizes).max() * np.array([0.0, 1e-6, 1e-4, 1e-2, 1.0, 100.0])
        steps = np.array([axes @ (along / np.maximum(np.abs(sizes) + d, 1e-12)) for d in damping])
        steps *= np.minimum(1.0, 2.0 / np.maximum(np.linalg.norm(steps, axis=1), 1e-300))[:, None]
        trials = np.clip(np.concatenate([at + steps, at + steps / 8]), -LOG_BOUND, LOG_BOUND)
        totals = _totals(histories, trials)
        best = int(np.argmax(totals))
        if totals[best] <= value:
            break
        at = trials[best]
        if totals[best] - value <= tolerance * max(1.0, abs(value)) and np.abs(steps[0]).max() < 1e-4:
            break
    return np.exp(at)


def expected_purchases(params: np.ndarray, repeats: np.ndarray, observed: np.ndarray, days: float) -> np.ndarray:
    """Purchase days that a customer who is still active has in the next ``days``, on average.

    For a given p these are (1 - (1 + p days / (scale + observed)) ** -(shape + repeats)) / p.  The mean over p is an integral
    over its log odds, at points that are dense around the peak and reach far into both tails.
    """
    shape, scale, leave, stay = params
    stay = (stay + repeats + 1.0)[:, None]
    spread = np.linspace(-12.0, 12.0, 241)
    odds = np.log(leave / stay) + np.sqrt((leave + stay) / (leave * stay)) * np.sinh(spread)
    log_p, log_q = -np.logaddexp(0.0, -odds), -np.logaddexp(0.0, odds)
    log_weight = leave * log_p + stay * log_q + np.log(np.cosh(spread))
    weight = np.exp(log_weight - log_weight.max(axis=1, keepdims=True))
    p = np.maximum(np.exp(log_p), 1e-300)
    purchases = -np.expm1(-(shape + repeats)[:, None] * np.log1p(p * days / (scale + observed)[:, None])) / p
    return (weight * purchases).sum(axis=1) / weight.sum(axis=1)


def outlook(params: np.ndarray, repeats: Column, last_day: Column, observed: Column, days: int) -> Column:
    """A struct of ``alive``, the chance of being active at the snapshot, and ``expected_days``, the purchase days expected in
    the next ``days``."""
    @pandas_udf("alive double, expected_days double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            history = [column.to_numpy() for column in batch]
            alive = np.exp(-np.logaddexp(0.0, _log_odds_left(params, *history)))
            yield pd.DataFrame({"alive": alive, "expected_days": alive * expected_purchases(params, history[0], history[2], days)})

    return run(repeats, last_day, observed)
