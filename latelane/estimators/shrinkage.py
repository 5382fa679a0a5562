"""Empirical Bayes shrinkage of seller late rates toward the marketplace rate, instead of a minimum sample size."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from latelane.functions.measures import percent
from latelane.operators.reports import seller_delivery_metrics
from latelane.session import materialize

WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 10_000.0
_GRID_POINTS = 81
_BISECTIONS = 50

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of log-gamma using ten recurrence steps and an asymptotic series."""
    z = x + 10
    series = (
        np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    )
    return series + 1 / (240 * z**8) - sum(1 / (x + step) for step in range(10))


@dataclass(frozen=True)
class _BetaBinomialLikelihood:
    """Beta-binomial log-likelihood of the prior strength `s`.

    Computed as the sum of `weight * log(gamma(share * s + count) / gamma(share * s))`.
    """

    count: np.ndarray
    share: np.ndarray
    weight: np.ndarray

    def value(self, strength: float) -> float:
        pseudo_counts = self.share * strength
        return self.weight @ (
            _log_gamma(pseudo_counts + self.count) - _log_gamma(pseudo_counts)
        )

    def slope(self, strength: float) -> float:
        pseudo_counts = self.share * strength
        return (self.weight * self.share) @ (
            _digamma(pseudo_counts + self.count) - _digamma(pseudo_counts)
        )

    def peak(self) -> float:
        """Find the maximum-likelihood prior strength by grid search followed by bisection.

        Bisection uses the derivative, which locates the maximum more precisely than the likelihood itself.
        """
        grid = np.geomspace(WEAKEST_PRIOR, STRONGEST_PRIOR, _GRID_POINTS)
        best_idx = int(np.argmax([self.value(strength) for strength in grid]))
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, _GRID_POINTS - 1)]
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            low, high = (mid, high) if self.slope(mid) > 0 else (low, mid)
        return float(high if high == STRONGEST_PRIOR else low)


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the marketplace late rate and the maximum-likelihood strength of the beta prior.

    The histograms of late, on-time and eligible orders per seller are sufficient statistics. With N orders,
    each has at most sqrt(2N) distinct counts, so they are small enough to collect to the driver.
    """
    unpivot_expr = "stack(3, 0, late_orders, 1, eligible_orders - late_orders, 2, eligible_orders) AS (kind, orders)"
    histograms = sorted(
        counts.selectExpr(unpivot_expr).groupBy("kind", "orders").count().collect()
    )
    kind, n_orders, n_sellers = np.array(histograms, dtype=np.int64).reshape(-1, 3).T
    total_late, _, total_eligible = np.bincount(kind, n_orders * n_sellers, minlength=3)
    rate = float(total_late / total_eligible) if total_eligible else 0.0
    if rate in (0, 1) or n_orders.max() < 2:
        return rate, STRONGEST_PRIOR
    shares = np.array([rate, 1 - rate, 1])
    return (
        rate,
        _BetaBinomialLikelihood(
            n_orders, shares[kind], np.where(kind == 2, -n_sellers, n_sellers)
        ).peak(),
    )


def estimate_smoothed_late_rates(
    seller_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Smooth each seller's late rate by adding `prior_strength` pseudo-observations at the marketplace rate."""
    counts = materialize(
        seller_delivery_metrics(seller_orders, sellers).drop(
            "seller_city", "seller_state", "late_pct"
        )
    )
    rate, strength = fit_prior(counts)
    adjusted_pct = percent(
        f"late_orders + {rate * strength!r}D", f"eligible_orders + {strength!r}D"
    )
    return counts.selectExpr(
        "*", f"{strength!r}D AS prior_strength", f"{adjusted_pct} AS adjusted_late_pct"
    )
