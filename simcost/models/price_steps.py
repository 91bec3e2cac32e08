"""Estimate one tariff's allowance and price history from usage bands. Runs inside a Spark task."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Relative price differences below this tolerance are treated as rounding noise.
_ROUNDING_TOLERANCE = 0.002
# Residuals are capped at this multiple of the noise, so an outlier does not shift the fit.
_OUTLIER_THRESHOLD = 4.0


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    return float(values[order[np.searchsorted(cum_weights, cum_weights[-1] / 2)]])


def fit_price_steps(
    months: pd.Series, prices: pd.Series, weights: pd.Series
) -> pd.Series:
    """Fit a piecewise-constant price to the months that have samples.

    Dynamic programming finds the change points that minimise the samples' deviation from their
    segment's median, scaled by the within-month noise, plus a penalty per segment.
    """
    has_price = prices.notna()
    month_codes, unique_months = pd.factorize(months[has_price], sort=True)
    prices = prices[has_price].to_numpy()
    weights = weights[has_price].to_numpy()
    if not len(prices):
        return pd.Series(dtype=float)
    adjacent_diffs = np.abs(np.diff(prices[np.argsort(month_codes, kind="stable")]))
    median_diff = np.median(adjacent_diffs) if len(adjacent_diffs) else 0
    noise = max(median_diff, _ROUNDING_TOLERANCE * np.median(prices), 1e-9)
    penalty = _OUTLIER_THRESHOLD + 2 * np.log1p(weights.sum())

    best_fits: list[tuple[float, list[float]]] = [(0.0, [])]
    for stop in range(1, len(unique_months) + 1):
        candidates = []
        for start, (cost, levels) in enumerate(best_fits):
            in_segment = (month_codes >= start) & (month_codes < stop)
            level = weighted_median(prices[in_segment], weights[in_segment])
            loss = weights[in_segment] @ np.minimum(
                np.abs(prices[in_segment] - level) / noise, _OUTLIER_THRESHOLD
            )
            candidates.append(
                (cost + loss + penalty, levels + [level] * (stop - start))
            )
        best_fits.append(min(candidates))
    return pd.Series(best_fits[-1][1], unique_months).round(6)


def estimate_allowance(bands: pd.DataFrame) -> float:
    """Estimate the usage in MB at which charging starts, using all months.

    The allowance is the x-intercept of the line through two charged bands of a month, regardless of
    that month's price. The estimate is at least the usage up to which most SIMs paid nothing.
    """
    by_band = bands.groupby("mb_band").agg(
        {"free": "sum", "charged": "sum", "free_mb": "max"}
    )
    support = (by_band.free - by_band.charged).cumsum()
    free_mb = by_band.free_mb[support.idxmax()] if support.max() > 0 else 0.0

    charged_bands = bands[bands.charged > 0].sort_values(["month", "mb_band"])
    by_month = charged_bands.groupby("month").month
    low_idx = np.flatnonzero(by_month.cumcount() < by_month.transform("size") // 2)
    high_idx = low_idx + (by_month.transform("size").to_numpy()[low_idx] + 1) // 2
    low_mb, high_mb = charged_bands.mb.to_numpy()[[low_idx, high_idx]]
    low_charge, high_charge = charged_bands.data.to_numpy()[[low_idx, high_idx]]
    is_increasing = high_charge > low_charge
    if not is_increasing.any():
        return free_mb
    intercepts = (low_mb * high_charge - high_mb * low_charge)[is_increasing] / (
        high_charge - low_charge
    )[is_increasing]
    return round(
        max(
            weighted_median(intercepts, (1 - low_charge / high_charge)[is_increasing]),
            free_mb,
        ),
        3,
    )


def price_history(bands: pd.DataFrame) -> pd.DataFrame:
    """Return one tariff's prices by month. A price is null if no SIM paid it that month."""
    bands = bands.sort_values(["month", "mb_band"], ignore_index=True)
    allowance = estimate_allowance(bands)
    excess = (bands.mb - allowance).where(bands.mb > allowance)
    samples = {
        "fee": (bands.fee, np.sqrt(bands.renting)),
        "per_mb": (bands.data / excess, np.sqrt(bands.charged) * excess / bands.mb),
        "per_sms": (bands.per_sms, np.sqrt(bands.texting)),
    }
    monthly_counts = bands.groupby(
        ["supplier", "tariff", "month"], as_index=False
    ).sims.sum()
    prices = {
        name: monthly_counts.month.map(fit_price_steps(bands.month, *s))
        for name, s in samples.items()
    }
    return monthly_counts.assign(
        allowance=allowance, allowance_is_minimum=not bands.charged.any(), **prices
    )
