"""Per-series curve fitting, for series that Spark has aggregated into one array each.

These are the only Python UDFs in the library.
"""

import sys
from statistics import median

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LEAD_DAYS = 28
DEFAULT_SCALE_DAYS = 15
DEFAULT_GROWTH_FACTOR = 2
MIN_PERIODS = 5

_WAVE_FIELDS = (
    "start",
    "size",
    "peak",
    "earliest",
    "latest",
    "height",
    "lowest",
    "highest",
)
_LOW_RATE_FRACTION = 0.05
_GRID_SEARCH_ROUNDS = 3
_GRID_STEPS = 24


def monotone_fit(values: Column) -> Column:
    """Return the least-squares non-decreasing (isotonic) fit of the ``values`` array."""

    @pandas_udf("array<double>")
    def fit(series: pd.Series) -> pd.Series:
        return series.map(pool_violators)

    return fit(values)


def logistic_wave_fit(
    days: Column, totals: Column, lead_days: float = DEFAULT_LEAD_DAYS
) -> Column:
    """Apply :func:`fit_current_wave` to day number and total arrays; return a struct of doubles."""

    @pandas_udf(", ".join(f"{name} double" for name in _WAVE_FIELDS))
    def fit(days: pd.Series, totals: pd.Series) -> pd.DataFrame:
        waves = (
            fit_current_wave(*series, lead_days)
            for series in zip(days, totals, strict=True)
        )
        return pd.DataFrame(waves, columns=_WAVE_FIELDS, dtype=float)

    return fit(days, totals)


def pool_violators(values: np.ndarray) -> np.ndarray:
    """Compute an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    if (np.diff(values) >= 0).all():
        return values.astype(float)
    block_sums, block_sizes = [], []
    for total in values.tolist():
        size = 1
        while block_sums and block_sums[-1] * size > total * block_sizes[-1]:
            total += block_sums.pop()
            size += block_sizes.pop()
        block_sums.append(total)
        block_sizes.append(size)
    return np.repeat(np.divide(block_sums, block_sizes), block_sizes)


def fit_current_wave(
    days: np.ndarray, totals: np.ndarray, lead_days: float = DEFAULT_LEAD_DAYS
) -> dict[str, float]:
    """Fit a logistic curve to the latest wave of a cumulative series.

    The fit uses the increments between the given days because their errors, unlike those of running
    totals, are roughly independent. Early growth fits any distant peak equally well, so the cost
    penalizes how far ahead the peak lies (in units of ``lead_days``), how far it exceeds the highest
    observed rate (in factors of ``DEFAULT_GROWTH_FACTOR``), and an atypical time scale. The best fit
    gives the wave's final ``size``, its ``peak`` day and that day's rate, ``height``. The ranges
    span all curves that remain plausible under the same penalized cost.

    The grid search is unbounded: the grid expands while plausible curves lie on its boundary.
    Returns only ``start`` if the wave is too short to fit, and an empty dict if there is no growth.
    """
    increments = np.diff(pool_violators(totals))
    start_index = _find_wave_start((increments / np.diff(days)).tolist())
    days = days[start_index:]
    increments = increments[start_index:]
    if len(increments) < MIN_PERIODS:
        return {"start": days[0]}
    if increments.sum() <= 0:
        return {}

    dof = len(increments) - 3
    max_rate = (increments / np.diff(days)).max()
    refinements = 0
    peak_range = (days[0], days[-1] + 4 * lead_days)
    log_scale_range = (-1.5, 1.5)
    while refinements < _GRID_SEARCH_ROUNDS:
        peaks, log_scale_ratios = np.meshgrid(
            np.linspace(*peak_range, _GRID_STEPS),
            np.linspace(*log_scale_range, _GRID_STEPS),
        )
        scales = DEFAULT_SCALE_DAYS * np.exp(log_scale_ratios)
        log_sizes, deviance = _score_curves(days, increments, peaks, scales)
        # Counts are overdispersed relative to Poisson; estimate the dispersion from the best fit.
        cost = deviance / max(deviance.min() / dof, 1.0)
        log_growth = (log_sizes - np.log(4 * scales * max_rate)).clip(0) / np.log(
            DEFAULT_GROWTH_FACTOR
        )
        cost += (
            ((peaks - days[-1]).clip(0) / lead_days) ** 2
            + log_growth**2
            + log_scale_ratios**2
        )
        is_plausible = cost - cost.min() <= _student_t95(dof) ** 2
        peak_range = _get_enclosing_bounds(peaks[0], is_plausible.any(axis=0))
        log_scale_range = _get_enclosing_bounds(
            log_scale_ratios[:, 0], is_plausible.any(axis=1)
        )
        refinements += is_plausible.sum() == is_plausible[1:-1, 1:-1].sum()

    best_index = cost[is_plausible].argmin()
    peaks = peaks[is_plausible]
    sizes = np.exp(log_sizes[is_plausible])
    heights = sizes / (4 * scales[is_plausible])
    return {
        "start": days[0],
        "size": sizes[best_index],
        "peak": peaks[best_index],
        "earliest": peak_range[0],
        "latest": peak_range[1],
        "height": heights[best_index],
        "lowest": heights.min(),
        "highest": heights.max(),
    }


def _find_wave_start(rates: list[float]) -> int:
    """Return the index of the period in which the latest wave starts.

    Waves are split at a trough where the daily rate has halved and then more than doubles. Low-rate
    periods after the trough could equally belong to the previous wave and are skipped if possible.
    """
    smoothed_rates = [median(rates[max(i - 1, 0) : i + 2]) for i in range(len(rates))]
    start_index, max_rate, trough_index = 0, 0.0, None
    for i, rate in enumerate(smoothed_rates):
        if trough_index is not None and rate >= 2 * smoothed_rates[trough_index] + 1:
            start_index = trough_index
            max_rate = rate
            trough_index = None
        elif rate <= (
            max_rate / 2 if trough_index is None else smoothed_rates[trough_index]
        ):
            trough_index = i
        max_rate = max(max_rate, rate)
    while (
        len(smoothed_rates) - start_index > MIN_PERIODS
        and smoothed_rates[start_index] < _LOW_RATE_FRACTION * max_rate
    ):
        start_index += 1
    return start_index


def _score_curves(
    days: np.ndarray, increments: np.ndarray, peaks: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log of each curve's maximum-likelihood final size, and its Poisson deviance."""
    logits = (days - peaks[..., None]) / scales[..., None]
    # Compute the logistic increments in log space for numerical stability far from the peak.
    log_survival = -np.logaddexp(0, logits)
    log_shares = log_survival[..., :-1] + (logits + log_survival)[..., 1:]
    log_shares += np.log(-np.expm1(-np.diff(logits)))
    log_sizes = np.log(increments.sum()) - np.logaddexp.reduce(log_shares, axis=-1)
    saturated_loglik = increments @ np.log(np.maximum(increments, 1e-12))
    return log_sizes, 2 * (
        saturated_loglik - log_shares @ increments - increments.sum() * log_sizes
    )


def _student_t95(dof: int) -> float:
    """Approximate the two-sided 95% Student's t critical value, to about 2% for ``dof >= 2``."""
    return 1.96 + 2.3 / dof + 4.4 / dof**2


def _get_enclosing_bounds(axis: np.ndarray, mask: np.ndarray) -> tuple[float, float]:
    """Return the grid values just outside ``mask``, extending by the axis span at an edge."""
    first, last = np.flatnonzero(mask)[[0, -1]]
    extended_axis = np.concatenate(
        [[2 * axis[0] - axis[-1]], axis, [2 * axis[-1] - axis[0]]]
    )
    return extended_axis[first], extended_axis[last + 2]
