"""Test model-based reports against brute-force results, known curves and holdout data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from crestline.functions.curves import fit_current_wave, pool_violators
from crestline.plans import models
from crestline.plans.counties import read_reports
from crestline.sources.feeds_sql import COUNTY_REPORTS, HOSPITAL_REPORTS
from tests.compare import assert_rows_equal, run_query
from tests.tables import (
    make_county_line,
    make_delivered_rows,
    make_hospital_line,
    write_tables,
)

WEEK = timedelta(days=7)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_county_series(data_dir):
    sql = f"""
        SELECT state, county, list(day ORDER BY day), list(cases ORDER BY day)
        FROM {COUNTY_REPORTS} GROUP BY ALL"""
    return {row[:2]: row[2:] for row in run_query(data_dir, sql)}


def fit_isotonic_brute_force(values):
    """Fit each point as the max over starts of the min mean of the intervals containing it."""
    sums = np.cumsum([0, *values])
    indices = np.arange(len(values))
    means = (sums[None, 1:] - sums[:-1, None]) / np.maximum(
        indices[None, :] - indices[:, None] + 1, 1
    )
    return [means[: index + 1, index:].min(axis=1).max() for index in indices]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**9 - 1), min_size=1, max_size=30))
def test_pool_violators_matches_brute_force_isotonic_fit(values):
    assert pool_violators(np.array(values)) == pytest.approx(
        fit_isotonic_brute_force(values)
    )


def test_monotone_repair(spark, data_dir):
    expected = [
        (*county_key, *report)
        for county_key, (days, cases) in load_county_series(data_dir).items()
        for report in zip(days, cases, fit_isotonic_brute_force(cases), strict=True)
    ]
    assert any(row[-1] != row[-2] for row in expected)
    assert_rows_equal(models.county_monotone_repair(spark, data_dir), expected)


def test_curve_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    profiles = []
    for county_key, (days, cases) in load_county_series(data_dir).items():
        cases_2020 = [
            (day.month, n)
            for day, n in zip(days, cases, strict=True)
            if day.year == 2020
        ]
        running_max = [
            max((n for m, n in cases_2020 if m <= month), default=0)
            for month in range(1, 13)
        ]
        if running_max[-1] > 0:
            profiles.append((*county_key, [n / running_max[-1] for n in running_max]))
    result_df = models.county_curve_clusters(spark, data_dir)
    assert_rows_equal(result_df.drop("cluster"), profiles)

    rows = result_df.select("profile", "cluster").collect()
    points, clusters = map(np.array, zip(*rows, strict=True))
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()
    assert (np.diff(centroids.sum(axis=1)) <= 0).all()


def test_icu_forecast_matches_least_squares_fit_on_2020_data(spark, data_dir):
    reports_by_region = defaultdict(dict)
    sql = f"SELECT region, day, icu, hospitalized FROM {HOSPITAL_REPORTS}"
    for region, day, *occupancy in run_query(data_dir, sql):
        reports_by_region[region][day] = occupancy
    examples = {}
    for region, reports in reports_by_region.items():
        for day, occupancy in reports.items():
            if lag_days := [
                other_day for other_day in reports if day - other_day >= WEEK
            ]:
                actual = reports.get(day + WEEK, [None])[0]
                examples[region, day, actual] = [1, *occupancy, *reports[max(lag_days)]]
    train_keys = [
        key for key in examples if key[1] <= date(2020, 12, 24) and key[2] is not None
    ]
    weights = np.linalg.lstsq(
        [examples[key] for key in train_keys], [key[2] for key in train_keys]
    )[0]
    expected = {
        key: features @ weights
        for key, features in examples.items()
        if key[1].year > 2020
    }

    rows = models.icu_week_ahead_forecast(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.region, r.day, r.actual): r.forecast for r in rows} == pytest.approx(
        expected
    )


def test_icu_forecast_is_null_without_training_data(spark, tmp_path):
    lines = [
        make_hospital_line(day, "Alba", 1, 2)
        for day in ("2020-12-18", "2020-12-25", "2021-01-01")
    ]
    data_dir = write_tables(tmp_path, hospital_lines=make_delivered_rows(lines))
    forecasts_df = models.icu_week_ahead_forecast(spark, data_dir)
    assert_rows_equal(forecasts_df, [("Alba", date(2021, 1, 1), None, None)])


def test_peak_forecast_recovers_second_of_two_known_waves(spark, tmp_path):
    def to_date(offset):
        return date(2020, 3, 1) + timedelta(days=offset)

    def simulate_cases(offset):
        waves = [(50_000, 40, 7), (80_000, 200, 10)]
        return int(
            sum(
                size / (1 + np.exp((peak - offset) / scale))
                for size, peak, scale in waves
            )
        )

    lengths = {"rising": 192, "past": 260, "brief": 20}
    lines = [
        make_county_line(to_date(n), name, simulate_cases(n))
        for name in lengths
        for n in range(lengths[name])
    ]
    lines += [make_county_line(to_date(n), "flat", 7) for n in range(90)]
    lines += [
        make_county_line(to_date(n), "unchecked", int(1.08**n)) for n in range(90)
    ]
    lines += [make_county_line("0001-01-01", "single", 1), "cut,short"]
    data_dir = write_tables(tmp_path, county_lines=make_delivered_rows(lines))
    forecasts = {
        row.county: row
        for row in models.county_peak_date_forecast(spark, data_dir).collect()
    }

    assert {county: row.outlook for county, row in forecasts.items()} == {
        "rising": "rising",
        "unchecked": "rising",
        "past": "past_peak",
        "flat": "no_wave",
        **dict.fromkeys(["brief", "single"], "too_few_reports"),
    }
    for row in (forecasts["rising"], forecasts["past"]):
        assert abs(row.peak_day - to_date(200)).days <= 1
        assert row.peak_day_earliest <= to_date(200) <= row.peak_day_latest
        assert row.peak_daily_cases_low <= 2000 <= row.peak_daily_cases_high
        assert row.wave_cases == pytest.approx(80_000, rel=0.05)
    exponential = forecasts["unchecked"]
    assert exponential.as_of < exponential.peak_day < exponential.peak_day_latest
    assert exponential.peak_daily_cases < exponential.peak_daily_cases_high < np.inf


@pytest.mark.parametrize(("peak", "scale"), [(900, 150), (350, 1.5)])
def test_wave_fit_handles_distant_peak_and_extreme_growth_rate(peak, scale):
    days = np.arange(0, 700, 2)
    wave = fit_current_wave(
        days, (10**9 / (1 + np.exp((peak - days) / scale))).astype(int)
    )
    assert wave["peak"] == pytest.approx(peak, abs=1)
    assert wave["height"] == pytest.approx(10**9 / (4 * scale), rel=0.02)


def find_observed_peak(days, cases, forecast):
    """Return the date and value of the forecast wave's peak three-week rate, or None if ongoing."""
    ordinals = [day.toordinal() for day in days]
    totals = np.maximum.accumulate(cases)
    grid = np.arange(forecast.wave_start.toordinal(), ordinals[-1] - 10)
    rates = (
        np.interp(grid + 10, ordinals, totals) - np.interp(grid - 10, ordinals, totals)
    ) / 20
    wave_ended = (grid > forecast.as_of.toordinal()) & (
        rates < np.maximum.accumulate(rates) / 2
    )
    if not wave_ended.any():
        return None
    peak_index = rates[: wave_ended.argmax()].argmax()
    return date.fromordinal(grid[peak_index]), rates[peak_index]


def test_peak_forecast_accuracy_on_holdout_data(spark, large_sample_dir):
    series = load_county_series(large_sample_dir)
    reports_df = read_reports(spark, large_sample_dir)
    metrics = []
    for cutoff_date in ("2020-06-14", "2020-08-16", "2020-10-18"):
        forecasts_df = models.forecast_wave_peaks(
            reports_df.filter(col("day") <= cutoff_date)
        )
        for row in forecasts_df.filter("outlook = 'rising'").collect():
            if observed_peak := find_observed_peak(*series[row.state, row.county], row):
                day, height = observed_peak
                earliest = row.peak_day_earliest
                latest = row.peak_day_latest
                low = row.peak_daily_cases_low
                high = row.peak_daily_cases_high
                interval_metrics = [earliest <= day <= latest, (latest - earliest).days]
                interval_metrics += [low <= height <= high, high / low]
                errors = abs(row.peak_day - day).days, abs(row.as_of - day).days
                metrics.append(
                    (*interval_metrics, *errors, row.peak_daily_cases / height)
                )

    (
        day_covered,
        interval_days,
        height_covered,
        bounds_ratio,
        error,
        baseline_error,
        height_ratio,
    ) = np.array(metrics).T
    assert len(metrics) > 100
    assert day_covered.mean() > 0.85 and np.median(interval_days) < 75
    assert height_covered.mean() > 0.8 and np.median(bounds_ratio) < 8
    assert np.median(error) < 0.75 * np.median(baseline_error)
    assert np.median(np.abs(np.log(height_ratio))) < np.log(1.5)
