"""Time series models: isotonic regression, growth rates, clustering and forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    date_from_unix_date,
    dayofmonth,
    exp,
    first,
    floor,
    inline,
    last,
    lit,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    rint,
    sort_array,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from crestline.functions.curves import (
    DEFAULT_LEAD_DAYS,
    logistic_wave_fit,
    monotone_fit,
)
from crestline.functions.numbers import null_to_zero
from crestline.operators.clustering import with_cluster
from crestline.operators.regression import fit_linear
from crestline.operators.series import window_by_day
from crestline.plans.counties import (
    MONTHS,
    PLACE_COLUMNS,
    build_daily_series,
    read_reports,
)
from crestline.plans.hospitals import read_loads
from crestline.storage import materialize

MIN_GROWTH_REPORTS = 5
NUM_CLUSTERS = 4
PROFILE_YEAR = 2020
FORECAST_HORIZON_DAYS = 7
FIRST_FORECAST_DAY = "2021-01-01"


def fit_isotonic_series(series: DataFrame) -> DataFrame:
    """Add ``repaired``: the least-squares non-decreasing fit of each county's cases."""
    fitted = _collect_series_arrays(series).withColumn(
        "repaired", monotone_fit(col("cases"))
    )
    return fitted.select(*PLACE_COLUMNS, inline(arrays_zip("day", "cases", "repaired")))


def fit_monthly_growth(
    series: DataFrame, min_reports: int = MIN_GROWTH_REPORTS
) -> DataFrame:
    """Fit ``cases = start_level * daily_factor ** (day of month - 1)`` per county and month."""
    log_cases = log("cases")
    elapsed_days = dayofmonth("day") - 1
    return (
        series.filter(col("cases") > 0)
        .groupBy(*PLACE_COLUMNS, trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("reports"),
            exp(regr_intercept(log_cases, elapsed_days)).alias("start_level"),
            exp(regr_slope(log_cases, elapsed_days)).alias("daily_factor"),
        )
        .filter(col("reports") >= min_reports)
    )


def build_year_profiles(series: DataFrame, year: int = PROFILE_YEAR) -> DataFrame:
    """Build each county's ``profile``: running max cases by month, divided by the year's max."""
    running_maxima = [
        F.max(when(F.month("day") <= month, col("cases"))) for month in MONTHS
    ]
    return (
        series.filter(F.year("day") == year)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            array(*map(null_to_zero, running_maxima)).alias("reached"),
            F.max("cases").alias("final"),
        )
        .filter(col("final") > 0)
        .select(
            *PLACE_COLUMNS,
            transform("reached", lambda x: x / col("final")).alias("profile"),
        )
    )


def forecast_icu_loads(
    loads: DataFrame,
    first_day: str = FIRST_FORECAST_DAY,
    horizon_days: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Forecast each region's ICU load ``horizon_days`` ahead, starting from ``first_day``.

    A single linear model is fitted across all regions. Its features are the ICU and hospitalized
    counts for the current day and for the latest report at least ``horizon_days`` earlier. It is
    trained only on labels observed before ``first_day``.
    """
    window = window_by_day(["region"])
    lag_window = window.rangeBetween(Window.unboundedPreceding, -horizon_days)
    examples = materialize(
        loads.select(
            "region",
            "day",
            "icu",
            "hospitalized",
            last("icu").over(lag_window).alias("older_icu"),
            last("hospitalized").over(lag_window).alias("older_hospitalized"),
            first("icu")
            .over(window.rangeBetween(horizon_days, horizon_days))
            .alias("actual"),
        ).filter(col("older_icu").isNotNull())
    )
    cutoff = lit(first_day).cast("date")
    training_set = examples.filter(
        (date_add("day", horizon_days) < cutoff) & col("actual").isNotNull()
    )
    prediction = fit_linear(
        training_set,
        ["icu", "hospitalized", "older_icu", "older_hospitalized"],
        "actual",
    )
    return examples.filter(col("day") >= cutoff).select(
        "region", "day", prediction.alias("forecast"), "actual"
    )


def forecast_wave_peaks(
    reports: DataFrame, usual_lead: float = DEFAULT_LEAD_DAYS
) -> DataFrame:
    """Forecast the peak date and height of each county's current wave, ``as_of`` its last report.

    Returns one row per county. A logistic curve is fitted to the wave's end-of-week counts, which
    have no day-of-week seasonality. The intervals target 95% confidence, assuming an upcoming peak
    is usually within ``usual_lead`` days. ``outlook`` is ``rising`` or ``past_peak``; without a
    fitted curve it is ``too_few_reports`` if the wave has too little data to fit, or ``no_wave``
    if cases are not growing.
    """
    weekly_cases = reports.groupBy(*PLACE_COLUMNS, trunc("day", "week")).agg(
        F.max("day").alias("day"),
        max_by("cases", struct("day", "line_id")).alias("cases"),
    )
    wave = col("wave")
    epoch_days = transform("day", unix_date)

    def to_date(epoch_day: Column) -> Column:
        return date_from_unix_date(epoch_day.cast("int"))

    outlook = (
        when(col("wave_start").isNull(), "no_wave")
        .when(col("peak_day").isNull(), "too_few_reports")
        .when(col("peak_day") > col("as_of"), "rising")
        .otherwise("past_peak")
    )
    return (
        _collect_series_arrays(weekly_cases)
        .withColumn("wave", logistic_wave_fit(epoch_days, col("cases"), usual_lead))
        .select(
            *PLACE_COLUMNS,
            array_max("day").alias("as_of"),
            to_date(wave["start"]).alias("wave_start"),
            wave["size"].alias("wave_cases"),
            to_date(rint(wave["peak"])).alias("peak_day"),
            to_date(floor(wave["earliest"])).alias("peak_day_earliest"),
            to_date(ceil(wave["latest"])).alias("peak_day_latest"),
            wave["height"].alias("peak_daily_cases"),
            wave["lowest"].alias("peak_daily_cases_low"),
            wave["highest"].alias("peak_daily_cases_high"),
        )
        .withColumn("outlook", outlook)
    )


def county_monotone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each county's cumulative series non-decreasing using isotonic regression."""
    return fit_isotonic_series(build_daily_series(read_reports(spark, data_dir)))


def county_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth curve to cumulative cases per county and month."""
    return fit_monthly_growth(build_daily_series(read_reports(spark, data_dir)))


def county_curve_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PROFILE_YEAR,
    clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster counties by the timing of their cases within the year; cluster 0 is the earliest."""
    profiles = materialize(
        build_year_profiles(build_daily_series(read_reports(spark, data_dir)), year)
    )
    return with_cluster(profiles, "profile", clusters)


def icu_week_ahead_forecast(
    spark: SparkSession, data_dir: str, *, first_day: str = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each region's ICU load a week ahead from historical data, alongside the actuals."""
    return forecast_icu_loads(read_loads(spark, data_dir), first_day)


def county_peak_date_forecast(
    spark: SparkSession, data_dir: str, *, usual_lead: float = DEFAULT_LEAD_DAYS
) -> DataFrame:
    """Forecast the peak date and height of each county's current wave, with uncertainty ranges."""
    return forecast_wave_peaks(read_reports(spark, data_dir), usual_lead)


def _collect_series_arrays(series: DataFrame) -> DataFrame:
    """Collect each county's days and cases into two arrays sorted by day.

    Array length is bounded by the number of calendar days in the series.
    """
    points = sort_array(collect_list(struct("day", "cases"))).alias("points")
    return (
        series.groupBy(*PLACE_COLUMNS)
        .agg(points)
        .select(*PLACE_COLUMNS, "points.day", "points.cases")
    )
