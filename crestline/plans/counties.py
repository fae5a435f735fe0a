"""County case peaks by month, week and wave."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    datediff,
    expr,
    greatest,
    lag,
    last,
    lit,
    percentile_approx,
    row_number,
    trunc,
    when,
    year,
)

from crestline.operators.peaks import (
    latest_per_key,
    peak_struct,
    positive_peak_per_group,
    sum_per_group,
    top_per_group,
)
from crestline.operators.series import (
    window_by_day,
    compute_period_increases,
    diff_from_previous,
)
from crestline.sources import feeds
from crestline.sources.layout import Layout
from crestline.sources.tables import read_table

PLACE_COLUMNS = ["state", "county"]
MONTHS = range(1, 13)

WAVE_DAYS = 28
TOP_COUNTIES = 3
QUANTILE_ACCURACY = 10_000


def read_reports(
    spark: SparkSession, data_dir: str, layout: Layout = feeds.COUNTY_CASES
) -> DataFrame:
    """Read and parse the valid county lines, including duplicates and corrections."""
    return layout.parse(read_table(spark, data_dir, "county_lines"))


def build_daily_series(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate reports to the latest cumulative ``cases`` per county and day."""
    return latest_per_key(reports, [*PLACE_COLUMNS, "day"], ["cases", *extra_cols])


def aggregate_new_cases(reports: DataFrame, period: str) -> DataFrame:
    """Compute each county's ``new_cases`` per ``"week"`` or ``"month"``, keyed by start date."""
    return compute_period_increases(
        reports, PLACE_COLUMNS, period, "cases", "new_cases"
    )


def build_monthly_vector(month_col: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into an array of twelve monthly sums, with 0 for missing months."""
    return array(
        *(expr(f"sum(if({month_col} = {month}, {value_col}, 0))") for month in MONTHS)
    )


def get_peak_month(monthly_sums: Column) -> Column:
    """Return the earliest month with the largest sum, or 0 if no sum is positive."""
    max_sum = array_max(monthly_sums)
    return (
        when(max_sum > 0, array_position(monthly_sums, max_sum))
        .otherwise(0)
        .cast("int")
    )


def peak_months(counts: DataFrame, *within: str) -> DataFrame:
    """Return the month number with the largest total ``count`` for each county name.

    The month is 0 if no total is positive. Totals combine all years and same-named counties in
    different states, and rows are not deduplicated.
    """
    monthly_sums = counts.groupBy("county", *within).agg(
        build_monthly_vector("month", "count").alias("by_month")
    )
    return monthly_sums.select(
        "county", *within, get_peak_month(col("by_month")).alias("month")
    )


def build_yearly_vectors(monthly_cases: DataFrame) -> DataFrame:
    """Build a dense vector of monthly new cases per county and year, with total and peak month."""
    return (
        monthly_cases.withColumns({"year": year("month"), "month": F.month("month")})
        .groupBy(*PLACE_COLUMNS, "year")
        .agg(
            build_monthly_vector("month", "new_cases").alias("by_month"),
            F.sum("new_cases").alias("year_total"),
        )
        .withColumn("peak_month", get_peak_month(col("by_month")))
    )


def with_new_cases(series: DataFrame) -> DataFrame:
    """Add ``new_cases``, ``days_since`` the prior report and the 7-day rolling ``week_cases``."""
    window = window_by_day(PLACE_COLUMNS)
    return series.withColumns(
        {
            "new_cases": diff_from_previous("cases", window),
            "days_since": datediff("day", lag("day").over(window)),
        }
    ).withColumn("week_cases", F.sum("new_cases").over(window.rangeBetween(-6, 0)))


def find_wave_peaks(series: DataFrame, reach: int = WAVE_DAYS) -> DataFrame:
    """Find positive local maxima of ``week_cases`` within ``reach`` days on either side.

    Ties resolve to the earliest day.
    """
    window = window_by_day(PLACE_COLUMNS)
    week_cases = col("week_cases")

    def max_in_range(start: int, end: int) -> Column:
        return greatest(F.max(week_cases).over(window.rangeBetween(start, end)), lit(0))

    exceeds_preceding = week_cases > max_in_range(-reach, -1)
    at_least_following = week_cases >= max_in_range(1, reach)
    return (
        with_new_cases(series)
        .withColumn("is_peak", exceeds_preceding & at_least_following)
        .filter("is_peak")
        .select(
            *PLACE_COLUMNS, "day", row_number().over(window).alias("wave"), week_cases
        )
    )


def rank_weekly_counties(
    weekly_cases: DataFrame, size: int = TOP_COUNTIES
) -> DataFrame:
    """Return the top counties by new cases per state and week, with their share of increases."""
    group_keys = ["state", "week_start"]
    increases = weekly_cases.filter(col("new_cases") > 0).withColumnRenamed(
        "week", "week_start"
    )
    totals = increases.groupBy(*group_keys).agg(F.sum("new_cases").alias("all_cases"))
    share = col("new_cases") / col("all_cases")
    return (
        top_per_group(increases, group_keys, "county", "new_cases", size)
        .join(totals, group_keys)
        .select(*group_keys, "standing", "county", "new_cases", share.alias("share"))
    )


def compute_peak_week_lags(series: DataFrame) -> DataFrame:
    """Compute each county's peak weeks for new cases and new deaths, and the lag in weeks.

    New deaths are relative to the previous non-null death count.
    """
    window = window_by_day(PLACE_COLUMNS)
    previous_deaths = last("deaths", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = series.select(
        *PLACE_COLUMNS,
        trunc("day", "week").alias("week"),
        diff_from_previous("cases", window).alias("new_cases"),
        (col("deaths") - previous_deaths).alias("new_deaths"),
    )
    weekly_totals = sum_per_group(
        deltas, [*PLACE_COLUMNS, "week"], "new_cases", "new_deaths"
    )

    def get_peak_week(value_col: str) -> Column:
        peak = peak_struct(weekly_totals, "week", value_col)
        return when(peak[value_col] > 0, peak["week"])

    return (
        weekly_totals.groupBy(*PLACE_COLUMNS)
        .agg(
            get_peak_week("new_cases").alias("case_week"),
            get_peak_week("new_deaths").alias("death_week"),
        )
        .withColumn("lag_weeks", (datediff("death_week", "case_week") / 7).cast("int"))
    )


def compute_monthly_quantiles(
    daily_cases: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate quantiles of daily new cases per month, with rank error at most ``1 / accuracy``."""
    quantiles = percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    return daily_cases.groupBy(trunc("day", "month").alias("month")).agg(
        count("*").alias("reports"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        F.max("new_cases").alias("highest"),
    )


def county_peak_new_cases_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month with the most new cases for each county in each state."""
    monthly_cases = aggregate_new_cases(read_reports(spark, data_dir), "month")
    return positive_peak_per_group(
        monthly_cases, PLACE_COLUMNS, "month", "new_cases", no_peak=None
    )


def county_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of new cases per county and year, with the year's peak month."""
    return build_yearly_vectors(
        aggregate_new_cases(read_reports(spark, data_dir), "month")
    )


def county_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative county counts to daily new cases with a trailing seven-day sum."""
    return with_new_cases(build_daily_series(read_reports(spark, data_dir)))


def county_wave_peaks(
    spark: SparkSession, data_dir: str, *, reach: int = WAVE_DAYS
) -> DataFrame:
    """Return each county's wave peaks: local maxima within ``reach`` days on either side."""
    return find_wave_peaks(build_daily_series(read_reports(spark, data_dir)), reach)


def state_weekly_top_counties(
    spark: SparkSession, data_dir: str, *, size: int = TOP_COUNTIES
) -> DataFrame:
    """Return the top ``size`` counties by new cases in each state and week, with their share."""
    return rank_weekly_counties(
        aggregate_new_cases(read_reports(spark, data_dir), "week"), size
    )


def case_to_death_peak_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's lag in weeks from peak new cases to peak new deaths."""
    reports = read_reports(spark, data_dir, feeds.COUNTY_REPORTS)
    return compute_peak_week_lags(build_daily_series(reports, "deaths"))


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily county new cases to benchmark peaks."""
    return compute_monthly_quantiles(county_daily_new_cases(spark, data_dir))
