"""Reports on each state's peak months for hospitalization increases and test positivity."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, max_by, min_by, when

from crestline.functions.numbers import null_to_zero, safe_ratio
from crestline.operators.ordering import with_previous_row
from crestline.operators.peaks import peak_per_group, sum_per_group
from crestline.operators.series import get_month_end_values, diff_from_previous
from crestline.sources import feeds
from crestline.sources.tables import read_table

BATCH_SECONDS = 1


def compute_monthly_sums(reports: DataFrame, *within: str) -> DataFrame:
    """Sum ``hospitalized`` per state, month and ``within`` group."""
    return sum_per_group(reports, [*within, "state", "month"], "hospitalized")


def with_monthly_deltas(monthly_sums: DataFrame, *within: str) -> DataFrame:
    """Add two deltas to monthly sums, ordered by state and month in each ``within`` group.

    ``increase`` is the delta from the same state's ``previous`` sum. ``increase_across`` is the
    delta from the preceding row regardless of state, so it compares a state's first month with the
    previous state's last month. A delta with no preceding value is 0.
    """

    def get_previous_sum(*partition_cols: str) -> Column:
        key_matches = [col(name) == col("before")[name] for name in partition_cols]
        return when(reduce(and_, key_matches, lit(True)), col("before.hospitalized"))

    hospitalized = col("hospitalized")
    previous = get_previous_sum(*within, "state")
    return with_previous_row(
        monthly_sums, [*within, "state", "month"], "before"
    ).select(
        *monthly_sums.columns,
        previous.alias("previous"),
        null_to_zero(hospitalized - previous).alias("increase"),
        null_to_zero(hospitalized - get_previous_sum(*within)).alias("increase_across"),
    )


def summarize_states(monthly_sums: DataFrame, *within: str) -> DataFrame:
    """Aggregate monthly sums to one row per state and ``within`` group.

    Each row has the state's ``first_sum`` and ``last_sum``, its largest delta as ``inner_step``
    (null for a single month), and the ``month`` with the largest ``monthly_increase``, where the
    first month's increase is 0.
    """
    keys = [*within, "state"]
    hospitalized = col("hospitalized")
    state_window = Window.partitionBy(*keys).orderBy("month")
    deltas = monthly_sums.withColumn(
        "inner_step", hospitalized - lag(hospitalized).over(state_window)
    )
    deltas = deltas.withColumn("monthly_increase", null_to_zero(col("inner_step")))
    summary_aggs = [
        min_by(hospitalized, "month").alias("first_sum"),
        max_by(hospitalized, "month").alias("last_sum"),
        F.max("inner_step").alias("inner_step"),
    ]
    return peak_per_group(deltas, keys, "month", "monthly_increase", also=summary_aggs)


def with_cross_state_increase(
    summaries: DataFrame, *within: str, count: int | None = None
) -> DataFrame:
    """Add each state's largest ``increase_across``, and the preceding summary row as ``before``.

    ``count`` is the row count of ``summaries``, if it is materialized and the count is known.
    """
    key_matches = (col(name) == col("before")[name] for name in within)
    previous_sum = when(reduce(and_, key_matches, lit(True)), col("before.last_sum"))
    max_increase = greatest("inner_step", null_to_zero(col("first_sum") - previous_sum))
    ordered = with_previous_row(summaries, [*within, "state"], "before", count)
    return ordered.withColumn("increase_across", max_increase)


def find_largest_monthly_increases(reports: DataFrame) -> DataFrame:
    """Return each state's month with the largest increase in month-end ``hospitalized``."""
    state_window = Window.partitionBy("state").orderBy("month")
    increases = get_month_end_values(reports, ["state"], "hospitalized").withColumn(
        "monthly_increase", diff_from_previous("hospitalized", state_window)
    )
    return peak_per_group(increases, ["state"], "month", "monthly_increase")


def find_positivity_peaks(reports: DataFrame) -> DataFrame:
    """Return each state's month with the highest ``ratio`` of new positives to new tests."""
    state_window = Window.partitionBy("state").orderBy("month")
    ratio = safe_ratio(col("new_positive"), greatest("new_tests", lit(0)))
    rates = (
        get_month_end_values(reports, ["state"], "positive", "tests")
        .withColumns(
            {
                "new_positive": diff_from_previous("positive", state_window),
                "new_tests": diff_from_previous("tests", state_window),
            }
        )
        .withColumn("ratio", ratio)
    )
    peaks = peak_per_group(
        rates, ["state"], "month", "ratio", carry=["new_positive", "new_tests"]
    )
    return peaks.select("state", "month", "new_positive", "new_tests", "ratio")


def state_month_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed's monthly hospitalized sums, with deltas within and across states."""
    lines = read_table(spark, data_dir, "state_lines")
    return with_monthly_deltas(compute_monthly_sums(feeds.STATES_RAW.parse(lines)))


def state_peak_increase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month in which each state's cumulative hospitalizations rose most."""
    lines = read_table(spark, data_dir, "state_lines")
    return find_largest_monthly_increases(feeds.STATE_HOSPITALIZED.parse(lines))


def state_positivity_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest test positivity rate for each state."""
    return find_positivity_peaks(
        feeds.STATE_TESTS.parse(read_table(spark, data_dir, "state_lines"))
    )
