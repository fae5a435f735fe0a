"""Differences, rolling sums and consecutive runs over each key's time series.

The window operators here expect input already aggregated to one row per key and period. A key's
series is then bounded by the number of calendar periods, however many raw lines it had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from crestline.functions.numbers import null_to_zero
from crestline.operators.peaks import latest_per_key


def window_by_day(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window ordered by ``day``; range frames on it count calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("day"))


def diff_from_previous(measure: str, window: WindowSpec) -> Column:
    """Return the change in ``measure`` from the previous row of ``window``, 0 for the first row."""
    return null_to_zero(col(measure) - lag(measure).over(window))


def get_month_end_values(
    reports: DataFrame, keys: Sequence[str], *measures: str
) -> DataFrame:
    """Return the measures per key and ``month`` from the latest line of the last reported day."""
    month = trunc("day", "month").alias("month")
    return latest_per_key(
        reports, [*keys, month], measures, order=struct("day", "line_id")
    )


def compute_period_increases(
    reports: DataFrame, keys: Sequence[str], period: str, measure: str, output_col: str
) -> DataFrame:
    """Compute the increase in a cumulative ``measure`` per ``period`` (``"week"`` or ``"month"``).

    The increase, in ``output_col``, is the sum of the daily deltas after corrections. That sum
    telescopes to the period's closing value minus the previous one, or minus the opening value in
    a key's first period. So only one row per key and period is shuffled, not one per day.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    endpoints = reports.groupBy(*keys, trunc("day", period).alias(period)).agg(
        min_by(measure, struct("day", bitwise_not("line_id"))).alias("opening"),
        max_by(measure, struct("day", "line_id")).alias("closing"),
    )
    increase = col("closing") - coalesce(lag("closing").over(window), col("opening"))
    return endpoints.select(*keys, period, increase.alias(output_col))


def pair_adjacent_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    next_period: Column,
    measure: str,
) -> DataFrame:
    """Pair snapshots from adjacent periods, using one shuffle and no join.

    Returns a row for each key and period with a snapshot in that period or the previous one. It
    holds both values (the maximum, if there are several), their ``signed_change``, and the
    ``absolute_change``, which falls back to the available value when the other is missing.
    """
    previous_col = f"previous_{measure}"
    value, null = col(measure), lit(None)

    def make_entry(target_period: Column, current: Column, previous: Column) -> Column:
        return struct(
            target_period.alias(period),
            current.alias(measure),
            previous.alias(previous_col),
        )

    entries = array(
        make_entry(col(period), value, null), make_entry(next_period, null, value)
    )
    pairs = (
        snapshots.select(*keys, inline(entries))
        .groupBy(*keys, period)
        .agg(F.max(measure).alias(measure), F.max(previous_col).alias(previous_col))
    )
    change = value - col(previous_col)
    return pairs.withColumns(
        {
            "signed_change": change,
            "absolute_change": coalesce(F.abs(change), measure, previous_col),
        }
    )


def with_run_number(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Number consecutive runs in ``run``; a row starts a new run unless ``continues`` is true.

    Rows that tie in the ordering of ``window`` share a run.
    """
    flagged_df = df.withColumn("run", when(continues, 0).otherwise(1))
    return flagged_df.withColumn("run", F.sum("run").over(window))
