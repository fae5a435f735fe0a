"""Per-group aggregations: sums, latest rows and peaks (argmax).

Every operator here reduces rows map-side, before the shuffle, so a group may be of any size.
Ties are always broken by the smallest label, which makes results independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType


def sum_per_group(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum each measure per group, keeping its column name."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def count_per_group(
    df: DataFrame, keys: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Return each group's row count as ``output_col``."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def max_per_group(
    df: DataFrame, keys: Sequence[str | Column], measure: str, output_col: str
) -> DataFrame:
    """Return each group's maximum ``measure`` as ``output_col``."""
    return df.groupBy(*keys).agg(F.max(measure).alias(output_col))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    value_cols: Sequence[str],
    order: str | Column = "line_id",
) -> DataFrame:
    """Return ``value_cols`` from each key's latest row, so corrections override earlier rows.

    ``order`` must be unique within a key.
    """
    return df.groupBy(*keys).agg(
        *(max_by(name, order).alias(name) for name in value_cols)
    )


def peak_struct(
    df: DataFrame, label: str, measure: str, carry: Sequence[str] = ()
) -> Column:
    """Build an aggregate that returns the peak row's label, measure and ``carry`` as a struct.

    Rows with a null measure are ignored; if there are no others, the result is null.
    """
    value = col(measure)
    # Bitwise NOT reverses the order of integers like negation, but cannot overflow.
    is_integer = isinstance(df.schema[measure].dataType, IntegralType)
    descending_key = bitwise_not(value) if is_integer else -value
    candidate = struct(descending_key.alias("_descending"), label, measure, *carry)
    return F.min(when(value.isNotNull(), candidate))


def peak_per_group(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    measure: str,
    *,
    carry: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's maximum ``measure`` and the ``label`` of the row that has it.

    ``carry`` lists extra columns to take from that row, and ``also`` holds extra aliased
    aggregates over the whole group. On a stream this is the running peak.
    """
    grouped = df.groupBy(*keys).agg(
        peak_struct(df, label, measure, carry).alias("_peak"), *also
    )
    peak_cols = [col("_peak")[name].alias(name) for name in (label, measure, *carry)]
    return grouped.select(*keys, *peak_cols, *grouped.columns[len(keys) + 1 :])


def positive_peak_per_group(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    measure: str,
    *,
    no_peak: str | int | None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`peak_per_group`, but a group that never exceeds 0 gets ``no_peak`` and 0."""
    is_positive = col(measure) > 0
    zero = lit(0).cast(df.schema[measure].dataType)
    return peak_per_group(df, keys, label, measure, also=also).withColumns(
        {
            label: when(is_positive, col(label)).otherwise(no_peak),
            measure: when(is_positive, col(measure)).otherwise(zero),
        }
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], label: str, measure: str, size: int
) -> DataFrame:
    """Return each group's top ``size`` rows by ``measure``, with their rank in ``standing``.

    Spark applies a row number limit in every task before the shuffle, as long as ``size``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    window = Window.partitionBy(*keys).orderBy(desc(measure), label)
    return df.withColumn("standing", row_number().over(window)).filter(
        col("standing") <= size
    )
