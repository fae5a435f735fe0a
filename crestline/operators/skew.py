"""Broadcast and salting helpers for joins on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from crestline.functions.numbers import null_to_zero

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
NUM_SALTS = 1024

_BYTES_PER_VALUE = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat ``df`` if its estimated size is at most ``max_bytes``.

    Pass a stored or materialized DataFrame. Its size is then cheap to estimate, and above the limit
    it goes through a plain shuffle join, whose skewed partitions adaptive query execution splits.
    """
    return (
        broadcast(df)
        if df.agg(estimate_total_bytes(df)).first()[0] <= max_bytes
        else df
    )


def estimate_total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of a flat ``df`` in bytes."""
    string_sizes = [
        null_to_zero(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes, start=lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    )
    return null_to_zero(F.sum(row_bytes))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the group's aggregate of ``value`` to each row, salting to spread groups across tasks.

    ``agg_fn`` must be able to merge its own results, like ``F.sum``, ``F.min`` and ``F.max``. The
    salt is a hash of the row, so rows should be distinct, and keys must not be null. Partial
    aggregates are merged and joined back on key and salt, so small groups are not replicated.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(NUM_SALTS)))
    totals = (
        salted.groupBy(*keys, "_salt")
        .agg(agg_fn(value).alias(output_col))
        .withColumn(output_col, agg_fn(col(output_col)).over(Window.partitionBy(*keys)))
    )
    return salted.join(totals, [*keys, "_salt"]).select(*df.columns, output_col)
