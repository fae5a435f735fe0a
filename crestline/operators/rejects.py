"""Compute a job's aggregate and its rejected lines in a single scan.

Two outputs are two Spark actions, and each would read and parse the whole feed. Instead, rejected
lines pass through the job's first aggregation, each as its own group. Only that result is
materialized, and both outputs are derived from it.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, uuid

from crestline.storage import materialize

REJECT_COLUMN = "reject"
HEADER_REASON = "header"

# Aggregates rows with the given column as an extra grouping key, and keeps that column.
Reduction = Callable[[DataFrame, str], DataFrame]


class ValidationSplit(NamedTuple):
    """The valid rows, and the rejected lines with their ``reason``."""

    usable: DataFrame
    rejects: DataFrame


def build_reject_record(line_cols: list[str], reason: Column) -> Column:
    """Build the ``REJECT_COLUMN`` struct for an invalid line from ``line_cols`` and ``reason``.

    Without a ``line_id``, duplicate lines are distinguished by a seeded random id. Such lines must
    come directly from a scan, so a retried task reads them in the same order and gets the same ids.
    """
    record_id = col("line_id") if "line_id" in line_cols else uuid()
    return struct(*line_cols, reason.alias("reason"), record_id.alias("_copy"))


def split_rejects(flagged_df: DataFrame) -> ValidationSplit:
    """Split into valid rows (null ``REJECT_COLUMN``) and rejects, dropping header lines."""
    rejects = flagged_df.filter(col(REJECT_COLUMN)["reason"] != HEADER_REASON)
    return ValidationSplit(
        usable=flagged_df.filter(col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN),
        rejects=rejects.select(f"{REJECT_COLUMN}.*").drop("_copy"),
    )


def reduce_and_split_rejects(
    flagged_df: DataFrame, reduce_fn: Reduction
) -> ValidationSplit:
    """Aggregate the valid rows and separate the rejects in a single scan of ``flagged_df``."""
    return split_rejects(materialize(reduce_fn(flagged_df, REJECT_COLUMN)))
