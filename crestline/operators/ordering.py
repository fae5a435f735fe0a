"""Global ``row_number`` and ``lag`` without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from crestline.storage import materialize

ROWS_PER_TASK = 500_000

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Sort ``df`` by ``order`` and add consecutive row numbers, starting at 1, as ``output_col``.

    Each range partition numbers its own rows and offsets them by the sizes of earlier partitions.
    Only those sizes, one number per partition, are collected. The sort is materialized because
    Spark resamples the partition boundaries on every run.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(
                    _PARTITION_ROW_MASK
                ),
            }
        )
    )
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(output_col, offset + col(output_col)).drop("_range")


def fits_one_task(row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows can be sorted in a single task."""
    return row_count <= ROWS_PER_TASK


def with_previous_row(
    df: DataFrame, order: Sequence[str], output_col: str, row_count: int | None = None
) -> DataFrame:
    """Add the previous row in ``order`` as the struct ``output_col``, null for the first row.

    This is ``lag`` over an unpartitioned window, computed as a self-join on global row numbers. If
    ``df`` is materialized and its measured ``row_count`` fits one task, it is sorted directly in a
    single partition.
    """
    if row_count is not None and fits_one_task(row_count):
        window = Window.partitionBy(spark_partition_id()).orderBy(*order)
        return df.coalesce(1).withColumn(
            output_col, lag(struct(*df.columns)).over(window)
        )
    numbered = with_global_row_number(df, order, "_position")
    previous_rows = numbered.select(
        (col("_position") + 1).alias("_position"), struct(*df.columns).alias(output_col)
    )
    return numbered.join(previous_rows, "_position", "left").drop("_position")
