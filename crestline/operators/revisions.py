"""Change detection over each key's sequence of lines, scaling to any number of lines per key."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lag, last, row_number, struct

from crestline.operators.skew import broadcast_if_small
from crestline.storage import materialize

# Ranges are hash-partitioned, so several small ranges per task balance better than one large one.
RANGES_PER_PARTITION = 4

_SAMPLES_PER_RANGE = 100


def with_line_range(lines: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Bucket a feed into ``line_id`` ranges of roughly equal size, numbered in ``stretch``.

    The default is a few ranges per shuffle partition. As in range partitioning, boundaries come
    from a bounded sample of the ids. They only affect load balancing: every line gets a range.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = num_ranges or RANGES_PER_PARTITION * num_partitions
    quantiles = [index / num_ranges for index in range(num_ranges)]
    sample_fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(lines.count(), 1))
    sampled_ids = lines.select("line_id").sample(fraction=sample_fraction, seed=0)
    boundaries = sampled_ids.approxQuantile(
        "line_id", quantiles, relativeError=0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="line_id", outputCol="stretch"
    ).transform(lines)
    return bucketed.withColumn("stretch", col("stretch").cast("int"))


def find_revised_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in ``value_cols``, treating null as a distinct value."""

    def has_multiple_values(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return (F.min(name) != F.max(name)) | is_partly_null

    is_revised = reduce(or_, map(has_multiple_values, value_cols)).alias("is_revised")
    return df.groupBy(*keys).agg(is_revised).filter("is_revised").select(*keys)


def find_revisions(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``value_cols`` differ from the previous line with the same key.

    Adds the previous values as the struct ``old``, and a ``revision`` number that starts at 1 for
    each key. ``df`` needs the ``stretch`` column from :func:`with_line_range`: lines are compared
    within each range, and only one summary row per range enters the per-key window. A hot key is
    therefore spread over as many tasks as there are ranges. Keys must not be null.
    """
    # Few keys are ever revised, and an aggregation finds them without sorting any lines.
    revised_keys = broadcast_if_small(
        materialize(find_revised_keys(df, keys, value_cols))
    )
    candidates = df.join(revised_keys, list(keys), "semi").repartition(*keys, "stretch")

    range_window = Window.partitionBy(*keys, "stretch").orderBy("line_id")
    is_changed = col("old").isNotNull() & ~col("new").eqNullSafe(col("old"))
    # Keep the first line of each range (within = 0) and the changes after it.
    compared = (
        candidates.withColumn("new", struct(*value_cols))
        .withColumn("old", lag("new").over(range_window))
        .filter(col("old").isNull() | is_changed)
        .withColumn("within", row_number().over(range_window) - 1)
    )

    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    cumulative_changes = F.sum(is_changed.cast("int") + col("inner")).over(key_window)
    # Compare each range's first line with the previous range's last, and count changes up to it.
    range_starts = (
        compared.withColumns(
            {
                "closing": last("new").over(full_range_window),
                "inner": F.max("within").over(full_range_window),
            }
        )
        .filter(col("within") == 0)
        .withColumn("old", lag("closing").over(key_window))
        .withColumn("opened_at", cumulative_changes - col("inner"))
    )

    revision = first("opened_at").over(full_range_window) + col("within")
    return (
        range_starts.filter(is_changed | (col("inner") > 0))
        .unionByName(compared.filter(col("within") > 0), allowMissingColumns=True)
        .withColumn("revision", revision)
        .filter(is_changed)
        .select(*df.columns, "old", "revision")
    )
