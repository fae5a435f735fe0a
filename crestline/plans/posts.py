"""Reports on post activity by time, location and hashtag.

Null locations form their own group, and duplicate rows are not removed.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    trim,
    trunc,
    when,
    xxhash64,
)

from crestline.functions.dates import (
    day_text,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from crestline.functions.text import normalize_name, tags_of
from crestline.operators.peaks import (
    count_per_group,
    peak_per_group,
    sum_per_group,
    top_per_group,
)
from crestline.operators.series import window_by_day, with_run_number
from crestline.sources import feeds
from crestline.sources.posts import parse_post_times
from crestline.sources.tables import read_table
from crestline.storage import materialize

TOP_HASHTAGS = 5
HEAVY_SHARE = 0.005
HEAVY_ERROR = 0.0005

_QUARTER_SECONDS = 900
_QUARTERS_PER_HOUR = 4
_QUARTERS_PER_BLOCK = 8

# 2**14 registers give a standard error of 0.8%; low-cardinality sketches still stay small.
_AUTHOR_SKETCH_BITS = 14
# Pre-aggregate frequent-item sketches into this many groups to cap the final merge's fan-in.
_SKETCH_GROUPS = 512


def count_daily_posts(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` per location and day."""
    return count_per_group(posts, ["location", "day"], "post_count")


def busiest_periods(counts: DataFrame, period: str = "day") -> DataFrame:
    """Return each location's ``period`` with the highest ``post_count``, the earliest on ties."""
    return peak_per_group(counts, ["location"], period, "post_count")


def with_raw_day(posts: DataFrame) -> DataFrame:
    """Set ``day`` to the text before the first space, so ``2020-7-5`` and ``2020-07-05`` differ."""
    return posts.withColumn("day", day_text(col("posted_at"), " "))


def find_busiest_days_raw(posts: DataFrame) -> DataFrame:
    """Return each location's busiest day, grouping by the raw date string."""
    return busiest_periods(count_daily_posts(with_raw_day(posts))).drop("post_count")


def find_busiest_days_normalized(posts: DataFrame) -> DataFrame:
    """Return each location's busiest day after normalizing location case and whitespace."""
    normalized = count_daily_posts(posts).withColumn(
        "location", normalize_name(col("location"))
    )
    counts = sum_per_group(normalized, ["location", "day"], "post_count")
    all_posts = F.sum("post_count").alias("all_posts")
    peaks = peak_per_group(counts, ["location"], "day", "post_count", also=[all_posts])
    return peaks.withColumnRenamed("post_count", "peak_posts")


def compute_daily_shares(posts: DataFrame) -> DataFrame:
    """Compute post count, distinct authors and share of the daily total per location and day."""
    counts = materialize(
        posts.groupBy("location", "day").agg(
            count("*").alias("post_count"), count_distinct("user_name").alias("authors")
        )
    )
    # Safe to broadcast: there is one row per date, regardless of post volume.
    day_totals = broadcast(
        counts.groupBy("day").agg(F.sum("post_count").alias("day_posts"))
    )
    share = col("post_count") / col("day_posts")
    return counts.join(day_totals, "day").select(
        *counts.columns, share.alias("day_share")
    )


def find_largest_surges(counts: DataFrame) -> DataFrame:
    """Return each location's largest day-over-day increase in posts; missing days count as 0."""
    location_window = window_by_day(["location"])
    is_consecutive = datediff("day", lag("day").over(location_window)) == 1
    surges = counts.withColumn(
        "previous_count",
        when(is_consecutive, lag("post_count").over(location_window)).otherwise(0),
    ).withColumn("increase", col("post_count") - col("previous_count"))
    count_cols = ["post_count", "previous_count"]
    peaks = peak_per_group(surges, ["location"], "day", "increase", carry=count_cols)
    return peaks.select(*surges.columns)


def count_posts_by_sliding_hour(posts: DataFrame) -> DataFrame:
    """Count posts per location in one-hour windows that slide every 15 minutes.

    Each row holds the ``counts`` for a block of eight windows, starting at quarter-hour index
    ``first_quarter``. A post updates one row, or two if it falls early in a block. Spark's sliding
    window would update four and, because most posts are the only one in their hour, keep about
    three times as many state rows.
    """
    quarter = col("quarter")
    block_starts = (
        start - pmod(start, lit(_QUARTERS_PER_BLOCK))
        for start in (quarter, quarter - _QUARTERS_PER_HOUR + 1)
    )
    counts = (
        count_if(
            (quarter - col("first_quarter")).between(
                offset, offset + _QUARTERS_PER_HOUR - 1
            )
        )
        for offset in range(_QUARTERS_PER_BLOCK)
    )
    return (
        posts.withColumn("quarter", time_bucket_index(col("time"), _QUARTER_SECONDS))
        .withColumn("first_quarter", explode(array_distinct(array(*block_starts))))
        .groupBy("location", "first_quarter")
        .agg(array(*counts).alias("counts"))
    )


def find_busiest_hours(blocks: DataFrame) -> DataFrame:
    """Return each location's earliest peak hour from :func:`count_posts_by_sliding_hour` output."""
    post_count = array_max("counts")
    quarter = col("first_quarter") + array_position("counts", post_count) - 1
    # Prune blocks whose posts all fall in the first three quarter-hours before the shuffle. The
    # previous block's last window also covers those posts and starts earlier, so it wins any tie.
    is_candidate = (
        array_max(F.slice("counts", _QUARTERS_PER_HOUR, _QUARTERS_PER_BLOCK)) > 0
    )
    block_peaks = blocks.filter(is_candidate).withColumns(
        {"quarter": quarter, "post_count": post_count}
    )
    window_start = time_bucket_start(col("quarter"), _QUARTER_SECONDS).alias(
        "window_start"
    )
    return busiest_periods(block_peaks, "quarter").select(
        "location", window_start, "post_count"
    )


def sessionize_posts(posts: DataFrame, max_pause: int) -> DataFrame:
    """Group each location's posts into sessions with gaps of at most ``max_pause`` seconds.

    A session window would sort all of a location's posts in one task. Instead, posts are
    pre-aggregated into ``max_pause``-second buckets, which cannot contain a session boundary,
    leaving at most one row per location and bucket.
    """
    buckets = posts.groupBy("location", time_bucket_index(col("time"), max_pause)).agg(
        F.min("time").alias("first_post"),
        F.max("time").alias("last_post"),
        count("*").alias("post_count"),
    )
    return joined_runs(buckets, max_pause)


def joined_runs(runs: DataFrame, max_pause: int) -> DataFrame:
    """Merge each location's sessions that overlap or are at most ``max_pause`` seconds apart."""
    location_window = Window.partitionBy("location").orderBy("first_post")
    max_previous_end = F.max("last_post").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(max_previous_end, col("first_post"))
    return (
        with_run_number(runs, location_window, continues=gap_seconds <= max_pause)
        .groupBy("location", "run")
        .agg(
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.sum("post_count").alias("post_count"),
        )
        .drop("run")
    )


def find_top_hashtags(posts: DataFrame, size: int = TOP_HASHTAGS) -> DataFrame:
    """Return the top ``size`` tags per day, each with the non-null location that used it most."""
    tag_counts = count_per_group(
        posts.withColumn("tag", explode(tags_of(col("hashtags")))),
        ["day", "tag", "location"],
        "uses",
    ).withColumn("located_uses", when(col("location").isNotNull(), col("uses")))
    post_count = F.sum("uses").alias("post_count")
    tags = peak_per_group(
        tag_counts, ["day", "tag"], "location", "located_uses", also=[post_count]
    )
    return top_per_group(tags, ["day"], "tag", "post_count", size).select(
        "day", "standing", "tag", "post_count", col("location").alias("top_location")
    )


def compare_post_and_hospital_peaks(posts: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare each state's peak days for posts and patients, within the posts' date range.

    A post's state is the text after the last comma in its location.
    """
    state = trim(substring_index("location", ",", -1)).alias("state")
    counts = materialize(count_per_group(posts, [state, "day"], "post_count"))
    first_day, last_day = (
        counts.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    post_peaks = peak_per_group(counts, ["state"], "day", "post_count")
    hospital_peaks = peak_per_group(
        patients.filter(col("day").between(first_day, last_day)),
        ["state"],
        "day",
        "patients",
    )
    return (
        post_peaks.withColumnRenamed("day", "post_day")
        .join(hospital_peaks.withColumnRenamed("day", "hospital_day"), "state")
        .withColumn("lag_days", datediff("post_day", "hospital_day"))
    )


def estimate_monthly_authors(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct ``authors`` with HyperLogLog, per location and month."""
    # Hash the names first because the sketch ignores empty strings.
    author_hash = when(col("user_name").isNotNull(), xxhash64("user_name"))
    return posts.groupBy("location", trunc("day", "month").alias("month")).agg(
        count("*").alias("post_count"),
        hll_sketch_estimate(hll_sketch_agg(author_hash, _AUTHOR_SKETCH_BITS)).alias(
            "authors"
        ),
    )


def find_heavy_hitter_locations(
    posts: DataFrame, min_share: float = HEAVY_SHARE, max_error: float = HEAVY_ERROR
) -> DataFrame:
    """Find locations with at least ``min_share`` of located posts, using single-pass sketches.

    Counts are never underestimated, and are overestimated by at most ``max_error * all_posts``.
    No heavy hitter is missed, and the long tail of rare locations is never shuffled.
    """
    max_items_tracked = lit(math.ceil(3 / max_error))
    top_k_sketch = call_function(
        "approx_top_k_accumulate", col("user_location"), max_items_tracked
    )
    sketches = (
        posts.filter(col("user_location").isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(top_k_sketch.alias("top"), count("*").alias("all_posts"))
    )
    # Unlike a global aggregate, grouping by a constant produces no row for empty input.
    combined = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("top"), max_items_tracked).alias(
            "top"
        ),
        F.sum("all_posts").alias("all_posts"),
    )
    max_heavy_hitters = lit(math.ceil(1 / (min_share - max_error)))
    estimates = call_function("approx_top_k_estimate", col("top"), max_heavy_hitters)
    return combined.select(
        inline(estimates).alias("location", "post_count"), "all_posts"
    ).filter(col("post_count") / col("all_posts") >= min_share)


def location_peak_day_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest calendar day and post counts for each normalized location."""
    return find_busiest_days_normalized(_posts(spark, data_dir))


def location_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post count, distinct authors and share of the daily total per location and day."""
    return compute_daily_shares(_posts(spark, data_dir))


def location_post_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the largest day-over-day increase in posts for each location."""
    return find_largest_surges(count_daily_posts(_posts(spark, data_dir)))


def daily_top_hashtags(
    spark: SparkSession, data_dir: str, *, size: int = TOP_HASHTAGS
) -> DataFrame:
    """Return the top hashtags per day (five by default), each with its top location."""
    return find_top_hashtags(_posts(spark, data_dir), size)


def state_post_peak_vs_hospital_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each state's peak posting day and peak hospitalization day."""
    patients = feeds.STATE_PATIENTS.parse(read_table(spark, data_dir, "state_lines"))
    return compare_post_and_hospital_peaks(_posts(spark, data_dir), patients)


def approx_location_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per location and month."""
    return estimate_monthly_authors(_posts(spark, data_dir))


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for locations with at least 0.5% of posts that have a location."""
    return find_heavy_hitter_locations(read_table(spark, data_dir, "posts"))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_post_times(read_table(spark, data_dir, "posts"))
