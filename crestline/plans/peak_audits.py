"""Data quality audits for the main peak queries.

A peak can be an artifact of processing rather than a real trend: it may result from tie-breaking,
batch boundaries, a missing month, the choice of CSV reader, or a county's reporting backlog.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from crestline.functions.dates import interval_start
from crestline.operators.peaks import (
    count_per_group,
    max_per_group,
    peak_struct,
    peak_per_group,
    sum_per_group,
)
from crestline.operators.series import window_by_day
from crestline.plans import counties, hospitals, posts, provinces, states, world
from crestline.plans.counties import PLACE_COLUMNS
from crestline.plans.provinces import REGION_DAY_KEYS
from crestline.sources import feeds
from crestline.sources.layout import Layout
from crestline.sources.posts import (
    parse_export_records,
    parse_posts_linewise,
    read_exports,
    get_valid_posts,
    parse_post_times,
)
from crestline.sources.tables import read_table, get_table_source

BACKLOG_RADIUS_DAYS = 7
BACKLOG_FACTOR = 10
BACKLOG_MIN_CASES = 50


def summarize_ties(
    question: str, scores: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Return a one-row summary of tied peaks. ``scores`` must have one row per candidate."""
    winner_counts = (
        count_per_group(scores, [*keys, measure], "rivals")
        .groupBy(*keys)
        .agg(max_by("rivals", measure).alias("winners"))
    )
    return winner_counts.groupBy(lit(question).alias("question")).agg(
        count("*").alias("peaks"),
        count_if(col("winners") > 1).alias("tied_peaks"),
        F.max("winners").alias("widest_tie"),
    )


def find_batch_conflicts(batch_peaks: DataFrame) -> DataFrame:
    """Return the overall top province for each day and region where batches disagree on it."""
    candidates = batch_peaks.groupBy(*REGION_DAY_KEYS, "province").agg(
        F.max("total").alias("total"), count("*").alias("agreeing_batches")
    )
    count_aggs = [
        F.sum("agreeing_batches").alias("batches"),
        count("*").alias("named_provinces"),
    ]
    leaders = peak_per_group(
        candidates,
        REGION_DAY_KEYS,
        "province",
        "total",
        carry=["agreeing_batches"],
        also=count_aggs,
    )
    return leaders.filter(col("named_provinces") > 1)


def classify_largest_changes(snapshots: DataFrame) -> DataFrame:
    """Return each month's largest absolute change, with both snapshot values and its ``kind``.

    Only ``rise`` is a true increase. The other kinds are ``fall``, ``no_change``, and
    ``no_previous`` or ``no_current``, where a missing snapshot makes the full count the change.
    """
    kind = (
        when(col("deaths").isNull(), "no_current")
        .when(col("previous_deaths").isNull(), "no_previous")
        .when(col("signed_change") > 0, "rise")
        .when(col("signed_change") < 0, "fall")
        .otherwise("no_change")
    )
    changes = world.compute_monthly_changes(snapshots).withColumn("kind", kind)
    audit_cols = ["deaths", "previous_deaths", "kind"]
    return peak_per_group(
        changes, ["month"], "province", "absolute_change", carry=audit_cols
    )


def compare_peak_days_by_reader(exports: DataFrame) -> DataFrame:
    """Compare the strict and linewise CSV readers on peak day and valid post count per location."""
    posts_by_reader = {
        "strict": get_valid_posts(parse_export_records(exports)),
        "linewise": parse_posts_linewise(exports),
    }
    strict, linewise = (
        posts.with_raw_day(parse_post_times(df)).select(
            "location", "day", lit(name).alias("reader")
        )
        for name, df in posts_by_reader.items()
    )
    counts = (
        strict.unionByName(linewise)
        .groupBy("location", "day")
        .agg(
            *(
                F.sum(when(col("reader") == name, 1)).alias(name)
                for name in posts_by_reader
            )
        )
    )
    return (
        counts.groupBy("location")
        .agg(
            *(
                peak_struct(counts, "day", name)["day"].alias(f"{name}_day")
                for name in posts_by_reader
            ),
            *(
                zeroifnull(F.sum(name)).alias(f"{name}_posts")
                for name in posts_by_reader
            ),
        )
        .withColumn("agree", col("strict_day").eqNullSafe(col("linewise_day")))
    )


def detect_backlog_days(
    daily_cases: DataFrame,
    radius_days: int = BACKLOG_RADIUS_DAYS,
    factor: int = BACKLOG_FACTOR,
    min_cases: int = BACKLOG_MIN_CASES,
) -> DataFrame:
    """Return reports whose new cases exceed ``factor`` times the expected count.

    The expected count is the daily rate of the place's other reports within ``radius_days``, with
    decreases clamped to 0, times the number of days the report covers. Catching up after a
    reporting gap is therefore not flagged. ``month_cases`` gives the monthly total for comparison.
    """
    rolling_window = window_by_day(PLACE_COLUMNS).rangeBetween(
        -radius_days, radius_days
    )
    month_window = Window.partitionBy(*PLACE_COLUMNS, trunc("day", "month"))
    increase = greatest("new_cases", lit(0))
    days_covered = col("days_since")
    other_cases = col("other_cases")
    other_days = col("other_days")
    return (
        daily_cases.withColumns(
            {
                "other_cases": F.sum(increase).over(rolling_window) - increase,
                "other_days": F.sum(days_covered).over(rolling_window) - days_covered,
                "month_cases": F.sum("new_cases").over(month_window),
            }
        )
        .filter(
            (increase >= min_cases)
            & (increase * other_days > factor * other_cases * days_covered)
        )
        .withColumn("expected_cases", other_cases * days_covered / other_days)
        .select(*PLACE_COLUMNS, "day", "new_cases", "expected_cases", "month_cases")
    )


def peak_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peaks in each main query that are decided by a tie-break on name or date.

    The two streaming queries are evaluated per batch, matching their jobs.
    """

    def read_parsed(layout: Layout, table: str) -> DataFrame:
        return layout.parse(read_table(spark, data_dir, table))

    def read_batched(layout: Layout, table: str, seconds: int) -> DataFrame:
        batch_start = interval_start(col("received_at"), seconds)
        return read_parsed(layout, table).withColumn("batch_start", batch_start)

    totals = read_batched(
        feeds.PROVINCES_RAW, "province_lines", provinces.BATCH_SECONDS
    )
    patients = read_batched(feeds.STATES_RAW, "state_lines", states.BATCH_SECONDS)
    state_deltas = states.with_monthly_deltas(
        states.compute_monthly_sums(patients, "batch_start"), "batch_start"
    )
    batch_day_keys = ["batch_start", *REGION_DAY_KEYS]
    icu_ratios = hospitals.with_icu_ratio(
        read_parsed(feeds.HOSPITALS_RAW, "hospital_lines")
    )
    county_counts = read_parsed(feeds.COUNTIES_RAW, "county_lines")
    dated_posts = posts.with_raw_day(
        parse_post_times(read_table(spark, data_dir, "posts"))
    )
    max_totals = max_per_group(totals, [*batch_day_keys, "province"], "total", "total")
    death_changes = world.compute_monthly_changes(
        _read_snapshots(spark, data_dir, world.COUNTRY, world.YEAR)
    )
    max_icu_ratios = max_per_group(
        icu_ratios, ["day", "region"], "ratio", "ratio"
    ).filter("ratio > 0")
    county_sums = sum_per_group(county_counts, ["county", "month"], "count").filter(
        "count > 0"
    )
    summaries = [
        summarize_ties("province_total", max_totals, batch_day_keys, "total"),
        summarize_ties("death_increase", death_changes, ["month"], "absolute_change"),
        summarize_ties("icu_share", max_icu_ratios, ["day"], "ratio"),
        summarize_ties("county_month", county_sums, ["county"], "count"),
        summarize_ties(
            "location_day",
            posts.count_daily_posts(dated_posts),
            ["location"],
            "post_count",
        ),
        summarize_ties(
            "state_increase", state_deltas, ["batch_start", "state"], "increase_across"
        ),
    ]
    return reduce(lambda acc, summary: acc.unionByName(summary), summaries)


def province_batch_conflicts(
    spark: SparkSession, data_dir: str, *, seconds: int = provinces.BATCH_SECONDS
) -> DataFrame:
    """Return the days and regions with conflicting per-batch province documents."""
    reports = feeds.PROVINCES_RAW.parse(read_table(spark, data_dir, "province_lines"))
    batch_start = interval_start(col("received_at"), seconds)
    batched = reports.withColumn("batch_start", batch_start)
    return find_batch_conflicts(provinces.leading_provinces(batched, "batch_start"))


def death_increase_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = world.COUNTRY,
    year: int = world.YEAR,
) -> DataFrame:
    """Classify the deaths job's monthly results as a rise, fall, no change or missing snapshot."""
    return classify_largest_changes(_read_snapshots(spark, data_dir, country, year))


def location_peak_day_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the posts query on the raw exports with both CSV readers and compare the results."""
    return compare_peak_days_by_reader(
        read_exports(spark, get_table_source(data_dir, "post_files"))
    )


def county_backlog_days(
    spark: SparkSession, data_dir: str, *, factor: int = BACKLOG_FACTOR
) -> DataFrame:
    """Return county reports that look like backlog dumps, which can cause a false peak month."""
    return detect_backlog_days(
        counties.county_daily_new_cases(spark, data_dir), factor=factor
    )


def _read_snapshots(
    spark: SparkSession, data_dir: str, country: str, year: int
) -> DataFrame:
    lines = world.prefilter_lines_by_country(
        read_table(spark, data_dir, "world_lines"), country
    )
    return world.get_month_end_snapshots(feeds.WORLD_RAW.parse(lines), country, year)
