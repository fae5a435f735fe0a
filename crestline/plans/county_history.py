"""County reporting history: revisions, reporting gaps and name or code changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from crestline.operators.components import component_roots
from crestline.operators.revisions import find_revisions, with_line_range
from crestline.operators.series import window_by_day
from crestline.operators.skew import with_group_total
from crestline.plans.counties import PLACE_COLUMNS, build_daily_series, read_reports
from crestline.sources import feeds
from crestline.sources.tables import read_table
from crestline.storage import materialize

FORWARD_FILL_DAYS = 14


def find_report_revisions(lines: DataFrame) -> DataFrame:
    """Find lines that revise the cases or deaths already reported for the same county and day."""
    reports = feeds.COUNTY_REPORTS.parse(with_line_range(lines)).select(
        "line_id", "stretch", "delivered_on", *PLACE_COLUMNS, "day", "cases", "deaths"
    )
    return find_revisions(reports, [*PLACE_COLUMNS, "day"], ["cases", "deaths"]).select(
        "line_id",
        *PLACE_COLUMNS,
        "day",
        col("revision").cast("int"),
        "delivered_on",
        col("old.cases").alias("old_cases"),
        "cases",
        col("old.deaths").alias("old_deaths"),
        "deaths",
    )


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find date ranges with no reports, from each county's first report to the feed's last day."""
    gap_candidates = materialize(
        reports.select(*PLACE_COLUMNS, "day")
        .distinct()
        .withColumn("resumed", lead("day").over(window_by_day(PLACE_COLUMNS)))
        .filter(col("resumed").isNull() | (datediff("resumed", "day") > 1))
    )
    feed_end = gap_candidates.agg(F.max("day")).scalar()
    gap_start = col("first_missing")
    gap_end = col("last_missing")
    return (
        gap_candidates.withColumns(
            {
                "first_missing": date_add("day", 1),
                "last_missing": coalesce(date_sub("resumed", 1), feed_end),
            }
        )
        .filter(gap_start <= gap_end)
        .select(
            *PLACE_COLUMNS,
            gap_start,
            gap_end,
            (datediff(gap_end, gap_start) + 1).alias("missed_days"),
            (last_day(gap_start) <= gap_end).alias("hides_month_end"),
            col("resumed").isNull().alias("still_open"),
        )
    )


def compute_filled_state_totals(
    series: DataFrame, carry_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Sum cases per state and day, forward-filling county reports for up to ``carry_days``."""
    gap_days = datediff(lead("day").over(window_by_day(PLACE_COLUMNS)), "day") - 1
    totals = materialize(
        series.withColumn("stands_for", least(gap_days, lit(carry_days)))
        .withColumn("age", explode(sequence(lit(0), "stands_for")))
        .groupBy("state", date_add("day", "age").alias("day"))
        .agg(
            F.sum("cases").alias("cases"),
            count("*").alias("counties"),
            count_if(col("age") > 0).alias("carried"),
        )
    )
    feed_end = (
        totals.filter(col("carried") < col("counties")).agg(F.max("day")).scalar()
    )
    return totals.filter(col("day") <= feed_end)


def group_places_by_shared_code(reports: DataFrame) -> DataFrame:
    """Group named places into connected components linked by a shared county ``code``.

    Each place is linked only to the place that sorts first for each of its codes, so the edge
    count is linear rather than quadratic in the number of places sharing a code.
    """
    place_codes = materialize(
        reports.filter(col("county") != "")
        .select(*PLACE_COLUMNS, "code")
        .distinct()
        .select(struct(*PLACE_COLUMNS).alias("node"), "code")
    )
    non_empty_codes = place_codes.filter(col("code") != "")
    roots = component_roots(
        with_group_total(non_empty_codes, ["code"], F.min, col("node"), "other")
    )
    places = (
        place_codes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return with_group_total(places, ["root"], F.sum, lit(1), "members").select(
        "node.state",
        "node.county",
        col("root.state").alias("group_state"),
        col("root.county").alias("group_county"),
        "members",
    )


def county_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of a published county report, with old and new values."""
    return find_report_revisions(read_table(spark, data_dir, "county_lines"))


def county_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's gaps in valid reports, flagging those that include a month end."""
    return find_reporting_gaps(read_reports(spark, data_dir))


def state_daily_cases_filled(
    spark: SparkSession, data_dir: str, *, carry_days: int = FORWARD_FILL_DAYS
) -> DataFrame:
    """Return daily state totals, forward-filling missing county counts for up to ``carry_days``."""
    return compute_filled_state_totals(
        build_daily_series(read_reports(spark, data_dir)), carry_days
    )


def county_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use shared codes to link county series split by renames, code changes or misspellings."""
    return group_places_by_shared_code(
        read_reports(spark, data_dir, feeds.COUNTY_CODES)
    )
