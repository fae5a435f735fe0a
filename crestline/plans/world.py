"""Reports on the largest increases in deaths, based on the world feed's cumulative counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, month, trunc

from crestline.functions.dates import is_month_end
from crestline.functions.numbers import safe_ratio
from crestline.operators.peaks import (
    latest_per_key,
    peak_per_group,
    positive_peak_per_group,
    sum_per_group,
)
from crestline.operators.series import pair_adjacent_snapshots, get_month_end_values
from crestline.sources import feeds
from crestline.sources.tables import read_table

# Default country and year for the monthly deaths query.
COUNTRY = "Mainland China"
YEAR = 2020

PROVINCE_KEYS = ["country", "province"]


def prefilter_lines_by_country(lines: DataFrame, country: str) -> DataFrame:
    """Filter out raw lines that cannot match ``country`` before parsing."""
    return lines.filter(col("raw_line").contains(max(country.split('"'), key=len)))


def is_snapshot(country: str, year: int) -> Column:
    """Return a predicate matching month-end reports for ``country`` in ``year``."""
    day = col("day")
    return (col("country") == country) & (F.year(day) == year) & is_month_end(day)


def get_month_end_snapshots(reports: DataFrame, country: str, year: int) -> DataFrame:
    """Return the month-end reports for ``country`` in ``year``, with the ``month`` number."""
    return reports.filter(is_snapshot(country, year)).withColumn("month", month("day"))


def compute_monthly_changes(snapshots: DataFrame) -> DataFrame:
    """Pair each province's snapshots with the previous month's, within a single year."""
    changes = pair_adjacent_snapshots(
        snapshots, ["province"], "month", col("month") + 1, "deaths"
    )
    return changes.filter(col("month") <= 12)


def find_largest_absolute_changes(snapshots: DataFrame) -> DataFrame:
    """Return each month's province with the largest absolute month-over-month change in deaths.

    Decreases count the same as increases. If an adjacent snapshot is missing, the full count is
    used as the change, so the month after a province's last snapshot is assigned all its deaths.
    """
    changes = compute_monthly_changes(snapshots)
    return peak_per_group(changes, ["month"], "province", "absolute_change").select(
        "month", "province", col("absolute_change").cast("int").alias("increase")
    )


def find_largest_signed_increases(snapshots: DataFrame) -> DataFrame:
    """Return the top province by signed change in deaths per snapshot month, after corrections."""
    latest_snapshots = latest_per_key(snapshots, ["province", "month"], ["deaths"])
    increases = (
        compute_monthly_changes(latest_snapshots)
        .filter(col("deaths").isNotNull())
        .withColumn("increase", coalesce("signed_change", "deaths"))
    )
    return peak_per_group(increases, ["month"], "province", "increase")


def compute_month_end_changes(reports: DataFrame) -> DataFrame:
    """Pair each province's month-end deaths with the previous month's, after corrections."""
    snapshots = latest_per_key(
        reports.filter(is_month_end(col("day"))),
        [*PROVINCE_KEYS, trunc("day", "month").alias("month")],
        ["deaths"],
    )
    return pair_adjacent_snapshots(
        snapshots, PROVINCE_KEYS, "month", add_months("month", 1), "deaths"
    )


def compute_monthly_rollup(reports: DataFrame) -> DataFrame:
    """Roll up deaths per month to ``country`` and ``world`` level, with the top contributor."""

    def roll_up(
        df: DataFrame, keys: list[str], member_col: str, level: str
    ) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {member_col: "top_member", "deaths": "top_deaths"}
        )
        total = F.sum("top_deaths").alias("deaths")
        peaks = peak_per_group(renamed, keys, "top_member", "top_deaths", also=[total])
        return peaks.withColumn("level", lit(level))

    provinces = get_month_end_values(reports, PROVINCE_KEYS, "deaths")
    countries = roll_up(provinces, ["country", "month"], "province", "country")
    world = roll_up(
        countries.select("country", "month", "deaths"), ["month"], "country", "world"
    )
    return countries.unionByName(world, allowMissingColumns=True).select(
        "level", "country", "month", "deaths", "top_member", "top_deaths"
    )


def find_fatality_ratio_peaks(reports: DataFrame) -> DataFrame:
    """Return each day's top country by case fatality ratio, or ``""`` if none had deaths."""
    latest_reports = latest_per_key(
        reports, [*PROVINCE_KEYS, "day"], ["deaths", "confirmed"]
    )
    countries = sum_per_group(
        latest_reports.filter(col("confirmed").isNotNull()),
        ["day", "country"],
        "deaths",
        "confirmed",
    ).withColumn("ratio", safe_ratio(col("deaths"), col("confirmed")))
    return positive_peak_per_group(countries, ["day"], "country", "ratio", no_peak="")


def monthly_death_increase_signed(
    spark: SparkSession, data_dir: str, *, country: str = COUNTRY, year: int = YEAR
) -> DataFrame:
    """Return the top province in ``country`` by signed change in deaths per month of ``year``."""
    lines = prefilter_lines_by_country(
        read_table(spark, data_dir, "world_lines"), country
    )
    snapshots = get_month_end_snapshots(feeds.WORLD_DEATHS.parse(lines), country, year)
    return find_largest_signed_increases(snapshots)


def month_end_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in month-end deaths for all countries and years."""
    return compute_month_end_changes(
        feeds.WORLD_DEATHS.parse(read_table(spark, data_dir, "world_lines"))
    )


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative deaths per month by country and worldwide, with the top contributor."""
    return compute_monthly_rollup(
        feeds.WORLD_DEATHS.parse(read_table(spark, data_dir, "world_lines"))
    )


def daily_fatality_ratio_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the highest ratio of deaths to confirmed cases for each day."""
    return find_fatality_ratio_peaks(
        feeds.WORLD_CASES.parse(read_table(spark, data_dir, "world_lines"))
    )
