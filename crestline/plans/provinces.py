"""Reports on the top province by total cases in each region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, min_by, struct, when

from crestline.functions.numbers import null_to_zero
from crestline.operators.peaks import latest_per_key, peak_per_group, top_per_group
from crestline.operators.series import window_by_day, with_run_number
from crestline.sources import feeds
from crestline.sources.tables import read_table

REGION_DAY_KEYS = ["day", "region"]
BATCH_SECONDS = 5


def get_latest_totals(reports: DataFrame) -> DataFrame:
    """Return the latest ``total`` per province and day, even if it is a downward correction."""
    return latest_per_key(reports, [*REGION_DAY_KEYS, "province"], ["total"])


def leading_provinces(totals: DataFrame, *within: str) -> DataFrame:
    """Return the province with the highest total per day, region and ``within`` group."""
    return peak_per_group(totals, [*REGION_DAY_KEYS, *within], "province", "total")


def find_top_two_provinces(totals: DataFrame) -> DataFrame:
    """Return the top two provinces per day and region, with the number ``tied`` for first."""

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("standing") == rank, col(col_name)))

    # Both branches of the union reuse the same shuffle, which the two sides of a join would not.
    top_two = top_per_group(totals, REGION_DAY_KEYS, "province", "total", size=2)
    tie_counts = totals.groupBy(*REGION_DAY_KEYS, "total").agg(
        count("province").alias("sharing")
    )
    return (
        top_two.unionByName(tie_counts, allowMissingColumns=True)
        .groupBy(*REGION_DAY_KEYS)
        .agg(
            value_at_rank(1, "province").alias("province"),
            value_at_rank(1, "total").alias("total"),
            value_at_rank(2, "province").alias("runner_up"),
            value_at_rank(2, "total").alias("runner_up_total"),
            F.max(struct("total", "sharing"))["sharing"].alias("tied"),
        )
    )


def find_leader_streaks(leaders: DataFrame) -> DataFrame:
    """Return each region's streaks with the same leader; reporting gaps do not end a streak."""
    region_window = window_by_day(["region"])
    with_previous_leader = leaders.withColumn(
        "before", lag("province").over(region_window)
    )
    return (
        with_run_number(
            with_previous_leader,
            region_window,
            continues=col("province") == col("before"),
        )
        .groupBy("region", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("province").alias("province"),
            count("*").alias("reported_days"),
            min_by("before", "day").alias("previous_leader"),
        )
        .drop("run")
    )


def reconcile_region_totals(
    province_reports: DataFrame, region_reports: DataFrame
) -> DataFrame:
    """Compare the sum of each region's province totals with its reported regional total."""
    province_sums = (
        get_latest_totals(province_reports)
        .groupBy(*REGION_DAY_KEYS)
        .agg(count("*").alias("provinces"), F.sum("total").alias("province_total"))
    )
    region_totals = latest_per_key(region_reports, REGION_DAY_KEYS, ["region_total"])
    difference = col("region_total") - col("province_total")
    status = (
        when(col("province_total").isNull(), "no_provinces")
        .when(col("region_total").isNull(), "no_region")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return province_sums.join(region_totals, REGION_DAY_KEYS, "full").withColumns(
        {
            "provinces": null_to_zero(col("provinces")),
            "difference": difference,
            "status": status,
        }
    )


def province_daily_peak_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top province, runner-up and tie count per day and region, after corrections."""
    return find_top_two_provinces(_read_totals(spark, data_dir))


def region_leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's streaks as regional leader, with the previous leader."""
    return find_leader_streaks(leading_provinces(_read_totals(spark, data_dir)))


def province_region_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the province stream against the totals in the regional hospital files."""
    return reconcile_region_totals(
        feeds.PROVINCE_SUMMABLE_TOTALS.parse(
            read_table(spark, data_dir, "province_lines")
        ),
        feeds.REGION_TOTALS.parse(read_table(spark, data_dir, "hospital_lines")),
    )


def _read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "province_lines")
    return get_latest_totals(feeds.PROVINCE_TOTALS.parse(lines))
