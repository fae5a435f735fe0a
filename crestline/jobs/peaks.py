"""Core batch jobs that read delimited files and write documents or key-value text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit

from crestline.jobs.common import OnError, run_on_table, screened
from crestline.operators.ordering import with_global_row_number
from crestline.operators.peaks import max_per_group
from crestline.plans import counties, hospitals, posts, world
from crestline.sinks.document_store import DocumentStore
from crestline.sinks.documents import write_documents
from crestline.sinks.output import OutputLayout
from crestline.sinks.text import format_key_value_line, write_text
from crestline.sources import feeds
from crestline.sources.lines import assign_line_ids, read_delivered_lines
from crestline.sources.location import Source
from crestline.sources.posts import read_posts, parse_post_times


def run_death_increase(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    country: str = world.COUNTRY,
    year: int = world.YEAR,
    on_error: OnError = "quarantine",
    store: DocumentStore | None = None,
) -> DataFrame:
    """Write one document per month for a country's province with the largest change in deaths."""

    def get_month_end_snapshots(reports: DataFrame, reject_column: str) -> DataFrame:
        snapshots_and_rejects = reports.filter(
            world.is_snapshot(country, year) | col(reject_column).isNotNull()
        )
        month = F.month("day").alias("month")
        return max_per_group(
            snapshots_and_rejects,
            ["province", month, reject_column],
            "deaths",
            "deaths",
        )

    layout = OutputLayout.claim(spark, output, "death-increase")
    lines = read_delivered_lines(spark, source)
    with screened(
        lines, feeds.WORLD_RAW, layout, on_error, get_month_end_snapshots
    ) as snapshots:
        documents = write_documents(
            world.find_largest_absolute_changes(snapshots), layout.result
        )
    if store:
        store.put(documents, key=[lit(country), lit(year), "month"])
    return documents


def run_icu_share(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write the region with the highest ICU ratio per day as text to a new directory."""
    layout = OutputLayout.create(spark, output)
    lines = read_delivered_lines(spark, source)
    with screened(
        lines, feeds.HOSPITALS_RAW, layout, on_error, hospitals.icu_peaks
    ) as peaks:
        write_text(peaks, layout.result, hospitals.format_result_line(), order=["day"])
    return peaks


def run_icu_by_file(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write daily ICU peaks per input file as text to a new directory, for merging later."""

    def get_peaks_per_file(reports: DataFrame, reject_column: str) -> DataFrame:
        return hospitals.icu_peaks(reports, "file_name", reject_column)

    layout = OutputLayout.create(spark, output)
    lines = read_delivered_lines(spark, source)
    with screened(
        lines, feeds.HOSPITALS_RAW, layout, on_error, get_peaks_per_file
    ) as peaks:
        write_text(peaks, layout.result, hospitals.format_result_line(reversible=True))
    return peaks


def run_icu_merge(
    spark: SparkSession, source: Source, output: str, *, on_error: OnError = "fail"
) -> DataFrame:
    """Merge the text output of several ICU runs into a single result in a new directory."""
    layout = OutputLayout.create(spark, output)
    lines = read_delivered_lines(spark, source)
    line_layout = hospitals.RESULT_LINES
    with screened(
        lines, line_layout, layout, on_error, hospitals.merged_peaks
    ) as peaks:
        write_text(peaks, layout.result, hospitals.format_result_line(), order=["day"])
    return peaks


def run_county_month(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write each county's peak month, by the sum of the last field, as text to a new directory."""
    layout = OutputLayout.create(spark, output)
    lines = read_delivered_lines(spark, source)
    output_line = format_key_value_line([col("county")], [col("month")])
    with screened(
        lines, feeds.COUNTIES_RAW, layout, on_error, counties.peak_months
    ) as peaks:
        write_text(peaks, layout.result, output_line, order=["county"])
    return peaks


def run_county_export(
    spark: SparkSession, source: Source, output: str, *, on_error: OnError = "drop"
) -> DataFrame:
    """Write new cases per county and month as globally sorted text to a new directory."""
    layout = OutputLayout.create(spark, output)
    lines = assign_line_ids(read_delivered_lines(spark, source))
    output_line = format_key_value_line(
        [col("state"), col("county")],
        [date_format("month", "yyyy-MM"), col("new_cases")],
    )
    with screened(lines, feeds.COUNTY_CASES, layout, on_error) as reports:
        monthly_cases = counties.aggregate_new_cases(reports, "month")
        numbered = with_global_row_number(
            monthly_cases, [*counties.PLACE_COLUMNS, "month"], "line_number"
        )
        write_text(numbered, layout.result, output_line)
    return numbered.select("line_number", output_line.alias("text_line"))


def run_location_day(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    store: DocumentStore | None = None,
) -> DataFrame:
    """Write one document per user location for the day with the most posts."""
    peaks = posts.find_busiest_days_raw(parse_post_times(read_posts(spark, source)))
    documents = write_documents(
        peaks, OutputLayout.claim(spark, output, "location-day").result
    )
    if store:
        store.put(documents, key=["location"])
    return documents


def monthly_death_increase_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of 2020, the Mainland China province whose cumulative deaths changed most."""
    return run_on_table(run_death_increase, spark, data_dir, "world_lines")


def daily_icu_share_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region with the highest ratio of ICU to hospitalized patients for each day."""
    return run_on_table(run_icu_share, spark, data_dir, "hospital_lines")


def county_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the largest sum of the last input field for each county name."""
    return run_on_table(run_county_month, spark, data_dir, "county_lines")


def county_month_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the text export of new cases per county and month."""
    return run_on_table(run_county_export, spark, data_dir, "county_lines")


def location_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day with the most posts for each user location."""
    return run_on_table(run_location_day, spark, data_dir, "posts")
