"""Peak intensive care (ICU) load by region and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    flatten,
    greatest,
    lag,
    lit,
    split,
    transform,
)

from crestline.functions.fields import split_fields
from crestline.functions.numbers import parse_number, safe_ratio, strip_percent
from crestline.functions.text import escape, unescape
from crestline.operators.peaks import latest_per_key, positive_peak_per_group
from crestline.operators.series import window_by_day
from crestline.sinks.text import format_key_value_line
from crestline.sources import feeds
from crestline.sources.layout import Field, Layout
from crestline.sources.tables import read_table


def _parse_result_ratio(text: Column) -> Column:
    return parse_number(strip_percent(text), r"[0-9]+(\.[0-9]+)?(E-?[0-9]+)?", "float")


RESULT_LINES = Layout(
    (
        Field("day", 0, unescape),
        Field("region", 1, unescape),
        Field("ratio", 2, _parse_result_ratio, "count"),
    ),
    min_fields=3,
    max_fields=3,
    split=lambda line: flatten(transform(split(line, "\t", 2), split_fields)),
)


def format_result_line(reversible: bool = False) -> Column:
    """Format a peak as ``day TAB region,ratio``.

    By default, only line breaks and tabs in the day, and line breaks in the region, are escaped,
    since the format cannot hold them. ``reversible`` also escapes backslashes, so that names that
    look like escape sequences round-trip through ``RESULT_LINES``.
    """
    day, region = col("day"), col("region")
    if reversible:
        return format_key_value_line([escape(day)], [escape(region), col("ratio")])
    return format_key_value_line(
        [escape(day, "\t\n\r")], [escape(region, "\n\r"), col("ratio")]
    )


def with_icu_ratio(reports: DataFrame) -> DataFrame:
    """Add ``ratio``: the fraction of hospitalized patients in the ICU, as a 32-bit float."""
    return reports.withColumn(
        "ratio", safe_ratio(col("icu"), col("hospitalized"), "float")
    )


def find_icu_ratio_peaks(
    ratios: DataFrame, *within: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return the region with the highest ``ratio``, grouped by day and the ``within`` columns.

    The region is an empty string on days with no ICU patients.
    """
    group_keys = ["day", *within]
    return positive_peak_per_group(
        ratios, group_keys, "region", "ratio", no_peak="", also=also
    )


def icu_peaks(
    reports: DataFrame, *within: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ICU ratios from hospital reports and apply :func:`find_icu_ratio_peaks`."""
    return find_icu_ratio_peaks(with_icu_ratio(reports), *within, also=also)


def merged_peaks(peaks: DataFrame, *within: str) -> DataFrame:
    """Merge peaks from separate runs into one per day, counting input rows in ``merged_lines``."""
    return find_icu_ratio_peaks(peaks, *within, also=[count("*").alias("merged_lines")])


def corrected_loads(reports: DataFrame, *within: str) -> DataFrame:
    """Return the latest patient counts per region and day, with their source ``line_id``."""
    return latest_per_key(
        reports, ["day", "region", *within], ["icu", "hospitalized", "line_id"]
    )


def find_record_high_days(loads: DataFrame) -> DataFrame:
    """Find the days on which a region's ICU patient count exceeded its previous maximum."""
    window = window_by_day(["region"])
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        loads.select("region", "day", "icu")
        .withColumn(
            "previous_record", greatest(F.max("icu").over(preceding_window), lit(0))
        )
        .filter(col("icu") > col("previous_record"))
        .withColumn("days_since", datediff("day", lag("day").over(window)))
    )


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hospital reports and deduplicate them with :func:`corrected_loads`."""
    lines = read_table(spark, data_dir, "hospital_lines")
    return corrected_loads(feeds.HOSPITAL_LOADS.parse(lines))


def region_icu_record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each region's ICU load reached a record high."""
    return find_record_high_days(read_loads(spark, data_dir))
