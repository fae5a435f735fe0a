"""Build a unified table of the latest cumulative cases and deaths from all five line feeds."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crestline.concurrency import meanwhile
from crestline.functions import dates, numbers
from crestline.operators.peaks import latest_per_key
from crestline.operators.rejects import REJECT_COLUMN, reduce_and_split_rejects
from crestline.sinks.documents import write_table
from crestline.sinks.output import OutputLayout
from crestline.sources import feeds
from crestline.sources.layout import Field, Layout
from crestline.sources.lines import (
    assign_line_ids,
    read_delivered_lines,
    read_received_lines,
)
from crestline.sources.location import Source
from crestline.sources.tables import get_table_source
from crestline.storage import fresh_folder

_KEY_COLUMNS = ["feed", "parent", "place", "day"]
_VALUE_COLUMNS = ["cases", "deaths", "line_id"]

_parse_count = partial(numbers.decimal_count, digits=12)


def _build_layout(
    day_field: Field, parent: int | None, place: int, cases: int, deaths: int | None
) -> Layout:
    fields = [replace(day_field, needed_as="date"), Field("place", place)]
    fields.append(Field("cases", cases, _parse_count, "count"))
    if parent is not None:
        fields.append(Field("parent", parent))
    if deaths is not None:
        fields.append(Field("deaths", deaths, _parse_count))
    return Layout(tuple(fields), min_fields=cases + 1)


_PROVINCES = _build_layout(
    Field("day", 1, dates.iso_day), parent=4, place=6, cases=10, deaths=None
)
_WORLD = _build_layout(
    Field("day", 1, dates.month_first_date), parent=3, place=2, cases=5, deaths=6
)

LAYOUTS = {
    "province": replace(_PROVINCES, header=feeds.PROVINCE_HEADER),
    "hospital": _build_layout(
        Field("day", 1, dates.iso_day), parent=2, place=4, cases=15, deaths=14
    ),
    "county": _build_layout(
        Field("day", 0, dates.iso_date), parent=2, place=1, cases=4, deaths=5
    ),
    "state": _build_layout(
        Field("day", 0, dates.compact_date), parent=None, place=1, cases=2, deaths=12
    ),
    "world": replace(feeds.WORLD_DEATHS, fields=_WORLD.fields),
}
_STREAMING_FEEDS = ("province", "state")


def run_case_table(
    spark: SparkSession,
    output: str,
    *,
    province: str,
    hospital: str,
    county: str,
    state: str,
    world: str,
    format: str = "text",
) -> DataFrame:
    """Read the five feed paths and write the latest reported cases and deaths per place and day.

    ``parent`` and ``deaths`` are null for feeds that lack them. Lines without a valid date or case
    count are quarantined with their ``feed``. Each feed is parsed once.
    """
    output_layout = OutputLayout.claim(spark, output, "case-table")
    feed_paths = zip(LAYOUTS, (province, hospital, county, state, world), strict=True)
    validated_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            _read_validated_lines(spark, feed, Source(path, format))
            for feed, path in feed_paths
        ),
    )
    reports_df, rejects_df = reduce_and_split_rejects(
        validated_df,
        lambda df, reject_key: latest_per_key(
            df, [*_KEY_COLUMNS, reject_key], _VALUE_COLUMNS
        ),
    )
    with meanwhile(write_table, rejects_df, output_layout.rejects):
        return write_table(reports_df, output_layout.result)


def case_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cumulative cases and deaths per feed, place and day."""
    feed_paths = {
        feed: get_table_source(data_dir, f"{feed}_lines").path for feed in LAYOUTS
    }
    return run_case_table(spark, fresh_folder(spark), **feed_paths, format="parquet")


def _read_validated_lines(spark: SparkSession, feed: str, source: Source) -> DataFrame:
    reader = read_received_lines if feed in _STREAMING_FEEDS else read_delivered_lines
    numbered_df = assign_line_ids(reader(spark, source))
    lines_df = numbered_df.select(lit(feed).alias("feed"), "line_id", "raw_line")
    field_names = (field.name for field in LAYOUTS[feed].fields)
    return (
        LAYOUTS[feed]
        .mark(lines_df)
        .select("feed", "line_id", *field_names, REJECT_COLUMN)
    )
