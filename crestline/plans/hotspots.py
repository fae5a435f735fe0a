"""Spatial hotspots: provinces with more new cases than each of their nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from crestline.operators.neighbours import COORDINATE_COLUMNS, find_nearest_places
from crestline.operators.peaks import latest_per_key, max_per_group
from crestline.operators.series import get_month_end_values, diff_from_previous
from crestline.sources import feeds
from crestline.sources.tables import read_table
from crestline.storage import materialize

NUM_NEIGHBOURS = 5

_PLACE_KEYS = ["region", "province"]


def find_monthly_hotspots(
    reports: DataFrame, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Compute monthly ``new_cases`` per province and flag increases above ``neighbour_peak``.

    Coordinates come from each province's latest report. Neighbours may belong to any region.
    """
    month_end_values = materialize(
        get_month_end_values(reports, _PLACE_KEYS, "total", *COORDINATE_COLUMNS)
    )
    locations = materialize(
        latest_per_key(month_end_values, _PLACE_KEYS, COORDINATE_COLUMNS, order="month")
    )
    window = Window.partitionBy(*_PLACE_KEYS).orderBy("month")
    monthly_cases = month_end_values.select(
        *_PLACE_KEYS, "month", diff_from_previous("total", window).alias("new_cases")
    )

    neighbour_cases = find_nearest_places(locations, _PLACE_KEYS, neighbours).join(
        monthly_cases, _PLACE_KEYS
    )
    peaks = materialize(
        max_per_group(
            neighbour_cases,
            [*COORDINATE_COLUMNS, "month"],
            "new_cases",
            "neighbour_peak",
        )
    )
    is_hotspot = col("new_cases") > greatest("neighbour_peak", lit(0))
    return (
        monthly_cases.join(locations, _PLACE_KEYS)
        .join(peaks, [*COORDINATE_COLUMNS, "month"], "left")
        .select(*monthly_cases.columns, "neighbour_peak", is_hotspot.alias("hotspot"))
    )


def province_neighbour_hotspots(
    spark: SparkSession, data_dir: str, *, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Flag provinces with more monthly new cases than each of their nearest neighbours."""
    reports = feeds.PROVINCE_POSITIONS.parse(
        read_table(spark, data_dir, "province_lines")
    )
    has_valid_coordinates = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    return find_monthly_hotspots(reports.filter(has_valid_coordinates), neighbours)
