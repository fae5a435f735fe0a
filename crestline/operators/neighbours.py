"""Exact k-nearest-neighbour search on the globe, without a cross join.

Space is divided into a 3D grid whose cell size doubles at each level. The smallest cell around a
position that contains enough other positions bounds the distance to its k-th neighbour, so all its
neighbours lie in the 27 surrounding cells one level up. Dense areas are thus searched with small
cells and sparse areas with large ones, and the poles and the date line need no special handling.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    collect_list,
    cos,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from crestline.storage import materialize

EARTH_RADIUS_METRES = 6_371_000
COORDINATE_COLUMNS = ["latitude", "longitude"]

# A grid cell is a cube with an edge of 2 ** level metres. At the last level, one covers the globe.
_FIRST_LEVEL, _LAST_LEVEL = 2, 24
# Positions whose distance rounds to 0 are not neighbours. They span at most this many 1 m cells.
_NUM_INNER_CELLS = 8


def find_nearest_places(
    places: DataFrame, name_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the ``name_cols`` of the ``k`` nearest ``places`` to each distinct coordinate pair.

    Distances are great-circle distances in whole ``metres``. Places at distance 0 are excluded, and
    ties are broken by ascending name. Materialize ``places`` first; it is read more than once.
    """
    positions = materialize(
        _top_n_per_position(
            places.select(*COORDINATE_COLUMNS, *name_cols), name_cols, k
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(collect_list(struct(*name_cols)).alias("places"))
        .withColumns(_metre_grid_cell())
    )
    levels = explode(sequence(lit(_FIRST_LEVEL + 1), lit(_LAST_LEVEL + 1)))
    grid_index = positions.withColumn("level", levels).select(
        _grid_cell_at_offset().alias("cube"),
        struct(*COORDINATE_COLUMNS).alias("other"),
        "places",
    )
    search_cells = array(
        *(_grid_cell_at_offset(*offset) for offset in product((-1, 0, 1), repeat=3))
    )
    query_points = positions.join(_compute_search_levels(positions, k), ["x", "y", "z"])
    candidates = (
        query_points.select(*COORDINATE_COLUMNS, explode(search_cells).alias("cube"))
        .join(grid_index, "cube")
        .select(
            *COORDINATE_COLUMNS,
            _haversine_metres(col("other")).alias("metres"),
            inline("places"),
        )
        .filter(col("metres") > 0)
    )
    return _top_n_per_position(candidates, ["metres", *name_cols], k)


def _top_n_per_position(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows per position. Spark limits each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*COORDINATE_COLUMNS).orderBy(*order)
    )
    return (
        df.withColumn("standing", row_number)
        .filter(col("standing") <= n)
        .drop("standing")
    )


def _compute_search_levels(positions: DataFrame, k: int) -> DataFrame:
    """For each occupied 1 m cell, find a level whose cell size exceeds the k-NN distance."""
    levels = explode(sequence(lit(_FIRST_LEVEL), lit(_LAST_LEVEL)))
    cells = positions.select("x", "y", "z").distinct().withColumn("level", levels)
    cells = cells.withColumn("cube", _grid_cell_at_offset())
    is_eligible = (col("count") >= k + _NUM_INNER_CELLS) | (
        col("cube.level") == _LAST_LEVEL
    )
    eligible_cells = materialize(cells.groupBy("cube").count().filter(is_eligible))
    search_level = (F.min("level") + 1).alias("level")
    return (
        cells.join(eligible_cells, "cube", "semi")
        .groupBy("x", "y", "z")
        .agg(search_level)
    )


def _metre_grid_cell() -> dict[str, Column]:
    lat = radians("latitude")
    lon = radians("longitude")
    axes = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return {
        name: ((axis + 1) * EARTH_RADIUS_METRES).cast("int")
        for name, axis in axes.items()
    }


def _grid_cell_at_offset(dx: int = 0, dy: int = 0, dz: int = 0) -> Column:
    """Return the row's grid cell at ``level``, shifted by the given number of cells per axis."""
    offsets = {"x": dx, "y": dy, "z": dz}
    shifted = (
        f"shiftright({axis}, level) + {offset} AS {axis}"
        for axis, offset in offsets.items()
    )
    return expr(f"struct(level, {', '.join(shifted)})")


def _haversine_metres(other: Column) -> Column:
    def haversine(name: str) -> Column:
        return F.pow(sin(radians(other[name] - col(name)) / 2), 2)

    cos_lat_product = cos(radians("latitude")) * cos(radians(other["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return floor(2 * EARTH_RADIUS_METRES * asin(least(half_chord, lit(1))) + 0.5)
