"""Test nearest-neighbour search against brute-force pairwise distances."""

import math
import random

import pytest

from crestline.operators.neighbours import EARTH_RADIUS_METRES, find_nearest_places
from tests.compare import assert_rows_equal


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (a, b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    half_chord = math.sqrt(min(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1))
    return round(2 * EARTH_RADIUS_METRES * math.asin(half_chord))


def generate_positions():
    """Generate global coordinates, including the poles, the date line and sub-metre clusters."""
    rng = random.Random(1)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    positions += [(90.0, 0.0), (90.0, 77.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    for stddev in (1, 1e-3, 1e-5, 1e-7):
        positions += [
            (45 + rng.gauss(0, stddev), 9 + rng.gauss(0, stddev)) for _ in range(40)
        ]
    return positions + [(10.0, 10.0)] * 30


@pytest.mark.parametrize(
    "positions", [generate_positions(), [(0.0, 0.0), (0.0, 180.0)]]
)
def test_finds_five_nearest_places_at_nonzero_distance(spark, positions):
    rows = [(name, *position) for name, position in enumerate(positions)]
    places_df = spark.createDataFrame(
        rows, "name int, latitude double, longitude double"
    )
    expected = []
    for origin in set(positions):
        neighbours = sorted(
            (haversine_metres(origin, position), name)
            for name, position in enumerate(positions)
        )
        expected += [
            (*origin, *neighbour) for neighbour in neighbours if neighbour[0] > 0
        ][:5]
    assert_rows_equal(find_nearest_places(places_df, ["name"], 5), expected)
