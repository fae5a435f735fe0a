"""Test the busiest one-hour sliding window at aggregation block boundaries."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations_with_replacement
from unittest.mock import patch

from crestline.plans import posts
from tests.compare import assert_rows_equal


def quarter_hour_to_datetime(slot):
    return datetime(1970, 1, 1) + timedelta(minutes=15 * slot)


def compute_busiest_hours(spark, slots_by_location):
    rows = [
        (location, quarter_hour_to_datetime(slot))
        for location, slots in slots_by_location.items()
        for slot in slots
    ]
    posts_df = spark.createDataFrame(rows, "location string, time timestamp_ntz")
    return posts.find_busiest_hours(posts.count_posts_by_sliding_hour(posts_df))


def test_selects_earliest_busiest_hour_for_any_three_post_times(spark):
    slots_by_location = {
        str(slots): slots for slots in combinations_with_replacement(range(-5, 12), 3)
    }
    slots_by_location |= {None: (0, 0, 2), "": (1,)}
    expected = []
    for location, slots in slots_by_location.items():
        window_counts = Counter(slot - offset for slot in slots for offset in range(4))
        start = max(sorted(window_counts), key=window_counts.get)
        expected.append(
            (location, quarter_hour_to_datetime(start), window_counts[start])
        )
    assert_rows_equal(compute_busiest_hours(spark, slots_by_location), expected)


def test_single_post_in_two_blocks_is_ranked_once(spark):
    with patch.object(
        posts, "busiest_periods", wraps=posts.busiest_periods
    ) as ranking_spy:
        compute_busiest_hours(spark, {str(slot): [slot] for slot in range(8)})
    assert ranking_spy.call_args.args[0].count() == 8


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(compute_busiest_hours(spark, {}), [])
