"""Check the reports' physical plans for problems that small datasets would not reveal."""

import re
from collections.abc import Iterator
from itertools import pairwise
from unittest.mock import patch

import pytest

from crestline.catalog import REPORTS
from tests.compare import get_final_plan, get_physical_plan

PLANS = [name for name, report in REPORTS.items() if ".plans." in report.__module__]

# These reports shuffle whole lines or export files, using a key that cannot be heavily skewed.
SHUFFLED_BY = {
    "county_revision_history": "stretch",
    "location_peak_day_by_reader": "file_id",
}


def collect_report_plans(spark, name: str, data_dir: str) -> str:
    """Return the physical plans of a report's checkpointed steps, followed by its own plan."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint_plan(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_cls, "checkpoint", record_checkpoint_plan):
        result_df = REPORTS[name](spark, data_dir)
    return "".join([*plans, get_physical_plan(result_df)])


def iter_scan_to_root_paths(plan: str) -> Iterator[list[str]]:
    """Yield the operators on the path from each file scan to the plan root."""
    operators_by_depth: dict[int, str] = {}
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        operators_by_depth = {
            level: text for level, text in operators_by_depth.items() if level < depth
        } | {depth: operator}
        if "FileScan" in operator:
            yield list(reversed(operators_by_depth.values()))


@pytest.mark.parametrize("name", PLANS)
def test_scans_are_pruned_and_aggregated_before_shuffle(spark, odd_dir, name):
    plan = collect_report_plans(spark, name, odd_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)

    paths = list(iter_scan_to_root_paths(plan))
    assert paths
    for path in paths:
        assert "post_text" not in path[0]
        shuffle_input, shuffle = next(
            pair for pair in pairwise(path) if "Exchange" in pair[1]
        )
        assert "Aggregate(" in shuffle_input or SHUFFLED_BY[name] in shuffle


def test_corrected_peaks_scan_feed_once(spark, sample_dir):
    result_df = REPORTS["province_daily_peak_corrected"](spark, sample_dir)
    assert get_final_plan(result_df).count("FileScan") == 1
