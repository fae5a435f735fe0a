"""DuckDB reference queries for the final output of the state streaming jobs."""

from crestline.plans.states_sql import STATE_MONTH_INCREASES
from crestline.sources.feeds_sql import (
    STATE_LINES,
    STATES_RAW,
    parse_padded_count,
    split,
)

_BATCH_START = "date_trunc('second', received_at) AS batch_start"

BATCH_STEPS = f"""(
    SELECT *, coalesce(total - lag(total) OVER in_batch, 0) AS step
    FROM (
        SELECT {_BATCH_START}, state, month, sum(hospitalized)::BIGINT AS total
        FROM {STATES_RAW} GROUP BY ALL)
    WINDOW in_batch AS (PARTITION BY batch_start ORDER BY state, month))"""

STATE_PEAK_INCREASE_STREAM = f"""
SELECT batch_start, state, max(step) AS monthly_increase FROM {BATCH_STEPS} GROUP BY ALL
"""

RUNNING_STATE_INCREASE = f"""
SELECT state, first(month ORDER BY increase DESC, month) AS month,
       max(increase) AS monthly_increase, max(increase_across) AS increase_across
FROM ({STATE_MONTH_INCREASES}) GROUP BY state
"""

STATE_REPLAY_DEDUP_STREAM = f"""
SELECT DISTINCT state, day, positive, tests, patients, hospitalized
FROM {STATE_LINES} WHERE len(f) >= 10
"""

STATE_BATCH_HEALTH = f"""
WITH lines AS (
    SELECT {_BATCH_START}, raw_line,
           CASE WHEN len(f) < 10 THEN 'short' WHEN trim(f[10], ' ') = '' THEN 'unfilled'
                WHEN {parse_padded_count(9)} IS NULL THEN 'bad' ELSE 'valid' END AS kind
    FROM {split("state_lines")}
), marked AS (
    SELECT *, batch_start > min(batch_start) OVER (PARTITION BY raw_line) AS replayed FROM lines
)
SELECT batch_start, count(*) AS line_count,
       count(*) FILTER (kind = 'valid') AS valid_lines,
       count(*) FILTER (kind = 'unfilled') AS unfilled_lines,
       count(*) FILTER (kind = 'bad') AS bad_lines,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (replayed) AS replayed_lines,
       valid_lines = 0 AS skipped
FROM marked GROUP BY batch_start
"""
