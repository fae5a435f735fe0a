"""DuckDB SQL equivalents of the state reports."""

from crestline.sources.feeds_sql import STATE_LINES, STATES_RAW

STATE_MONTH_INCREASES = f"""
WITH sums AS (
    SELECT state, month, sum(hospitalized)::BIGINT AS hospitalized
    FROM {STATES_RAW} GROUP BY ALL
)
SELECT *, lag(hospitalized) OVER (PARTITION BY state ORDER BY month) AS previous,
       coalesce(hospitalized - previous, 0) AS increase,
       coalesce(hospitalized - lag(hospitalized) OVER (ORDER BY state, month), 0) AS increase_across
FROM sums
"""

_CLOSES_MONTH = (
    "row_number() OVER (PARTITION BY state, month ORDER BY day DESC, line_id DESC) = 1"
)

STATE_PEAK_INCREASE_MONTH = f"""
WITH rises AS (
    SELECT state, month,
           coalesce(hospitalized - lag(hospitalized) OVER months, 0) AS monthly_increase
    FROM (FROM {STATE_LINES} WHERE hospitalized IS NOT NULL QUALIFY {_CLOSES_MONTH})
    WINDOW months AS (PARTITION BY state ORDER BY month)
)
FROM rises QUALIFY row_number() OVER (PARTITION BY state ORDER BY monthly_increase DESC, month) = 1
"""

STATE_POSITIVITY_PEAK_MONTH = f"""
WITH shares AS (
    SELECT state, month,
           coalesce(positive - lag(positive) OVER months, 0) AS new_positive,
           coalesce(tests - lag(tests) OVER months, 0) AS new_tests,
           if(new_tests > 0, new_positive / new_tests, 0) AS ratio
    FROM (FROM {STATE_LINES} WHERE positive + tests IS NOT NULL QUALIFY {_CLOSES_MONTH})
    WINDOW months AS (PARTITION BY state ORDER BY month)
)
FROM shares QUALIFY row_number() OVER (PARTITION BY state ORDER BY ratio DESC, month) = 1
"""
