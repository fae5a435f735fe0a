"""DuckDB SQL equivalents of the peak audits."""

from crestline.jobs.peaks_sql import COUNTY_SUMS, DEATH_CHANGES, WRITTEN_DAY_COUNTS
from crestline.plans.counties_sql import COUNTY_DAILY_NEW_CASES, MONTHLY_NEW_CASES
from crestline.sources.feeds_sql import HOSPITALS_RAW, PROVINCES_RAW
from crestline.streaming.provinces_sql import (
    BATCH_START,
    PROVINCE_DAILY_PEAK_STREAM,
    RUNNING_PROVINCE_PEAK,
)
from crestline.streaming.states_sql import BATCH_STEPS

_BATCH_TOTALS = f"(SELECT *, {BATCH_START} FROM {PROVINCES_RAW})"


def _build_tie_summary_sql(
    question: str, scores: str, keys: str, label: str, measure: str
) -> str:
    return f"""
    SELECT '{question}' AS question, count(*) AS peaks,
           count(*) FILTER (winners > 1) AS tied_peaks, max(winners) AS widest_tie
    FROM (
        SELECT count(DISTINCT {label}) AS winners
        FROM (FROM {scores} QUALIFY {measure} = max({measure}) OVER (PARTITION BY {keys}))
        GROUP BY {keys})"""


PEAK_TIE_AUDIT = " UNION ALL ".join(
    [
        _build_tie_summary_sql(
            "province_total",
            _BATCH_TOTALS,
            "batch_start, day, region",
            "province",
            "total",
        ),
        _build_tie_summary_sql(
            "death_increase", DEATH_CHANGES, "month", "province", "change"
        ),
        _build_tie_summary_sql(
            "icu_share", f"{HOSPITALS_RAW} WHERE ratio > 0", "day", "region", "ratio"
        ),
        _build_tie_summary_sql(
            "county_month", f"{COUNTY_SUMS} WHERE total > 0", "county", "month", "total"
        ),
        _build_tie_summary_sql(
            "location_day", WRITTEN_DAY_COUNTS, "location", "written", "post_count"
        ),
        _build_tie_summary_sql(
            "state_increase", BATCH_STEPS, "batch_start, state", "month", "step"
        ),
    ]
)

PROVINCE_BATCH_CONFLICTS = f"""
SELECT day, region, overall.province, overall.total,
       count(*) FILTER (batch.province = overall.province) AS agreeing_batches,
       count(*) AS batches, count(DISTINCT batch.province) AS named_provinces
FROM ({RUNNING_PROVINCE_PEAK}) overall JOIN ({PROVINCE_DAILY_PEAK_STREAM}) batch USING (day, region)
GROUP BY ALL HAVING named_provinces > 1
"""

DEATH_INCREASE_AUDIT = f"""
SELECT month, province, change AS absolute_change, now AS deaths, earlier AS previous_deaths,
       CASE WHEN now IS NULL THEN 'no_current' WHEN earlier IS NULL THEN 'no_previous'
            WHEN now > earlier THEN 'rise' WHEN now < earlier THEN 'fall' ELSE 'no_change'
       END AS kind
FROM {DEATH_CHANGES}
QUALIFY row_number() OVER (PARTITION BY month ORDER BY change DESC, province) = 1
"""

COUNTY_BACKLOG_DAYS = f"""
WITH daily AS ({COUNTY_DAILY_NEW_CASES}), judged AS (
    SELECT a.state, a.county, a.day, date_trunc('month', a.day)::DATE AS month, a.new_cases,
           sum(greatest(b.new_cases, 0) * a.days_since) AS scaled, sum(b.days_since) AS days
    FROM daily a
    JOIN daily b ON a.state = b.state AND a.county = b.county AND abs(a.day - b.day) BETWEEN 1 AND 7
    WHERE a.new_cases >= 50 GROUP BY ALL
)
SELECT state, county, day, new_cases, scaled / days AS expected_cases, gained AS month_cases
FROM judged JOIN {MONTHLY_NEW_CASES} USING (state, county, month)
WHERE new_cases * days > 10 * scaled
"""
