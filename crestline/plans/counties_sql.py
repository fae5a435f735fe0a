"""DuckDB SQL equivalents of the exact (non-approximate) county reports."""

from crestline.sources.feeds_sql import COUNTY_REPORTS

MONTHLY_NEW_CASES = f"""(
    SELECT state, county, month, sum(new_cases)::BIGINT AS gained
    FROM {COUNTY_REPORTS} GROUP BY ALL)"""

COUNTY_PEAK_NEW_CASES_MONTH = f"""
SELECT state, county, first(month ORDER BY gained DESC, month) FILTER (gained > 0) AS month,
       greatest(max(gained), 0) AS new_cases
FROM {MONTHLY_NEW_CASES} GROUP BY state, county
"""

COUNTY_MONTH_MATRIX = f"""
WITH years AS (
    SELECT state, county, year(month)::INTEGER AS year,
           map_from_entries(list((month(month), gained))) AS gains,
           sum(gained)::BIGINT AS year_total,
           first(month(month) ORDER BY gained DESC, month) FILTER (gained > 0) AS best
    FROM {MONTHLY_NEW_CASES} GROUP BY ALL
)
SELECT state, county, year, [coalesce(gains[m], 0) FOR m IN range(1, 13)] AS by_month,
       year_total, coalesce(best, 0)::INTEGER AS peak_month
FROM years
"""

COUNTY_DAILY_NEW_CASES = f"""
SELECT state, county, day, cases, new_cases, (day - lag(day) OVER series)::INTEGER AS days_since,
       sum(new_cases) OVER (series RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS week_cases
FROM {COUNTY_REPORTS}
WINDOW series AS (PARTITION BY state, county ORDER BY day)
"""

COUNTY_WAVE_PEAKS = f"""
WITH daily AS ({COUNTY_DAILY_NEW_CASES})
SELECT state, county, day,
       row_number() OVER (PARTITION BY state, county ORDER BY day)::INTEGER AS wave, week_cases
FROM daily a
WHERE week_cases > 0 AND NOT EXISTS (
    FROM daily b
    WHERE b.state = a.state AND b.county = a.county
      AND (a.day - b.day BETWEEN 1 AND 28 AND b.week_cases >= a.week_cases
           OR b.day - a.day BETWEEN 1 AND 28 AND b.week_cases > a.week_cases))
"""

STATE_WEEKLY_TOP_COUNTIES = f"""
WITH weekly AS (
    SELECT state, week AS week_start, county, sum(new_cases)::BIGINT AS gained
    FROM {COUNTY_REPORTS} GROUP BY ALL HAVING gained > 0
)
SELECT state, week_start,
       row_number() OVER (rivals ORDER BY gained DESC, county)::INTEGER AS standing,
       county, gained AS new_cases, gained / sum(gained) OVER rivals AS share
FROM weekly
WINDOW rivals AS (PARTITION BY state, week_start)
QUALIFY standing <= 3
"""

CASE_TO_DEATH_PEAK_LAG = f"""
WITH daily AS (
    SELECT *, deaths - lag(deaths) OVER (PARTITION BY state, county, deaths IS NULL ORDER BY day)
              AS new_deaths
    FROM {COUNTY_REPORTS}
), weekly AS (
    SELECT state, county, week, sum(new_cases) AS ill, sum(new_deaths) AS dead
    FROM daily GROUP BY ALL
)
SELECT state, county,
       first(week ORDER BY ill DESC, week) FILTER (ill > 0) AS case_week,
       first(week ORDER BY dead DESC, week) FILTER (dead > 0) AS death_week,
       ((death_week - case_week) // 7)::INTEGER AS lag_weeks
FROM weekly GROUP BY state, county
"""
