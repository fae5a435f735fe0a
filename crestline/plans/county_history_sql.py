"""DuckDB SQL equivalents of the county history reports."""

from crestline.sources.feeds_sql import COUNTY_LINES, COUNTY_REPORTS

COUNTY_REVISION_HISTORY = f"""
WITH compared AS (
    SELECT *, lag(cases) OVER sent AS old_cases, lag(deaths) OVER sent AS old_deaths
    FROM {COUNTY_LINES}
    WINDOW sent AS (PARTITION BY state, county, day ORDER BY line_id)
)
SELECT line_id, state, county, day,
       row_number() OVER (PARTITION BY state, county, day ORDER BY line_id)::INTEGER AS revision,
       delivered_on, old_cases, cases, old_deaths, deaths
FROM compared
WHERE old_cases IS NOT NULL AND (cases <> old_cases OR deaths IS DISTINCT FROM old_deaths)
"""

COUNTY_REPORTING_GAPS = f"""
WITH silences AS (
    SELECT state, county, max(day) OVER () AS feed_end, day + 1 AS first_missing,
           coalesce(lead(day) OVER (PARTITION BY state, county ORDER BY day) - 1, feed_end)
               AS last_missing
    FROM {COUNTY_REPORTS}
)
SELECT state, county, first_missing, last_missing,
       (last_missing - first_missing + 1)::INTEGER AS missed_days,
       date_trunc('month', first_missing) <> date_trunc('month', last_missing + 1)
           AS hides_month_end,
       last_missing = feed_end AS still_open
FROM silences WHERE first_missing <= last_missing
"""

STATE_DAILY_CASES_FILLED = f"""
WITH offered AS (
    SELECT state, county, cases, day AS reported, unnest(range(15))::INTEGER AS age
    FROM {COUNTY_REPORTS}
), contributions AS (
    SELECT state, county, reported + age AS day, arg_min(cases, age) AS given, min(age) AS youngest
    FROM offered GROUP BY ALL
)
SELECT state, day, sum(given)::BIGINT AS cases, count(*) AS counties,
       count(*) FILTER (youngest > 0) AS carried
FROM contributions WHERE day <= (SELECT max(reported) FROM offered) GROUP BY ALL
"""

COUNTY_IDENTITY_GROUPS = f"""
WITH RECURSIVE codes AS (
    SELECT DISTINCT [state, county] AS place, code FROM {COUNTY_LINES} WHERE county <> ''
), reach AS (
    SELECT place, place AS reached FROM codes
    UNION
    SELECT reach.place, b.place
    FROM reach JOIN codes a ON a.place = reach.reached JOIN codes b ON a.code = b.code
    WHERE a.code <> ''
)
SELECT place[1] AS state, place[2] AS county, min(reached)[1] AS group_state,
       min(reached)[2] AS group_county, count(*) AS members
FROM reach GROUP BY place
"""
