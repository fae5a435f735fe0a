"""DuckDB SQL equivalents of the core batch jobs."""

from crestline.plans.counties_sql import MONTHLY_NEW_CASES
from crestline.sources.feeds_sql import (
    COUNTY_LAST_FIELDS,
    FLOAT,
    HOSPITALS_RAW,
    TIMED_POSTS,
    WORLD_DAY,
    parse_number,
    split,
)

DEATH_CHANGES = f"""(
    WITH lines AS (
        SELECT f[3] AS province, {WORLD_DAY} AS day, {parse_number("f[7]", FLOAT, "FLOAT")} AS deaths
        FROM {split("world_lines")} WHERE f[4] = 'Mainland China'
    ), snapshots AS (
        SELECT province, month(day)::INTEGER AS month, max(deaths) AS now
        FROM lines WHERE year(day) = 2020 AND day = last_day(day) AND deaths IS NOT NULL
        GROUP BY ALL
    )
    SELECT province, month, now, earlier, coalesce(abs(now - earlier), now, earlier) AS change
    FROM snapshots
    FULL JOIN (SELECT province, month + 1 AS month, now AS earlier FROM snapshots)
        USING (province, month)
    WHERE month <= 12)"""

MONTHLY_DEATH_INCREASE_PEAK = f"""
SELECT month, first(province ORDER BY change DESC, province) AS province,
       trunc(max(change))::INTEGER AS increase
FROM {DEATH_CHANGES} GROUP BY month
"""

DAILY_ICU_SHARE_PEAK = f"""
SELECT day, if(max(ratio) > 0, first(region ORDER BY ratio DESC, region), '') AS region,
       greatest(max(ratio), 0)::FLOAT AS ratio
FROM {HOSPITALS_RAW} GROUP BY day
"""

COUNTY_SUMS = f"""(
    SELECT county, month, sum(amount) AS total FROM {COUNTY_LAST_FIELDS} WHERE usable
    GROUP BY ALL)"""

COUNTY_PEAK_MONTH = f"""
SELECT county, if(max(total) > 0, first(month ORDER BY total DESC, month), 0) AS month
FROM {COUNTY_SUMS} GROUP BY county
"""

COUNTY_MONTH_TEXT_REPORT = f"""
SELECT row_number() OVER (ORDER BY state, county, month) AS line_number,
       state || ',' || county || chr(9) || strftime(month, '%Y-%m') || ',' || gained AS text_line
FROM {MONTHLY_NEW_CASES}
"""

WRITTEN_DAY_COUNTS = f"""(
    SELECT location, split_part(posted_at, ' ', 1) AS written, count(*) AS post_count
    FROM {TIMED_POSTS} GROUP BY ALL)"""

LOCATION_PEAK_DAY = f"""
SELECT location, first(written ORDER BY post_count DESC, written) AS day
FROM {WRITTEN_DAY_COUNTS} GROUP BY location
"""
