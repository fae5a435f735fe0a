"""DuckDB SQL equivalents of the world reports."""

from crestline.sources.feeds_sql import WORLD_REPORTS

_SNAPSHOTS = f"""(
    SELECT country, province, date_trunc('month', day)::DATE AS month, deaths
    FROM {WORLD_REPORTS} WHERE day = last_day(day))"""

MONTHLY_DEATH_INCREASE_SIGNED = f"""
WITH kept AS (
    SELECT province, month(month)::INTEGER AS month, deaths
    FROM {_SNAPSHOTS} WHERE country = 'Mainland China' AND year(month) = 2020
)
SELECT a.month, a.province, a.deaths - coalesce(b.deaths, 0) AS increase
FROM kept a LEFT JOIN kept b ON a.province = b.province AND a.month = b.month + 1
QUALIFY row_number() OVER (PARTITION BY a.month ORDER BY increase DESC, a.province) = 1
"""

MONTH_END_DELTAS = f"""
WITH shifted AS (
    SELECT country, province, (month + INTERVAL 1 MONTH)::DATE AS month, deaths AS previous_deaths
    FROM {_SNAPSHOTS}
)
SELECT country, province, month, deaths, previous_deaths,
       deaths - previous_deaths AS signed_change,
       coalesce(abs(signed_change), deaths, previous_deaths) AS absolute_change
FROM {_SNAPSHOTS} FULL JOIN shifted USING (country, province, month)
"""

COUNTRY_MONTH_ROLLUP = f"""
WITH provinces AS (
    SELECT country, province, date_trunc('month', day)::DATE AS month, arg_max(deaths, day) AS dead
    FROM {WORLD_REPORTS} GROUP BY ALL
), countries AS (
    SELECT 'country' AS level, country, month, sum(dead)::BIGINT AS deaths,
           first(province ORDER BY dead DESC, province) AS top_member, max(dead) AS top_deaths
    FROM provinces GROUP BY country, month
)
FROM countries
UNION ALL
SELECT 'world', NULL, month, sum(deaths)::BIGINT,
       first(country ORDER BY deaths DESC, country), max(deaths)
FROM countries GROUP BY month
"""

DAILY_FATALITY_RATIO_PEAK = f"""
WITH countries AS (
    SELECT day, country, if(sum(confirmed) = 0, 0, sum(deaths) / sum(confirmed)) AS share
    FROM {WORLD_REPORTS} WHERE confirmed IS NOT NULL GROUP BY day, country
)
SELECT day, if(max(share) > 0, first(country ORDER BY share DESC, country), '') AS country,
       max(share) AS ratio
FROM countries GROUP BY day
"""
