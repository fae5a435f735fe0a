"""DuckDB SQL equivalents of the province reports."""

from crestline.sources.feeds_sql import (
    PROVINCE_LINES,
    REPORTED_DAY,
    select_latest,
    parse_number,
    split,
)

_RANKED = f"""(
    SELECT *, row_number() OVER (PARTITION BY day, region ORDER BY total DESC, province) AS place,
           count(*) OVER (PARTITION BY day, region, total) AS tied
    FROM {select_latest(PROVINCE_LINES, "day, region, province")})"""

PROVINCE_DAILY_PEAK_CORRECTED = f"""
SELECT a.day, a.region, a.province, a.total,
       b.province AS runner_up, b.total AS runner_up_total, a.tied
FROM {_RANKED} a
LEFT JOIN (FROM {_RANKED} WHERE place = 2) b USING (day, region)
WHERE a.place = 1
"""

REGION_LEADER_SPELLS = f"""
WITH leaders AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY day)
              - row_number() OVER (PARTITION BY region, province ORDER BY day) AS island
    FROM {_RANKED} WHERE place = 1
), spells AS (
    SELECT region, min(day) AS first_day, max(day) AS last_day, province, count(*) AS reported_days
    FROM leaders GROUP BY region, province, island
)
SELECT *, lag(province) OVER (PARTITION BY region ORDER BY first_day) AS previous_leader
FROM spells
"""


def _build_totals_sql(table: str, total_field: str) -> str:
    return f"""(
        SELECT line_id, {REPORTED_DAY} AS day, f[5] AS region, f[7] AS province,
               {parse_number(total_field, "[+-]?[0-9]{1,12}")} AS total
        FROM {split(table)} WHERE day IS NOT NULL AND total IS NOT NULL)"""


PROVINCE_REGION_RECONCILE = f"""
WITH summed AS (
    SELECT day, region, count(*) AS members, sum(total)::BIGINT AS province_total
    FROM {select_latest(_build_totals_sql("province_lines", "f[11]"), "day, region, province")}
    GROUP BY ALL
), reported AS (
    SELECT day, region, total AS region_total
    FROM {select_latest(_build_totals_sql("hospital_lines", "f[16]"), "day, region")}
)
SELECT day, region, coalesce(members, 0) AS provinces, province_total, region_total,
       region_total - province_total AS difference,
       CASE WHEN members IS NULL THEN 'no_provinces' WHEN region_total IS NULL THEN 'no_region'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM summed FULL JOIN reported USING (day, region)
"""
