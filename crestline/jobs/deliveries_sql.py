"""DuckDB SQL for the final state of the incremental jobs after all deliveries."""

from crestline.sources.feeds_sql import COUNTY_LAST_FIELDS, COUNTY_REPORTS

COUNTY_REPORT_UPSERT = f"""
SELECT state, county, day, cases, deaths, line_id, delivered_on FROM {COUNTY_REPORTS}
"""

COUNTY_PEAK_MONTH_REFRESH = f"""
WITH counts AS (
    FROM {COUNTY_LAST_FIELDS} WHERE usable
), sums AS (
    SELECT a.county, a.delivered_on, b.month, sum(b.amount) AS total
    FROM (SELECT DISTINCT county, delivered_on FROM counts) a
    JOIN counts b ON a.county = b.county AND b.delivered_on <= a.delivered_on
    GROUP BY ALL
), peaks AS (
    SELECT county, delivered_on,
           if(max(total) > 0, first(month ORDER BY total DESC, month), 0) AS month
    FROM sums GROUP BY county, delivered_on
)
SELECT *, lag(month) OVER (PARTITION BY county ORDER BY delivered_on) AS previous_month
FROM peaks QUALIFY month IS DISTINCT FROM previous_month
"""
