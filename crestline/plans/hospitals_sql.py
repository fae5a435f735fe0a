"""DuckDB SQL equivalents of the hospital reports."""

from crestline.sources.feeds_sql import HOSPITAL_REPORTS

REGION_ICU_RECORD_DAYS = f"""
WITH reports AS {HOSPITAL_REPORTS}
SELECT region, day, icu, lag(icu, 1, 0) OVER records AS previous_record,
       (day - lag(day) OVER records)::INTEGER AS days_since
FROM reports a
WHERE icu > 0 AND NOT EXISTS (
    FROM reports b WHERE b.region = a.region AND b.day < a.day AND b.icu >= a.icu)
WINDOW records AS (PARTITION BY region ORDER BY day)
"""
