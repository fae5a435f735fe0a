"""DuckDB SQL for the expected output of the late-data cutoff job at the end of the stream."""

from crestline.sources.feeds_sql import PROVINCE_LINES
from crestline.streaming.provinces_sql import BATCH_START, LEADER

PROVINCE_PEAK_LATE_CUTOFF = f"""
WITH lines AS (
    SELECT {BATCH_START}, day, region, province, total FROM {PROVINCE_LINES}
), judged AS (
    SELECT *, coalesce(max(day) OVER earlier - day > 7, false) AS late,
           max(day) OVER () - day > 7 AS closed
    FROM lines
    WINDOW earlier AS (ORDER BY batch_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT day, region, {LEADER} FILTER (NOT late) AS province, max(total) FILTER (NOT late) AS total,
       count(*) FILTER (late) AS late_lines, closed
FROM judged GROUP BY day, region, closed
"""
