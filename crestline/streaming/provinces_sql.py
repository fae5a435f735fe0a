"""DuckDB reference queries for the final output of the province streaming jobs."""

from crestline.sources.feeds_sql import (
    PROVINCE_LINES,
    PROVINCES_RAW,
    parse_integer,
    parse_number,
    split,
)

BATCH_START = "time_bucket(INTERVAL 5 SECONDS, received_at) AS batch_start"
LEADER = "first(province ORDER BY total DESC, province)"
_DEGREES = r"[+-]?[0-9]{1,3}(\.[0-9]+)?"

PROVINCE_DAILY_PEAK_STREAM = f"""
SELECT {BATCH_START}, day, region, {LEADER} AS province, max(total)::VARCHAR AS total
FROM {PROVINCES_RAW} GROUP BY batch_start, day, region
"""

PROVINCE_BATCH_DOCUMENTS = f"""
WITH documents AS (
    SELECT batch_start, list([day, region, province, total] ORDER BY day, region) AS entries
    FROM ({PROVINCE_DAILY_PEAK_STREAM}) GROUP BY batch_start
)
SELECT batch_start, coalesce(entries, []) AS content
FROM (SELECT DISTINCT {BATCH_START} FROM province_lines) LEFT JOIN documents USING (batch_start)
"""

PROVINCE_FEED_LOAD = f"""
SELECT line_id, received_at, day, region, province,
       {parse_number("f[9]", _DEGREES, "DOUBLE")} AS latitude,
       {parse_number("f[10]", _DEGREES, "DOUBLE")} AS longitude, total
FROM {PROVINCE_LINES}
"""

RUNNING_PROVINCE_PEAK = f"""
SELECT day, region, {LEADER} AS province, max(total) AS total
FROM {PROVINCES_RAW} GROUP BY day, region
"""

PROVINCE_LEADER_CHANGELOG = f"""
WITH lines AS (
    SELECT {BATCH_START}, day, region, province, total FROM {PROVINCES_RAW}
), peaks AS (
    SELECT a.batch_start, a.day, a.region, {LEADER} AS province, max(total) AS total
    FROM (SELECT DISTINCT batch_start, day, region FROM lines) a
    JOIN lines b ON a.day = b.day AND a.region = b.region AND b.batch_start <= a.batch_start
    GROUP BY a.batch_start, a.day, a.region
)
SELECT *, lag(province) OVER batches AS old_province, lag(total) OVER batches AS old_total
FROM peaks
WINDOW batches AS (PARTITION BY day, region ORDER BY batch_start)
QUALIFY province IS DISTINCT FROM old_province OR total IS DISTINCT FROM old_total
"""

PROVINCE_OWN_HEADER_STREAM = f"""
WITH lines AS (
    SELECT {BATCH_START}, rtrim(raw_line, ',') AS filled, {parse_integer(10, "BIGINT")} AS total,
           first(rtrim(raw_line, ',')) OVER (ORDER BY line_id) AS first_line
    FROM {split("province_lines")}
)
SELECT batch_start, if(first_line = '', [], string_split(first_line, ',')) AS header,
       count(*) FILTER (filled = first_line) AS header_lines,
       count(*) FILTER (filled != first_line AND total IS NOT NULL) AS valid_lines,
       count(*) FILTER (filled != first_line AND total IS NULL) AS bad_lines
FROM lines GROUP BY batch_start, first_line
"""
