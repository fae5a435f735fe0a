"""DuckDB SQL equivalents of the data quality audits."""

from crestline.sources.feeds import WORLD_HEADER
from crestline.sources.feeds_sql import WHITESPACE, COUNTY_LAST_FIELDS, POST_TIMESTAMP

WORLD_HEADER_CHECK = f"""
WITH lines AS (
    SELECT *, raw_line = '{WORLD_HEADER}' AS is_header,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1 AS is_first
    FROM world_lines
), files AS (
    SELECT file_name, string_split(first(raw_line) FILTER (is_first), ',') AS names,
           string_split('{WORLD_HEADER}', ',') AS declared,
           count(*) FILTER (is_header AND NOT is_first) AS later_headers,
           count(*) FILTER (NOT is_header) AS other_lines
    FROM lines GROUP BY file_name
)
SELECT file_name, names, names = declared AS matches,
       [i FOR i IN range(9) IF names[i + 1] IS DISTINCT FROM declared[i + 1]][1]::INTEGER
           AS first_difference,
       later_headers, other_lines
FROM files
"""

FIELD_WIDTH_PROFILE = """
WITH lines AS (
    SELECT 'province' AS feed, line_id, raw_line FROM province_lines
    UNION ALL SELECT 'state', line_id, raw_line FROM state_lines
    UNION ALL SELECT 'world', line_id, raw_line FROM world_lines
    UNION ALL SELECT 'hospital', line_id, raw_line FROM hospital_lines
    UNION ALL SELECT 'county', line_id, raw_line FROM county_lines
), widths AS (
    SELECT *, len(f)::INTEGER AS width,
           coalesce([i FOR i IN range(1, len(f) + 1) IF f[i] <> ''][-1], 0)::INTEGER AS filled_width
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM lines)
)
SELECT feed, width, filled_width, count(*) AS line_count,
       max(length(raw_line))::INTEGER AS longest, min(line_id) AS first_line_id
FROM widths GROUP BY ALL
"""

POST_TIMESTAMP_AUDIT = rf"""
WITH judged AS (
    SELECT client_app, {POST_TIMESTAMP} AS posted,
           CASE WHEN posted_at IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(
                    posted_at, '\d{{4}}-\d\d?-\d\d?{WHITESPACE}\d\d?:\d\d?:\d\d?')
                    THEN 'malformed'
                WHEN posted IS NULL THEN 'impossible'
                WHEN posted_at = posted::VARCHAR THEN 'standard'
                ELSE 'loose' END AS verdict
    FROM posts
)
SELECT client_app, verdict, count(*) AS post_count, min(posted) AS earliest, max(posted) AS latest
FROM judged GROUP BY ALL
"""

COUNTY_LAST_FIELD_AUDIT = f"""
SELECT county, count(*) AS valid_lines, count(*) FILTER (len(f) <> 6) AS shifted_lines,
       sum(amount)::BIGINT AS count_sum, (sum(amount) FILTER (len(f) <> 6))::BIGINT AS shifted_sum
FROM {COUNTY_LAST_FIELDS} WHERE usable GROUP BY county HAVING shifted_lines > 0
"""
