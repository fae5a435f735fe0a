"""DuckDB SQL equivalents of the exact (non-approximate) post reports."""

from crestline.sources.feeds_sql import WHITESPACE, STATE_LINES, TIMED_POSTS

DAILY_COUNTS = (
    f"(SELECT location, day, count(*) AS post_count FROM {TIMED_POSTS} GROUP BY ALL)"
)

LOCATION_PEAK_DAY_NORMALIZED = f"""
WITH counts AS (
    SELECT nullif(lower(trim(regexp_replace(location, '{WHITESPACE}', ' ', 'g'), ' ')), '') AS place,
           day, count(*) AS posted
    FROM {TIMED_POSTS} GROUP BY ALL
)
SELECT place AS location, first(day ORDER BY posted DESC, day) AS day,
       max(posted) AS peak_posts, sum(posted)::BIGINT AS all_posts
FROM counts GROUP BY place
"""

LOCATION_DAY_COUNTS = f"""
SELECT location, day, count(*) AS post_count, count(DISTINCT user_name) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM {TIMED_POSTS} GROUP BY location, day
"""

LOCATION_POST_SURGE = f"""
WITH counts AS {DAILY_COUNTS}
SELECT a.location, a.day, a.post_count, coalesce(b.post_count, 0) AS previous_count,
       a.post_count - previous_count AS increase
FROM counts a LEFT JOIN counts b ON a.location IS NOT DISTINCT FROM b.location AND a.day = b.day + 1
QUALIFY row_number() OVER (PARTITION BY a.location ORDER BY increase DESC, a.day) = 1
"""

DAILY_TOP_HASHTAGS = f"""
WITH uses AS (
    SELECT day, location,
           unnest(list_distinct([lower(pieces[i]) FOR i IN range(2, len(pieces), 2)])) AS tag
    FROM (SELECT *, string_split(hashtags, chr(39)) AS pieces FROM {TIMED_POSTS})
), located AS (
    SELECT day, tag, location, count(*) AS used FROM uses WHERE tag <> '' GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY sum(used) DESC, tag)::INTEGER AS standing,
       tag, sum(used)::BIGINT AS post_count,
       first(location ORDER BY used DESC, location) FILTER (location IS NOT NULL) AS top_location
FROM located GROUP BY day, tag QUALIFY standing <= 5
"""

STATE_POST_PEAK_VS_HOSPITAL_PEAK = f"""
WITH counts AS (
    SELECT trim(string_split(location, ',')[-1], ' ') AS state, day AS post_day,
           count(*) AS post_count
    FROM {TIMED_POSTS} GROUP BY ALL
), post_peaks AS (
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY post_count DESC, post_day) = 1
), hospital_peaks AS (
    SELECT state, day AS hospital_day, patients
    FROM {STATE_LINES}
    WHERE patients IS NOT NULL
      AND day BETWEEN (SELECT min(post_day) FROM counts) AND (SELECT max(post_day) FROM counts)
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY patients DESC, day) = 1
)
SELECT *, (post_day - hospital_day)::INTEGER AS lag_days
FROM post_peaks JOIN hospital_peaks USING (state)
"""
