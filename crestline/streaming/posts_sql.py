"""DuckDB SQL for the expected output of the post jobs at the end of the stream."""

from crestline.plans.posts_sql import DAILY_COUNTS
from crestline.sources.feeds_sql import TIMED_POSTS

RUNNING_LOCATION_PEAK_DAY = f"""
FROM {DAILY_COUNTS}
QUALIFY row_number() OVER (PARTITION BY location ORDER BY post_count DESC, day) = 1
"""

LOCATION_PEAK_WINDOW_STREAM = f"""
WITH windows AS (
    SELECT location,
           time_bucket(INTERVAL 15 MINUTES, posted) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {TIMED_POSTS}
)
SELECT location, window_start, count(*) AS post_count
FROM windows GROUP BY location, window_start
QUALIFY row_number() OVER (PARTITION BY location ORDER BY post_count DESC, window_start) = 1
"""

LOCATION_POST_BURSTS_STREAM = f"""
WITH pauses AS (
    SELECT location, posted,
           epoch(posted) - epoch(lag(posted) OVER (PARTITION BY location ORDER BY posted)) AS pause
    FROM {TIMED_POSTS} WHERE location IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY location ORDER BY posted) AS run
    FROM pauses
)
SELECT location, min(posted) AS first_post, max(posted) AS last_post, count(*) AS post_count
FROM runs GROUP BY location, run HAVING post_count >= 5
"""
