"""DuckDB SQL for the expected output of the hospital job after all files are processed."""

from crestline.sources.feeds_sql import HOSPITAL_REPORTS

RUNNING_ICU_PEAK_CORRECTED = f"""
SELECT day, if(max(ratio) > 0, first(region ORDER BY ratio DESC, region), '') AS region,
       greatest(max(ratio), 0)::FLOAT AS ratio, count(*) AS regions
FROM {HOSPITAL_REPORTS} GROUP BY day
"""
