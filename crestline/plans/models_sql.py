"""DuckDB SQL equivalent of the growth fit, the only model report with a closed-form solution."""

from crestline.sources.feeds_sql import COUNTY_REPORTS

COUNTY_GROWTH_FIT = f"""
SELECT state, county, month, count(*) AS reports,
       exp(regr_intercept(ln(cases), day - month)) AS start_level,
       exp(regr_slope(ln(cases), day - month)) AS daily_factor
FROM {COUNTY_REPORTS} WHERE cases > 0 GROUP BY ALL HAVING reports >= 5
"""
