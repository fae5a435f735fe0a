"""DuckDB SQL equivalent of the hotspot report, using a cross join for pairwise distances."""

from crestline.sources.feeds_sql import REPORTED_DAY, parse_number, split

_DEGREES = r"[+-]?[0-9]{1,3}(\.[0-9]+)?"

PROVINCE_NEIGHBOUR_HOTSPOTS = f"""
WITH lines AS (
    SELECT line_id, {REPORTED_DAY} AS day, date_trunc('month', day)::DATE AS month,
           f[5] AS region, f[7] AS province, {parse_number("f[11]", "[0-9]{1,12}")} AS total,
           {parse_number("f[9]", _DEGREES, "DOUBLE")} AS north,
           {parse_number("f[10]", _DEGREES, "DOUBLE")} AS east
    FROM {split("province_lines")}
    WHERE day IS NOT NULL AND total IS NOT NULL AND abs(north) <= 90 AND abs(east) <= 180
), places AS (
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY region, province ORDER BY day DESC, line_id DESC) = 1
), neighbours AS (
    SELECT a.region, a.province, b.region AS other_region, b.province AS other_province,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.north - a.north) / 2) ** 2
               + cos(radians(a.north)) * cos(radians(b.north))
                 * sin(radians(b.east - a.east) / 2) ** 2)))) AS metres
    FROM places a, places b WHERE metres > 0
    QUALIFY row_number() OVER (
        PARTITION BY a.region, a.province ORDER BY metres, b.region, b.province) <= 5
), gains AS (
    SELECT region, province, month,
           coalesce(closing - lag(closing) OVER (PARTITION BY region, province ORDER BY month), 0)
               AS new_cases
    FROM (
        SELECT region, province, month, last(total ORDER BY day, line_id) AS closing
        FROM lines GROUP BY ALL)
)
SELECT own.region, own.province, own.month, own.new_cases, max(other.new_cases) AS neighbour_peak,
       own.new_cases > 0 AND own.new_cases > coalesce(neighbour_peak, 0) AS hotspot
FROM gains own
LEFT JOIN neighbours n ON (n.region, n.province) = (own.region, own.province)
LEFT JOIN gains other
    ON other.region = other_region AND other.province = other_province AND other.month = own.month
GROUP BY own.region, own.province, own.month, own.new_cases
"""
