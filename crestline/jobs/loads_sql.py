"""DuckDB SQL equivalents of the load jobs."""

from crestline.sources import feeds_sql as sql

_LAST_UPDATE = ", ".join(
    [
        sql.parse_timestamp(
            "f[5]",
            r"(\d\d?)/(\d\d?)/(\d{4}) ((?:[01]?\d|2[0-3]):[0-5]\d)",
            r"\3-\1-\2 \4:00",
        ),
        sql.parse_timestamp(
            "f[5]",
            r"(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)",
            r"\1 \2",
        ),
    ]
)

WORLD_FEED_LOAD = f"""
SELECT line_id, day, country, province, coalesce({_LAST_UPDATE}) AS last_update,
       confirmed, deaths, {sql.parse_decimal_count(7)} AS recovered
FROM {sql.WORLD_LINES}
"""

HOSPITAL_FEED_LOAD = f"""
SELECT line_id, day, region, {sql.parse_integer(7, "INTEGER")} AS in_ward, icu, hospitalized,
       {sql.parse_integer(15, "INTEGER")} AS total_cases, ratio,
       in_ward::BIGINT + icu = hospitalized AS adds_up
FROM {sql.HOSPITAL_LINES}
"""

COUNTY_FILE_GATE = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT usable) AS bad_lines,
       min(line_no) FILTER (NOT usable) AS first_bad_line, bool_and(usable) AS accepted
FROM {sql.COUNTY_LAST_FIELDS} GROUP BY file_name
"""


def _build_invalid_lines_sql(
    feed: str, min_fields: int, day: str, count_exprs: dict[int, str]
) -> str:
    return f"""
        SELECT '{feed}' AS feed, line_id,
               CASE WHEN raw_line = '' THEN 'blank'
                    WHEN len(f) < {min_fields} THEN 'short'
                    WHEN {day} IS NULL THEN 'date'
                    WHEN '' IN ({", ".join(map(sql.field, count_exprs))}) THEN 'missing'
                    WHEN {" OR ".join(f"{expr} IS NULL" for expr in count_exprs.values())} THEN 'count'
               END AS reason,
               raw_line
        FROM {sql.split(f"{feed}_lines")} WHERE reason IS NOT NULL"""


BAD_LINE_QUARANTINE = " UNION ALL ".join(
    [
        _build_invalid_lines_sql(
            "province", 11, sql.REPORTED_DAY, {10: sql.parse_integer(10, "BIGINT")}
        ),
        _build_invalid_lines_sql(
            "hospital",
            10,
            sql.REPORTED_DAY,
            {index: sql.parse_integer(index, "INT") for index in (8, 9)},
        ),
        _build_invalid_lines_sql("county", 5, sql.COUNTY_DAY, {4: sql.COUNTY_CASES}),
        _build_invalid_lines_sql(
            "state", 10, sql.STATE_DAY, {9: sql.parse_padded_count(9)}
        ),
    ]
)
