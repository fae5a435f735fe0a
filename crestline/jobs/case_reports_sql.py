"""DuckDB SQL implementation of the unified case report table."""

from crestline.sources import feeds_sql as sql


def _build_reports_sql(feed: str, day: str, *field_indices: int | None) -> str:
    parent, place, cases, deaths = (
        "NULL" if index is None else sql.field(index) for index in field_indices
    )
    source_sql = sql.WORLD_FIELDS if feed == "world" else sql.split(f"{feed}_lines")
    count_regex_args = r"'^([0-9]{1,12})(\.[0-9]+)?$', 1"
    return f"""
        SELECT '{feed}' AS feed, {parent}::VARCHAR AS parent, {place} AS place, {day} AS day,
               TRY_CAST(regexp_extract({cases}, {count_regex_args}) AS BIGINT) AS cases,
               TRY_CAST(regexp_extract({deaths}, {count_regex_args}) AS BIGINT) AS deaths, line_id
        FROM {source_sql} WHERE day IS NOT NULL AND cases IS NOT NULL"""


_ALL_REPORTS = " UNION ALL ".join(
    [
        _build_reports_sql("province", sql.REPORTED_DAY, 4, 6, 10, None),
        _build_reports_sql("hospital", sql.REPORTED_DAY, 2, 4, 15, 14),
        _build_reports_sql("county", sql.COUNTY_DAY, 2, 1, 4, 5),
        _build_reports_sql("state", sql.STATE_DAY, None, 1, 2, 12),
        _build_reports_sql("world", sql.WORLD_DAY, 3, 2, 5, 6),
    ]
)

CASE_REPORT_TABLE = "FROM " + sql.select_latest(
    f"({_ALL_REPORTS})", "feed, parent, place, day"
)
