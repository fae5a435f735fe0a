"""DuckDB subqueries that parse and validate the feeds, shared by the other ``_sql`` modules."""


def field(position: int) -> str:
    """Return SQL for the element of the field list ``f`` at zero-based ``position``."""
    return f"f[{position + 1}]"


def parse_number(expr: str, pattern: str, data_type: str = "BIGINT") -> str:
    """Return SQL to cast ``expr``; NULL unless it matches ``pattern`` and fits ``data_type``."""
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {data_type}), NULL)"


def parse_integer(position: int, data_type: str) -> str:
    """Return SQL to parse a field as a signed integer."""
    return parse_number(field(position), "[+-]?[0-9]+", data_type)


def parse_padded_count(position: int) -> str:
    """Return SQL to trim spaces from a field and parse it as an integer of up to 12 digits."""
    return parse_number(f"trim({field(position)}, ' ')", "[+-]?[0-9]{1,12}")


def parse_decimal_count(position: int) -> str:
    """Return SQL to parse a field like ``12.0`` as an integer, truncating any fraction."""
    integer_part = (
        rf"regexp_extract({field(position)}, '^([0-9]{{1,9}})(\.[0-9]+)?$', 1)"
    )
    return f"TRY_CAST({integer_part} AS BIGINT)"


def parse_date(expr: str, pattern: str, replacement: str = r"\1-\2-\3") -> str:
    """Return SQL to parse ``expr`` as a date (years 1-9999) via the three groups in ``pattern``."""
    normalized = f"regexp_replace({expr}, '^{pattern}$', '{replacement}')"
    is_valid = (
        f"regexp_full_match({expr}, '{pattern}') AND {normalized} NOT LIKE '0000%'"
    )
    return f"if({is_valid}, TRY_CAST({normalized} AS DATE), NULL)"


def parse_timestamp(expr: str, pattern: str, replacement: str) -> str:
    """Return SQL to parse ``expr`` as a timestamp using ``pattern``, which must reject hour 24."""
    normalized = f"regexp_replace({expr}, '^{pattern}$', '{replacement}')"
    is_valid = (
        f"regexp_full_match({expr}, '{pattern}') AND {normalized} NOT LIKE '0000%'"
    )
    return f"if({is_valid}, try_strptime({normalized}, '%Y-%m-%d %H:%M:%S'), NULL)"


def split(table: str) -> str:
    """Return a subquery that splits ``raw_line`` on every comma into the field list ``f``."""
    return f"(SELECT *, string_split(raw_line, ',') AS f FROM {table})"


def select_latest(relation: str, key_cols: str) -> str:
    """Return a subquery that deduplicates on ``key_cols``, keeping the highest ``line_id``."""
    is_latest = f"row_number() OVER (PARTITION BY {key_cols} ORDER BY line_id DESC) = 1"
    return f"(SELECT * FROM {relation} QUALIFY {is_latest})"


ISO_DATE = r"(\d{4})-(\d\d)-(\d\d)"
FLOAT = r"[+-]?[0-9]{1,9}(\.[0-9]+)?"
WHITESPACE = r"[ \x09-\x0D]+"
RAW_DAY = "split_part(f[2], 'T', 1)"
REPORTED_DAY = parse_date(RAW_DAY, ISO_DATE)
COUNTY_DAY = parse_date(field(0), ISO_DATE)
COUNTY_CASES = parse_number(field(4), "[0-9]{1,9}")
STATE_DAY = parse_date(field(0), r"(\d{4})(\d\d)(\d\d)")
WORLD_DAY = parse_date(field(1), r"(\d\d?)/(\d\d?)/(\d{4})", r"\3-\1-\2")

PROVINCES_RAW = f"""(
    SELECT *, {RAW_DAY} AS day, f[5] AS region, f[7] AS province,
           {parse_integer(10, "BIGINT")} AS total
    FROM {split("province_lines")} WHERE total IS NOT NULL)"""

PROVINCE_LINES = f"""(
    SELECT * REPLACE ({REPORTED_DAY} AS day)
    FROM {PROVINCES_RAW} WHERE {REPORTED_DAY} IS NOT NULL)"""

HOSPITALS_RAW = f"""(
    SELECT *, {RAW_DAY} AS day, f[5] AS region,
           {parse_integer(8, "INTEGER")} AS icu, {parse_integer(9, "INTEGER")} AS hospitalized,
           if(hospitalized = 0, 0, icu::FLOAT / hospitalized::FLOAT)::FLOAT AS ratio
    FROM {split("hospital_lines")} WHERE icu IS NOT NULL AND hospitalized IS NOT NULL)"""

HOSPITAL_LINES = f"""(
    SELECT * REPLACE ({REPORTED_DAY} AS day)
    FROM {HOSPITALS_RAW} WHERE {REPORTED_DAY} IS NOT NULL)"""

HOSPITAL_REPORTS = select_latest(HOSPITAL_LINES, "region, day")

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

WORLD_FIELDS = f"""(
    SELECT line_id,
           [if(part LIKE ',"%', replace(part[3:-2], '""', '"'), part[2:])
            FOR part IN regexp_extract_all(',' || raw_line, ',{_CSV_FIELD}')] AS f
    FROM world_lines
    WHERE regexp_full_match(',' || raw_line, '(,{_CSV_FIELD}){{8}}'))"""

WORLD_LINES = f"""(
    SELECT *, {WORLD_DAY} AS day, f[4] AS country, f[3] AS province,
           {parse_decimal_count(5)} AS confirmed, {parse_decimal_count(6)} AS deaths
    FROM {WORLD_FIELDS}
    WHERE day IS NOT NULL AND deaths IS NOT NULL)"""

WORLD_REPORTS = select_latest(WORLD_LINES, "country, province, day")

COUNTY_LAST_FIELDS = f"""(
    SELECT *, f[2] AS county,
           {parse_number("split_part(f[1], '-', 2)", "[0-9]{1,2}", "INTEGER")} AS month,
           trunc({parse_number("f[-1]", FLOAT, "FLOAT")})::BIGINT AS amount,
           coalesce(len(f) > 1 AND month BETWEEN 1 AND 12 AND amount IS NOT NULL, false) AS usable
    FROM (SELECT *, string_split(rtrim(raw_line, ','), ',') AS f FROM county_lines))"""

COUNTY_LINES = f"""(
    SELECT line_id, delivered_on, f[3] AS state, f[2] AS county, f[4] AS code,
           {COUNTY_DAY} AS day, {COUNTY_CASES} AS cases, {parse_decimal_count(5)} AS deaths
    FROM {split("county_lines")} WHERE day IS NOT NULL AND cases IS NOT NULL)"""

COUNTY_REPORTS = f"""(
    SELECT *, date_trunc('month', day)::DATE AS month, date_trunc('week', day)::DATE AS week,
           coalesce(cases - lag(cases) OVER (PARTITION BY state, county ORDER BY day), 0)
               AS new_cases
    FROM {select_latest(COUNTY_LINES, "state, county, day")})"""

STATES_RAW = f"""(
    SELECT received_at, f[2] AS state, substring(f[1], 5, 2) AS month,
           {parse_padded_count(9)} AS hospitalized
    FROM {split("state_lines")} WHERE hospitalized IS NOT NULL)"""

STATE_LINES = f"""(
    SELECT *, f[2] AS state, {STATE_DAY} AS day, date_trunc('month', day)::DATE AS month,
           {parse_padded_count(2)} AS positive, {parse_padded_count(7)} AS tests,
           {parse_padded_count(8)} AS patients, {parse_padded_count(9)} AS hospitalized
    FROM {split("state_lines")} WHERE day IS NOT NULL)"""

POST_TIMESTAMP = parse_timestamp(
    "posted_at",
    rf"(\d{{4}}-\d\d?-\d\d?){WHITESPACE}((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)",
    r"\1 \2",
)

TIMED_POSTS = f"""(
    SELECT *, user_location AS location, {POST_TIMESTAMP} AS posted, posted::DATE AS day
    FROM posts WHERE posted IS NOT NULL)"""
