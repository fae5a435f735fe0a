"""Record layouts for the five delimited text feeds.

Each feed has several layouts because a job validates only the fields it requires. The
``*_RAW`` layouts serve the headline jobs, which use dates as they appear in the source. The
others require valid dates in order to identify corrections and calendar periods.
"""

from functools import partial

from crestline.functions import dates, numbers
from crestline.functions.fields import (
    split_filled_fields,
    split_quoted_fields,
    undouble_quotes,
)
from crestline.sources.layout import Field, Layout

# Only the province and world feeds have a header line.
PROVINCE_HEADER = (
    "serial,reported,country,region_code,region,province_code,province,short_name,"
    "latitude,longitude,total_cases"
)
WORLD_HEADER = "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"

# Provinces: cumulative cases per day, region and province.
_PROVINCES = Layout(
    (Field("region", 4), Field("province", 6)), min_fields=11, header=PROVINCE_HEADER
)
_RAW_DAY = Field("day", 1, dates.day_text)
_REPORTED_DAY = Field("day", 1, dates.iso_day, "date")
_TOTAL = Field("total", 10, numbers.int64, "count")

PROVINCES_RAW = _PROVINCES.adding(_RAW_DAY, _TOTAL)
PROVINCE_TOTALS = _PROVINCES.adding(_REPORTED_DAY, _TOTAL)
PROVINCE_SUMMABLE_TOTALS = _PROVINCES.adding(
    _REPORTED_DAY, Field("total", 10, numbers.summable_count, "count")
)
_POSITION = (
    Field("latitude", 8, numbers.coordinate),
    Field("longitude", 9, numbers.coordinate),
)
PROVINCE_REPORTS = PROVINCE_TOTALS.adding(*_POSITION)
PROVINCE_POSITIONS = _PROVINCES.adding(
    _REPORTED_DAY,
    Field("total", 10, partial(numbers.plain_count, digits=12), "count"),
    *_POSITION
)

# Hospitals: patients and cumulative cases per day and region.
_HOSPITALS = Layout(
    (
        Field("region", 4),
        Field("icu", 8, numbers.int32, "count"),
        Field("hospitalized", 9, numbers.int32, "count"),
    ),
    min_fields=10,
)

HOSPITALS_RAW = _HOSPITALS.adding(_RAW_DAY)
HOSPITAL_LOADS = _HOSPITALS.adding(_REPORTED_DAY)
HOSPITAL_REPORTS = HOSPITAL_LOADS.adding(
    Field("in_ward", 7, numbers.int32), Field("total_cases", 15, numbers.int32)
)
REGION_TOTALS = Layout(
    (
        _REPORTED_DAY,
        Field("region", 4),
        Field("region_total", 15, numbers.summable_count, "count"),
    ),
    min_fields=16,
)

# World: cumulative counts per day, country and province. Some names are quoted.
_WORLD_KEY = (
    Field("day", 1, dates.month_first_date, "date"),
    Field("province", 2),
    Field("country", 3),
)

WORLD_RAW = Layout(
    (*_WORLD_KEY, Field("deaths", 6, numbers.float32, "count")),
    min_fields=7,
    header=WORLD_HEADER,
)
WORLD_DEATHS = Layout(
    (*_WORLD_KEY, Field("deaths", 6, numbers.decimal_count, "count")),
    min_fields=8,
    max_fields=8,
    header=WORLD_HEADER,
    split=split_quoted_fields,
    content=undouble_quotes,
)
WORLD_CASES = WORLD_DEATHS.adding(Field("confirmed", 5, numbers.decimal_count))
WORLD_REPORTS = WORLD_CASES.adding(
    Field("last_update", 4, dates.update_time),
    Field("recovered", 7, numbers.decimal_count),
)

# Counties: cumulative cases and deaths per day, state and county.
COUNTIES_RAW = Layout(
    (
        Field("month", 0, dates.month_number, "date"),
        Field("county", 1),
        Field("count", -1, numbers.float32_count, "count"),
    ),
    min_fields=2,
    split=split_filled_fields,
)
COUNTY_CASES = Layout(
    (
        Field("day", 0, dates.iso_date, "date"),
        Field("county", 1),
        Field("state", 2),
        Field("cases", 4, numbers.plain_count, "count"),
    ),
    min_fields=5,
)
COUNTY_CODES = COUNTY_CASES.adding(Field("code", 3))
COUNTY_DEATHS = Field("deaths", 5, numbers.decimal_count)
COUNTY_REPORTS = COUNTY_CASES.adding(COUNTY_DEATHS)

# States: tests and hospital figures per day and state.
_STATE = Field("state", 1)
_STATE_DAY = Field("day", 0, dates.compact_date, "date")
HOSPITALIZED = Field("hospitalized", 9, numbers.padded_count, "count")

STATES_RAW = Layout(
    (Field("month", 0, dates.month_text), _STATE, HOSPITALIZED), min_fields=10
)
STATE_HOSPITALIZED = Layout((_STATE_DAY, _STATE, HOSPITALIZED), min_fields=10)
STATE_PATIENTS = Layout(
    (_STATE_DAY, _STATE, Field("patients", 8, numbers.padded_count, "count")),
    min_fields=9,
)
STATE_TESTS = Layout(
    (
        _STATE_DAY,
        _STATE,
        Field("positive", 2, numbers.padded_count, "count"),
        Field("tests", 7, numbers.padded_count, "count"),
    ),
    min_fields=8,
)
STATE_REPORTS = Layout(
    (
        _STATE,
        _STATE_DAY,
        Field("positive", 2, numbers.padded_count),
        Field("tests", 7, numbers.padded_count),
        Field("patients", 8, numbers.padded_count),
        Field("hospitalized", 9, numbers.padded_count),
    ),
    min_fields=10,
)
