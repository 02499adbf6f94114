"""Parse date ranges such as "last quarter" or "from March to May" from lower-case question text.

A phrase has one or two date expressions (*points*), each itself a period, and spans from the start of the first to the
end of the last. Weeks start on Monday. A day, month or quarter without a year resolves to the latest one that has begun.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    call_function,
    coalesce,
    concat,
    create_map,
    date_add,
    date_sub,
    dayofmonth,
    element_at,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from pennyloom.assistant.last_transaction import EARLIEST_DATE
from pennyloom.functions.dates import parse_iso_date
from pennyloom.operators.columns import with_computed_once

MONTHS = "january february march april may june july august september october november december".split()

_NUMBER_WORDS = """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty""".split()
_NUMBERS_BY_WORD = {word: number for number, word in enumerate(_NUMBER_WORDS, 1)}
_NUMBERS_BY_WORD |= {
    "thirty": 30,
    "forty": 40,
    "fifty": 50,
    "sixty": 60,
    "seventy": 70,
    "eighty": 80,
    "ninety": 90,
}
_ORDINALS = ["first", "second", "third", "fourth"]

NUMBER = rf"(?:\d+|{'|'.join(_NUMBERS_BY_WORD)})\b"
UNIT = "(?:day|week|month|quarter|year)"

_MONTH = rf"(?:{'|'.join([*MONTHS, 'sept', *(month[:3] for month in MONTHS)])})\b"
_YEAR = r"[12]\d{3}\b"
_DAY = r"\d\d?(?:st|nd|rd|th)?\b"
_ISO_DAY = r"\d{4}-\d\d-\d\d\b"
_QUARTER = rf"(?:q[1-4]|(?:{'|'.join(_ORDINALS)}) quarter)\b"
_YEAR_SUFFIX = rf"(?:,? (?:of )?{_YEAR}| (?:of )?(?:this|last) year\b)"
_ALL_TIME = r"(?:ever|all time)\b"

# Unambiguous date expressions. A bare month or year could be a name or a number, so it needs a preceding keyword.
_PLAIN_POINTS = [
    _ISO_DAY,
    rf"(?:{_MONTH} {_DAY}|{_DAY} (?:of )?{_MONTH}|{_QUARTER}){_YEAR_SUFFIX}?",
    rf"{_MONTH}{_YEAR_SUFFIX}",
    rf"(?:last|past) {NUMBER} {UNIT}s?\b",
    rf"(?:this|last|previous|past) {UNIT}\b(?! of\b)",
    rf"{UNIT}[ -]to[ -]date\b",
    rf"(?:today|yesterday|ytd)\b|{_ALL_TIME}",
]
_PLAIN_POINT = f"(?:{'|'.join(_PLAIN_POINTS)})"
_POINT = rf"\b(?:{_PLAIN_POINT}|{_MONTH}|{_YEAR})"
_PHRASES = [
    rf"between {_POINT} and {_POINT}",
    rf"(?:from |for )?{_POINT} (?:to|through|until|till|-) {_POINT}",
    rf"(?:since|in|for|during|over|on|of|from) (?:the )?{_POINT}",
    rf"(?<=\b(?:about|and|or|with|than|versus|vs|compare) ){_POINT}",
    rf"(?:the )?{_PLAIN_POINT}",
]
PERIOD = rf"\b(?:{'|'.join(_PHRASES)})"
PREVIOUS_PERIOD = rf"\bthe ({UNIT}) before\b(?: that\b)?"


def parse_number(text: Column) -> Column:
    """Parse a ``NUMBER`` match as a long, clamping to the maximum value on overflow."""
    word_to_number = create_map(
        *(lit(item) for pair in _NUMBERS_BY_WORD.items() for item in pair)
    )
    return coalesce(
        word_to_number[text], text.try_cast("long"), when(text.rlike(r"\d"), 2**63 - 1)
    )


def span(start: Column, end: Column) -> Column:
    """Build a period struct with ``start_date`` and ``end_date`` fields."""
    return struct(start.alias("start_date"), end.alias("end_date"))


def _truncate_to_unit(day: Column, unit: Column) -> Column:
    return when(unit == "day", day).otherwise(call_function("trunc", day, unit))


def period_to_date(day: Column, unit: Column) -> Column:
    """Return the week-, month-, quarter- or year-to-date period ending on ``day``."""
    return span(_truncate_to_unit(day, unit), day)


def previous_period(day: Column, unit: Column) -> Column:
    """Return the full day, week, month, quarter or year before the one containing ``day``."""
    return period_to_date(date_sub(_truncate_to_unit(day, unit), 1), unit)


def _parse_date_parts(text: Column, today: Column) -> Column:
    """Parse a date expression as a calendar period of ``months`` (0 for a day) or a ``unit`` relative to today."""

    def extract_first(pattern: str) -> Column:
        return get(
            regexp_extract_all(text, lit(pattern), re.compile(pattern).groups), 0
        )

    month = array_position(
        lit([name[:3] for name in MONTHS]), left(extract_first(rf"\b{_MONTH}"), lit(3))
    )
    ordinal = array_position(lit(_ORDINALS), extract_first("|".join(_ORDINALS)))
    quarter = coalesce(extract_first(r"\bq(\d)").cast("long"), ordinal)
    day = coalesce(
        extract_first(r"-(\d\d)$"), extract_first(r"\b(\d\d?)(?:st|nd|rd|th)?\b")
    ).cast("int")
    years_back = when(text.endswith(" this year"), 0).when(
        text.endswith(" last year"), 1
    )
    duration_months = (
        when(day.isNotNull(), 0)
        .when(month.isNotNull(), 1)
        .when(quarter.isNotNull(), 3)
        .otherwise(12)
    )
    period_type = (
        when(text.rlike(rf"^past|^last {NUMBER}"), "trailing")
        .when(text.rlike("^(?:last|previous|yesterday)"), "before")
        .when(text.rlike("^(?:this|today|ytd)|date$"), "so_far")
        .when(text.rlike(_ALL_TIME), "ever")
    )
    fields = {
        "way": period_type,
        "unit": coalesce(extract_first(UNIT), lit("year")),
        "count": least(
            coalesce(parse_number(extract_first(rf"\b{NUMBER}")), lit(1)), lit(10**6)
        ).cast("int"),
        "year": coalesce(
            extract_first(r"\d{4}").try_cast("int"), F.year(today) - years_back
        ),
        "month": coalesce(
            extract_first(r"-(\d\d)-").cast("long"), month, 3 * quarter - 2, lit(1)
        ).cast("int"),
        "day": coalesce(day, lit(1)),
        "months": duration_months,
    }
    return struct(*(expr.alias(name) for name, expr in fields.items()))


def _resolve_period(date_parts: Column, today: Column, latest_start: Column) -> Column:
    """Resolve parsed date parts to a period. Its dates are null if the calendar date is invalid."""
    unit = date_parts["unit"]
    count = date_parts["count"]
    duration_months = date_parts["months"]
    is_later_in_year = date_parts["month"] * 100 + date_parts["day"] > F.month(
        latest_start
    ) * 100 + dayofmonth(latest_start)
    year = coalesce(
        date_parts["year"], F.year(latest_start) - is_later_in_year.cast("int")
    )
    start = parse_iso_date(
        format_string("%04d-%02d-%02d", year, date_parts["month"], date_parts["day"])
    )

    days_back = when(unit == "day", 1).when(unit == "week", 7) * count
    months_back = (
        when(unit == "month", 1).when(unit == "quarter", 3).otherwise(12) * count
    )
    trailing_start = date_add(
        coalesce(date_sub(today, days_back), add_months(today, -months_back)), 1
    )
    return (
        when(
            date_parts["way"] == "trailing",
            span(greatest(trailing_start, lit(EARLIEST_DATE)), today),
        )
        .when(date_parts["way"] == "before", previous_period(today, unit))
        .when(date_parts["way"] == "so_far", period_to_date(today, unit))
        .when(date_parts["way"] == "ever", span(lit(EARLIEST_DATE), today))
        .otherwise(
            span(
                start, greatest(start, date_sub(add_months(start, duration_months), 1))
            )
        )
    )


def with_periods(df: DataFrame, text_column: str, today: Column) -> DataFrame:
    """Add a ``periods`` array with one entry per ``PERIOD`` match in ``text_column``."""

    def parse_points(phrase: Column) -> Column:
        bounded_phrase = when(
            phrase.startswith("since "), concat(phrase, lit(" to today"))
        ).otherwise(phrase)
        return transform(
            regexp_extract_all(bounded_phrase, lit(_POINT), 0),
            lambda point: _parse_date_parts(point, today),
        )

    def resolve_range(points: Column, end_period: Column) -> Column:
        return span(
            _resolve_period(points[0], today, end_period["start_date"])["start_date"],
            end_period["end_date"],
        )

    derived_columns = {
        "points": transform(
            regexp_extract_all(text_column, lit(PERIOD), 0), parse_points
        ),
        "ends": transform(
            "points",
            lambda points: _resolve_period(element_at(points, -1), today, today),
        ),
        "periods": zip_with("points", "ends", resolve_range),
    }
    for name, expr in derived_columns.items():
        df = with_computed_once(df, name, expr)
    return df.drop("points", "ends")
