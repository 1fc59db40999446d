"""Text patterns: numbers, dates and the missing-value tokens of a default CSV reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells a default CSV reader treats as missing (besides the empty string).
NULL_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Optional sign, digits with at most one decimal point (digits on one side at
# least), optional exponent. Space padding is trimmed before matching.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TRUE_WORDS = ["True", "TRUE", "true"]
FALSE_WORDS = ["False", "FALSE", "false"]

# Date layouts tried in this order, each with the shape a cell must have.
DATE_LAYOUTS = [
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("dd.MM.yyyy", r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
]

# Lower-case fragments that mark a column name as a time.
TIME_WORDS = ["date", "time", "year", "month", "day", "hour", "minute"]


def trim_spaces(c: Column) -> Column:
    return F.trim(c)


def is_number_text(c: Column) -> Column:
    return F.regexp_like(F.trim(c), F.lit(NUMBER_PATTERN))


def to_number(c: Column) -> Column:
    """The value of number text, NULL for anything else (so no 1d, NaN, inf or 1,000)."""
    t = F.trim(c)
    return F.when(F.regexp_like(t, F.lit(NUMBER_PATTERN)), t.try_cast("double"))


def parse_with(c: Column, layout: str) -> Column:
    """Timestamp of a cell under one layout; NULL unless the trimmed text has the
    layout's shape and names a real date and time. Read as UTC, so that the session's
    time zone neither moves nor skips an hour."""
    shape = dict(DATE_LAYOUTS)[layout]
    t = F.trim(c)
    return F.when(F.regexp_like(t, F.lit(shape)),
                  F.timestamp_add("MICROSECOND", F.unix_micros(F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(layout + "X"))),
                                  F.lit("1970-01-01").cast("timestamp_ntz")))


def first_layout(c: Column) -> Column:
    """The first layout that parses ``c``, NULL when none does."""
    out = None
    for layout, _ in DATE_LAYOUTS:
        cond = parse_with(c, layout).isNotNull()
        out = F.when(cond, F.lit(layout)) if out is None else out.when(cond, F.lit(layout))
    return out


def parse_by_layout(c: Column, layout: Column) -> Column:
    """Parse ``c`` with the layout named in the ``layout`` column."""
    out = None
    for name, _ in DATE_LAYOUTS:
        cond = layout == F.lit(name)
        out = F.when(cond, parse_with(c, name)) if out is None else out.when(cond, parse_with(c, name))
    return out
