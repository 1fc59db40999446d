"""Calendar periods labelled by their last day: D, W (Monday to Sunday), M, Q, Y."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQS = ("D", "W", "M", "Q", "Y")
MONTHS_PER = {"M": 1, "Q": 3, "Y": 12}
DAYS_PER = {"D": 1, "W": 7}


def period_start(t: Column, freq: str) -> Column:
    """First day of the period holding date or timestamp ``t``."""
    d = F.to_date(t)
    if freq == "D":
        return d
    if freq == "W":
        return F.to_date(F.date_trunc("week", d))
    if freq == "M":
        return F.trunc(d, "month")
    if freq == "Q":
        return F.trunc(d, "quarter")
    if freq == "Y":
        return F.trunc(d, "year")
    raise ValueError(f"unknown frequency {freq!r}; use one of {FREQS}")


def end_of(start: Column, freq: str) -> Column:
    """Last day of the period starting on ``start``."""
    if freq == "D":
        return start
    if freq == "W":
        return F.date_add(start, 6)
    return F.last_day(F.add_months(start, MONTHS_PER[freq] - 1))


def period_end(t: Column, freq: str) -> Column:
    return end_of(period_start(t, freq), freq)


def shift_start(start: Column, freq: str, steps: Column) -> Column:
    """The period start ``steps`` periods after ``start``."""
    if freq in DAYS_PER:
        return F.date_add(start, (steps * F.lit(DAYS_PER[freq])).cast("int"))
    return F.add_months(start, (steps * F.lit(MONTHS_PER[freq])).cast("int"))


def periods_between(first: Column, last: Column, freq: str) -> Column:
    """Whole periods from the period start ``first`` to the period start ``last``."""
    if freq in DAYS_PER:
        return (F.datediff(last, first) / F.lit(DAYS_PER[freq])).cast("long")
    return (F.months_between(last, first) / F.lit(MONTHS_PER[freq])).cast("long")


def period_starts(first: Column, last: Column, freq: str) -> Column:
    """Array of every period start from ``first`` to ``last`` inclusive."""
    n = periods_between(first, last, freq)
    return F.transform(F.sequence(F.lit(0).cast("long"), n), lambda i: shift_start(first, freq, i))
