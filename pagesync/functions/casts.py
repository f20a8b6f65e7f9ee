"""Checked casts from staged text to the target's types.

Each cast has a matching predicate, so the contract check can report a failure instead of
the cast silently producing NULL or a rounded value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagesync.spec import AMOUNT_TYPE, ID_TYPE

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_integer_text(c: Column) -> Column:
    """An optionally signed integer of decimal digits that fits decimal(38,0)."""
    return c.rlike(_INTEGER) & c.try_cast(ID_TYPE).isNotNull()


def is_decimal_text(c: Column) -> Column:
    """An optionally signed decimal number with '.' as separator that fits the amount type."""
    return c.rlike(_DECIMAL) & c.try_cast(AMOUNT_TYPE).isNotNull()


def is_calendar_date(c: Column) -> Column:
    """A real calendar date written year-month-day with '-'."""
    return c.rlike(_DAY) & F.try_to_date(c, "yyyy-M-d").isNotNull()


def to_number(c: Column) -> Column:
    """Integer text to decimal(38,0); leading zeros drop. Non-integers give NULL."""
    return F.when(c.rlike(_INTEGER), c.try_cast(ID_TYPE))


def to_amount(c: Column) -> Column:
    """Decimal text to decimal(38,10), rounded half away from zero."""
    return F.when(c.rlike(_DECIMAL), c.try_cast(AMOUNT_TYPE))


def to_day(c: Column) -> Column:
    """Year-month-day text to a date; impossible dates give NULL."""
    return F.when(c.rlike(_DAY), F.try_to_date(c, "yyyy-M-d"))
