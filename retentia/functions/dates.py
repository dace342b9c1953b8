"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retentia.functions.text import blank_to_null

# year-month-day with a four-digit year from 0001 on and one- or two-digit month and day
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_date(c: Column | str) -> Column:
    """Parse 'yyyy-M-d' text to DATE; anything else (or blank) is NULL.

    The shape check runs first because the conversion alone accepts more, such
    as a year by itself; try_to_date then rejects impossible days such as
    '2024-02-30' without raising under ANSI mode.
    """
    return trimmed_date(blank_to_null(c))


def trimmed_date(text: Column) -> Column:
    """parse_date of a text without white space around it."""
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def month_index(later: Column, earlier: Column) -> Column:
    """Whole calendar months from earlier to later (both any day of a month)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def ratio4(num: Column, den: Column) -> Column:
    """num / den as double rounded to 4 places, halves away from zero; NULL on 0."""
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), 4)
