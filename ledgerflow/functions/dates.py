"""Date arithmetic and parsing. Months are represented by their last day throughout the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    last_day,
    month,
    regexp_extract,
    regexp_replace,
    year,
)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_end_after(start: Column | str, months: Column | int) -> Column:
    """Add ``months`` to ``start`` and return the last day of the resulting month."""
    return last_day(add_months(start, months))


def parse_compact_date(text: Column) -> Column:
    """Parse the first eight characters as yyyyMMdd, ignoring any trailing time and time zone."""
    iso_date = regexp_replace(
        text, r"(?s)^(?:((?!0000)[0-9]{4})([0-9]{2})([0-9]{2}))?.*", "$1-$2-$3"
    )
    return iso_date.try_cast("date")


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd or dd/MM/yyyy format, returning null for anything else."""
    iso_date = regexp_replace(text, r"^(..)/(..)/(....)\z", "$3-$2-$1")
    return regexp_extract(
        iso_date, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")
