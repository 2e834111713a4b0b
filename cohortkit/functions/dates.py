"""Date arithmetic on whole days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def date_text(d: Column) -> Column:
    return F.date_format(d, DATE_FORMAT)


def parse_date(text: Column) -> Column:
    """Parse 'yyyy-MM-dd'; text that does not parse gives null."""
    return F.try_to_date(text, DATE_FORMAT)


def shift_days(d: Column, days: int) -> Column:
    return F.date_add(d, days)


def days_between(later: Column, earlier: Column) -> Column:
    """later - earlier in days (signed)."""
    return F.datediff(later, earlier)
