"""Publication-day rules: the day is a text prefix, never a time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_prefix(text: Column) -> Column:
    """First ten characters of a timestamp text (all of it when shorter)."""
    return F.substring(text, 1, 10)


def is_calendar_day(day: Column) -> Column:
    """True when text is exactly a real calendar date YYYY-MM-DD; NULL input gives false."""
    shaped = day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.coalesce(shaped & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), F.lit(False))


def yyyymmdd_to_iso(text: Column) -> Column:
    """A request date YYYYMMDD as YYYY-MM-DD text, for comparison with publication days."""
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
