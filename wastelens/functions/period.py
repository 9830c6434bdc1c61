"""Period text of a record: sliced from the timestamp text, never parsed.

A record's year is characters 7 to 10 of its timestamp and its month characters
1 to 2, counted in Unicode characters. Slicing keeps the impossible date
02/29/2021 in February 2021 and gives malformed timestamps their own (odd)
period texts, so no record is lost or moved by a parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_text(timestamp: Column | str = "timestamp") -> Column:
    """Characters 7 to 10 of the timestamp text."""
    return F.substring(F.col(timestamp) if isinstance(timestamp, str) else timestamp, 7, 4)


def month_text(timestamp: Column | str = "timestamp") -> Column:
    """Characters 1 to 2 of the timestamp text."""
    return F.substring(F.col(timestamp) if isinstance(timestamp, str) else timestamp, 1, 2)


def is_four_digit_year(year: Column | str = "year") -> Column:
    """True when the year text is exactly four ASCII digits (null input gives false)."""
    c = F.col(year) if isinstance(year, str) else year
    return F.coalesce(c.rlike(r"^[0-9]{4}\z"), F.lit(False))


def is_calendar_month(month: Column | str = "month") -> Column:
    """True when the month text is '01' to '12' (null input gives false)."""
    c = F.col(month) if isinstance(month, str) else month
    return F.coalesce(c.isin([f"{m:02d}" for m in range(1, 13)]), F.lit(False))


def validate_period(year: int | None, month: int | None) -> None:
    """Reject periods the report cannot mean: a month without a year, or outside 1-12."""
    if year is not None and (isinstance(year, bool) or not isinstance(year, int)):
        raise TypeError(f"year must be an integer, got {year!r}")
    if month is not None:
        if isinstance(month, bool) or not isinstance(month, int):
            raise TypeError(f"month must be an integer, got {month!r}")
        if year is None:
            raise ValueError("a month can only be chosen together with a year")
        if not 1 <= month <= 12:
            raise ValueError(f"month must be between 1 and 12, got {month}")


def year_key(year: int) -> str:
    """The year's plain decimal text, as a record's year text must equal it."""
    if isinstance(year, bool) or not isinstance(year, int):
        raise TypeError(f"year must be an integer, got {year!r}")
    return str(year)


def month_key(month: int) -> str:
    """The month padded to two digits ('03' for 3)."""
    if isinstance(month, bool) or not isinstance(month, int):
        raise TypeError(f"month must be an integer, got {month!r}")
    if not 1 <= month <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")
    return f"{month:02d}"
