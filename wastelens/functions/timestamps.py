"""Strict reading of the record timestamp text for calendar-based reports.

Period reports slice the text (see period.py). Reports on real calendar dates
or hours only count a timestamp that is ASCII MM/dd/yyyy, one space, then
hour:minute:second of one or two digits each, names a real date, and has hour
0-23 and minute and second 0-59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_timestamp_shape(timestamp: Column | str = "timestamp") -> Column:
    """True when the text has the record timestamp's shape (null gives false)."""
    return F.coalesce(_col(timestamp).rlike(TIMESTAMP_SHAPE), F.lit(False))


def days_in_month(year: Column, month: Column) -> Column:
    """Length of the month in the proleptic Gregorian calendar (null for a month outside 1-12)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE of year, month and day, or null when they name no real calendar day.

    Validity is plain integer arithmetic; the date is only built for valid
    parts, so no row ever reaches a failing date constructor.
    """
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month(year, month))
    return F.when(F.coalesce(ok, F.lit(False)), F.make_date(year, month, day))


def parse_record_timestamp(timestamp: Column | str = "timestamp") -> Column:
    """Struct (shape_ok, valid, day DATE, hour, minute, second) of a record timestamp.

    valid is true only for a well-shaped text naming a real date and time; day
    and the time fields are null unless valid. `day` carries the whole test
    (it is null exactly when the timestamp is invalid) and the other fields
    derive from it, so the regular expression and the date parse appear once
    in each place the optimizer inlines a field.
    """
    ts = _col(timestamp)
    shape_ok = has_timestamp_shape(ts)
    clock = F.substring(ts, 12, 8)
    hour = F.substring_index(clock, ":", 1).cast("int")
    minute = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).cast("int")
    second = F.substring_index(clock, ":", -1).cast("int")
    clock_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    # With the shape checked, the date is fixed-width digits: rearranged as yyyy-MM-dd,
    # Spark's own date cast validates it (null for 02/29/2021 or 04/31/2021).
    year_digits = F.substring(ts, 7, 4)
    iso_date = F.concat(year_digits, F.lit("-"), F.substring(ts, 1, 2), F.lit("-"), F.substring(ts, 4, 2))
    day = F.when(shape_ok, F.when(clock_ok & (year_digits != "0000"), iso_date.try_cast("date")))
    valid = day.isNotNull()
    return F.struct(
        shape_ok.alias("shape_ok"),
        valid.alias("valid"),
        day.alias("day"),
        F.when(valid, hour).alias("hour"),
        F.when(valid, minute).alias("minute"),
        F.when(valid, second).alias("second"),
    )
