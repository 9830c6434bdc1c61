"""Column expressions shared by the operators: all built-in Spark functions."""

from wastelens.functions.labels import assigned_loss_reason, derived_waste_type
from wastelens.functions.numbers import any_script_int, strict_int
from wastelens.functions.period import (
    is_calendar_month,
    is_four_digit_year,
    month_key,
    month_text,
    validate_period,
    year_key,
    year_text,
)
from wastelens.functions.timestamps import parse_record_timestamp

__all__ = [
    "any_script_int",
    "assigned_loss_reason",
    "derived_waste_type",
    "is_calendar_month",
    "is_four_digit_year",
    "month_key",
    "month_text",
    "parse_record_timestamp",
    "strict_int",
    "validate_period",
    "year_key",
    "year_text",
]
