"""Whole-number text to INT, without Spark's lenient trimming."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """INT of an optional sign plus ASCII digits within INT range, else null.

    Spark's own cast trims spaces; delivered files must not be trusted that far,
    so ' 7', '1.5', '12oz' and '2147483648' all become null.
    """
    c = _col(text)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, built from the Unicode tables."""
    source, target = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


_NON_ASCII_DIGITS, _ASCII_VALUES = _decimal_digit_tables()


def any_script_int(text: Column | str) -> Column:
    """INT of an optional sign plus decimal digits of any script, no spaces, within INT range."""
    c = _col(text)
    ascii_text = F.translate(c, _NON_ASCII_DIGITS, _ASCII_VALUES)
    return F.when(c.rlike(r"^[+-]?\p{Nd}+\z"), strict_int(ascii_text))
