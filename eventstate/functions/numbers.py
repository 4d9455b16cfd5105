"""Exact integer arithmetic and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WIDTH = 10


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` without converting to floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def format_label(prefix: str, number: Column, width: int = LABEL_WIDTH) -> Column:
    """Return ``prefix`` followed by ``number``, left-padded to ``width`` and never truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit(" "), width - F.length(digits)), digits
    )
