"""Numeric string parsing and decimal arithmetic that keeps monetary amounts free of floating-point error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import matches

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"

_CENT = Decimal("0.01")
_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_number(text: Column) -> Column:
    """Return whether the text is numeric, allowing a sign, decimal point, exponent and surrounding spaces."""
    return matches(text, rf"\A{_NUMBER_PATTERN}")


def is_nonzero_number(text: Column) -> Column:
    """Return whether the text is a non-zero number, however small, before any rounding."""
    return matches(text, rf"\A(?=[ +\-0.]*+[1-9]){_NUMBER_PATTERN}")


def _to_decimal(text: Column, decimal_type: str) -> Column:
    # Rounding a value such as 1e-9999999 as a decimal takes minutes, so replace tiny values with zero first.
    is_negligible = F.abs(text.try_cast("double")) < 1e-30
    return F.when(
        is_number(text),
        F.when(is_negligible, "0").otherwise(text).try_cast(decimal_type),
    )


def to_amount(text: Column) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero. Return null if invalid or on overflow."""
    return _to_decimal(text, AMOUNT_TYPE)


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse a number and truncate it toward zero. Return null if it is invalid or overflows ``integer_type``."""
    # Truncate non-exponent values to one decimal place first, or the cast would round a long run of nines up.
    truncated = F.regexp_replace(text, r"(\.\d)\d++(?= *+\z)", "$1")
    return _to_decimal(truncated, "decimal(38,19)").try_cast(integer_type)


def total(amount: Column, where: Column | None = None) -> Column:
    """Sum the amounts that satisfy ``where``, returning null if there are none."""
    return F.sum(amount if where is None else F.when(where, amount)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column, where: Column | None = None) -> Column:
    """Sum the amounts that satisfy ``where``, returning zero if there are none."""
    return F.coalesce(total(amount, where), F.lit(0).cast(TOTAL_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts without rounding, returning null if ``denominator`` is zero.

    Both operands are scaled to integer cents first, so that equal fractions produce identical doubles.
    """
    return F.try_divide(
        (numerator.cast(TOTAL_TYPE) * 100).cast("double"),
        (denominator.cast(TOTAL_TYPE) * 100).cast("double"),
    )


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Divide an amount by a positive count, rounding half away from zero to the nearest cent.

    Rounding is based on the remainder to avoid double rounding, since decimal division already rounds its result.
    """
    modulus = count * F.lit(_CENT)
    remainder = amount % modulus
    rounding_adjustment = (
        F.when(F.abs(remainder) * 2 < modulus, 0)
        .when(amount < 0, -_CENT)
        .otherwise(_CENT)
    )
    return (((amount - remainder) / count).cast(TOTAL_TYPE) + rounding_adjustment).cast(
        TOTAL_TYPE
    )
