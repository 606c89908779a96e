"""Column expressions for dirty numeric text and report rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits, optional fraction and exponent.
# Anything else (NaN, inf, hex, '5d', padded text, booleans) is not a number.
DECIMAL_LITERAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_decimal_literal(text: Column) -> Column:
    """True when ``text`` is a plain decimal literal; null text gives false."""
    return F.coalesce(text.rlike(DECIMAL_LITERAL), F.lit(False))


def truncated_long(text: Column) -> Column:
    """The literal's value truncated toward zero as a bigint, or null if it does not fit.

    Works on the digits, so long fractions cannot round up across an integer: an exponent
    moves the decimal point, and what stands before the point is the result. Plain integers,
    which most texts are, are read directly.
    """
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint")).otherwise(_moved_point(text))


def _moved_point(text: Column) -> Column:
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(whole, F.regexp_extract(text, r"\.([0-9]*)", 1))
    power = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1)
    shift = F.when(power == "", F.lit(0)).otherwise(
        F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), F.lit(-1000000)).otherwise(F.lit(1000000))))
    point = F.length(whole) + F.greatest(F.least(shift, F.lit(1000000)), F.lit(-1000000))
    before = F.substr(F.rpad(digits, F.greatest(F.length(digits), F.least(point, F.length(digits) + 40)), F.lit("0")), F.lit(1), point)
    signed = F.concat(F.when(text.startswith("-"), "-").otherwise(""), before).try_cast("bigint")
    return F.when(is_decimal_literal(text), F.when(~digits.rlike("[1-9]") | (point <= 0), F.lit(0).cast("bigint"))
                  .when(point <= F.length(digits) + 40, signed))


def is_negative_literal(text: Column) -> Column:
    """True when a decimal literal is below zero ('-0' and '-0.0' are not)."""
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1)
    return text.startswith("-") & mantissa.rlike("[1-9]")


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale by 10^digits, round to the nearest integer with ties to even, scale back."""
    scale = float(10 ** digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def exact_mean(value: Column) -> Column:
    """Mean of an integral column: exact bigint sum divided once by the count."""
    return F.sum(value).cast("double") / F.count(value).cast("double")
