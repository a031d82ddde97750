"""Rounding, exact division and root finding for monetary amounts and rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    lit,
    rint,
    signum,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
)

# Each iteration adds one bit of precision, narrowing the bracket to about 1e-13 of its width.
_BISECTION_ITERATIONS = 44


def signed_amount() -> Column:
    """Return a stored transaction's amount as a signed cash flow, negative for expenses."""
    return expr("IF(is_expense, -amount, amount)")


def signed_quantity() -> Column:
    """Return the position change: positive for purchases, negative for sales, zero for taxes."""
    return expr(
        "BIGINT(quantity) * CASE operation_type WHEN 'purchase' THEN 1 WHEN 'sale' THEN -1 "
        "ELSE 0 END"
    )


def ticks(price_col: str) -> Column:
    """Convert a scale-4 decimal column to integer ticks of 0.0001, held exactly in a double.

    Sums and products of ticks are exact below 2^53 and their quotients are correctly rounded,
    at a fraction of the cost of high-precision decimals.
    """
    return expr(f"rint(DOUBLE({price_col}) * 10000)")


def _round_half_away_from_zero(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. Never returns negative zero."""
    half_even = rint(value)
    return when(F.abs(value - half_even) == 0.5, value + signum(value) / 2).otherwise(
        half_even + 0.0
    )


def round_double(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, avoiding the ``BigDecimal`` conversion in ``round``."""
    return _round_half_away_from_zero(value * 10.0**scale) / 10.0**scale


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two doubles and round to ``scale`` decimals, returning null for a zero denominator.

    The numerator is scaled before dividing so that rounding ties stay exact for integer operands.
    """
    return (
        _round_half_away_from_zero(try_divide(numerator * 10.0**scale, denominator))
        / 10.0**scale
    )


def precise_quotient(numerator: Column, divisor: Column) -> Column:
    """Divide a high-precision scale-4 decimal by a bigint, to 13 places; null for a zero divisor.

    Spark would keep only six places, so rounding the result to four would cause double rounding.
    Dividing the remainder separately preserves the digits needed to round correctly.
    """
    remainder = try_mod(numerator, divisor)
    integer_part = try_divide(numerator - remainder, divisor).cast("decimal(24,0)")
    return integer_part + try_divide(remainder, divisor).cast("decimal(14,13)")


def find_root(func: Callable[[Column], Column], low: float, high: float) -> Column:
    """Find a root of ``func`` between ``low`` and ``high`` for each row, using bisection.

    The caller must check that ``func`` does not have the same non-zero sign at both endpoints.
    """

    def bisect_step(bracket: Column, iteration: Column) -> Column:
        def update_bracket(midpoint: Column) -> Column:
            root_is_above = func(midpoint) * bracket["sign"] > 0
            return when(root_is_above, bracket.withField("low", midpoint)).otherwise(
                bracket
            )

        # Bind the midpoint via a single-element array so it is not recomputed in every term.
        midpoint = array(bracket["low"] + (high - low) / F.pow(lit(2.0), iteration))
        return transform(midpoint, update_bracket)[0]

    initial_bracket = struct(
        lit(low).alias("low"), signum(func(lit(low))).alias("sign")
    )
    return aggregate(
        expr(f"sequence(1, {_BISECTION_ITERATIONS})"), initial_bracket, bisect_step
    )["low"]
