"""Numeric column expressions with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson correlation over complete pairs; NULL for < 2 pairs or a constant side.

    ``corr`` raises a division-by-zero error under ANSI mode on constant input;
    this form divides with ``try_divide`` instead.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _split(a: Column) -> tuple[Column, Column]:
    c = F.lit(_SPLITTER) * a
    high = c - (c - a)
    return high, a - high


def scaled_round_half_even(x: Column, digits: int) -> Column:
    """round(x * 10**digits) to a long, judged on the exact binary value of ``x``.

    The product is computed with an error-free transformation (Dekker's
    two-product), so 2.675, stored as 2.67499999..., gives 267 and an exact
    binary half such as 0.125 goes to the even neighbour. This is what
    correctly rounded printing of a double does.
    """
    scale = F.lit(float(10**digits))
    product = x * scale
    xh, xl = _split(x)
    sh, sl = _split(scale)
    error = ((xh * sh - product) + xh * sl + xl * sh) + xl * sl
    floor_p = F.floor(product)
    on_half = (product - floor_p) == F.lit(0.5)
    rounded = (
        F.when(on_half & (error > 0), floor_p + 1)
        .when(on_half & (error < 0), floor_p)
        .otherwise(F.rint(product))
    )
    return rounded.cast("long")


def format_fixed(x: Column, digits: int) -> Column:
    """Text of ``x`` with exactly ``digits`` decimals, as correct rounding prints it (``%.Nf``)."""
    magnitude = scaled_round_half_even(F.abs(x), digits)
    unit = 10**digits
    whole = F.floor(magnitude / F.lit(unit)).cast("string")
    fraction = F.lpad((magnitude % F.lit(unit)).cast("string"), digits, "0")
    # The text form keeps the sign of negative zero, which printf also prints.
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), fraction)
