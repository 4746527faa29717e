"""Numeric helpers that keep nulls and avoid ANSI-mode errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double half-to-even at ``digits`` places, as NumPy does.

    ``rint(x * 10^d) / 10^d`` rounds the binary value, so 1.015 gives 1.01 and
    0.125 gives 0.12.  Spark's ``bround`` works on the decimal text instead.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def clip_lower(c: str | Column, lower: float) -> Column:
    """Raise values below ``lower`` to it; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < F.lit(lower), F.lit(float(lower))).otherwise(c)


def pct_of(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100``; null when the denominator is null or 0."""
    den = _col(den)
    return F.when(den != 0, _col(num) / den * F.lit(100.0))


def two_decimals(c: str | Column) -> Column:
    """Display text with exactly two decimals and a dot, after half-even rounding."""
    r = round_half_even(c, 2)
    return F.when(r.isNotNull(), F.format_string("%.2f", r))


def trunc_long(c: str | Column, guard_digits: int = 6) -> Column:
    """Truncate toward zero to a bigint.

    The value is first rounded at ``guard_digits`` places, so a sum of cent
    amounts that is whole up to floating error (920.9999999999) truncates to
    the whole number it stands for.
    """
    c = F.round(_col(c).cast("double"), guard_digits)
    return (F.signum(c) * F.floor(F.abs(c))).cast("long")


def exact_mean(c: str | Column, scale: int = 8) -> Column:
    """Mean computed in decimal arithmetic and returned as a double.

    Summing doubles depends on the order rows arrive in, which can move a
    mean across a rounding boundary; a decimal sum is exact, so the mean is
    the same on every partitioning.  Inputs are taken at ``scale`` places.
    """
    return F.avg(_col(c).cast(f"decimal(30,{scale})")).cast("double")


def exact_sum(c: str | Column, scale: int = 8) -> Column:
    """Sum computed in decimal arithmetic (order independent), returned as a double."""
    return F.sum(_col(c).cast(f"decimal(30,{scale})")).cast("double")
