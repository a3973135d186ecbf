"""Numeric expressions whose edge cases differ from the obvious built-in."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round halves to even and scale back, all in doubles, as NumPy does.

    ``round`` and ``bround`` work on the decimal spelling of a double and disagree with that at times.
    """
    scale = float(10**digits)
    return rint(value * scale) / scale


def percentage(part: Column, whole: Column, digits: int = 3) -> Column:
    """``part`` as a rounded percentage of ``whole``; null if ``whole`` is 0."""
    return round_half_even(try_divide(part, whole) * 100, digits)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """The quotient, or 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """The probability that belongs to ``log_odds``."""
    return 1.0 / (1.0 + exp(-log_odds))


def is_constant(value: Column) -> Column:
    """Aggregate: whether the column takes no more than one value."""
    return F.min(value).eqNullSafe(F.max(value))


def pearson(a: Column, b: Column) -> Column:
    """Aggregate: Pearson's r over the rows that have both values; null if either side is constant.

    The built-in ``corr`` raises on a constant column under ANSI mode.
    """
    r = try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))
    return when(~is_constant(a) & ~is_constant(b), r)


def bucket(
    value: Column, edges: Sequence[float], include_lowest: bool = False
) -> Column:
    """The interval ``(lo, hi]`` between neighbouring ``edges`` that holds ``value``.

    Returns a struct of ``bucket`` (counted from 1), ``lo`` and ``hi``, or null outside every interval.
    The lowest edge itself is outside unless ``include_lowest`` is set.
    """
    found = lit(None).cast("struct<bucket:int, lo:double, hi:double>")
    for number, (lo, hi) in enumerate(pairwise(map(float, edges)), start=1):
        interval = struct(
            lit(number).alias("bucket"), lit(lo).alias("lo"), lit(hi).alias("hi")
        )
        above = value >= lo if include_lowest and number == 1 else value > lo
        found = when(above & (value <= hi), interval).otherwise(found)
    return found


def quantile_probabilities_sql(steps: int) -> str:
    """SQL for the constant array ``0, 1 / steps, ..., 1``, at which a quantile sketch can be read.

    It is spelled as one string, since thousands of separate literals would slow down planning.
    """
    shares = " ".join(str(step / steps) for step in range(steps + 1))
    return f"CAST(split('{shares}', ' ') AS array<double>)"
