"""Ratios and rounding shared by every report.

Rates are rounded half to even to four decimals. ``rint(x * 10^d) / 10^d``
reproduces NumPy's rounding of the ratio exactly, where Spark's ``round``
(half up) and ``bround`` (on the decimal value) differ in a few ties. Adding
0.0 turns a negative zero into 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import col_of


def round_half_even(x: Column, digits: int = 4) -> Column:
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 4, empty: float | None = None) -> Column:
    """Ratio rounded half to even; ``empty`` (default null) when the denominator is 0."""
    r = round_half_even(ratio(num, den), digits)
    return F.coalesce(r, F.lit(empty)) if empty is not None else r


def net_adds(new: Column | str, cancelled: Column | str) -> Column:
    return col_of(new) - col_of(cancelled)


def churn_rate(cancelled: Column | str, base: Column | str, digits: int = 4) -> Column:
    """Cancellations over the opening base; 0.0 on an empty base."""
    return rounded_ratio(cancelled, base, digits, empty=0.0)


def net_growth_rate(net: Column | str, base: Column | str, digits: int = 4) -> Column:
    """Net adds over the opening base; 0.0 on an empty base, never -0.0."""
    return rounded_ratio(net, base, digits, empty=0.0)


def as_percent(rate: Column | str) -> Column:
    """A 4-decimal rate as a percentage with at most two decimals (0.0312 -> 3.12)."""
    return F.rint(col_of(rate) * F.lit(10000.0)) / F.lit(100.0) + F.lit(0.0)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double money column computed in decimal, so the result does not
    depend on how rows are split into partitions; returned as a double."""
    return F.sum(col_of(c).cast("decimal(38,6)")).cast("double")
