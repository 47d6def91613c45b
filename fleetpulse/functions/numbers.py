"""Numeric expressions: finiteness checks, exact sums and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for money and distance sums. Doubles are converted
# through their shortest decimal text, so 0.1 + 0.2 sums to exactly 0.3.
# Values may reach 10^27; one digit is left so that adding two of them keeps all decimals.
EXACT = "decimal(37,10)"


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def exact(x: Column) -> Column:
    """Cast a finite double to the exact decimal type used for sums."""
    return x.cast(EXACT)


def exact_sum(x: Column) -> Column:
    """Exact decimal sum of a double column."""
    return F.sum(exact(x))


def to_double(x: Column) -> Column:
    return x.cast("double")


def format_hundredths(x: Column) -> Column:
    """Format a double with pattern ``#.00``: two decimals, no grouping, no leading zero."""
    return F.call_function("format_number", x, F.lit("#.00"))
