"""Expressions for monetary amounts, which are stored as doubles and may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, when

from tripstrata.functions import ColumnOrName, as_column

INFINITY = float("inf")
# Amounts whose absolute value exceeds this many dollars are not converted to cents.
MAX_AMOUNT = 1_000_000
# As a double, a half-cent value such as 1.005 is slightly below the midpoint. This epsilon exceeds
# that representation error for every amount up to MAX_AMOUNT.
_ROUNDING_EPSILON = 1e-7


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < INFINITY


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < INFINITY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents, rounding half away from zero. Null, NaN and out-of-range amounts become null.

    Sums of cents are exact in any order. Plain arithmetic is used because Spark's built-in rounding
    of a double allocates a BigDecimal for every row.
    """
    amount = as_column(amount)
    adjusted_cents = amount * 100 + signum(amount) * (0.5 + _ROUNDING_EPSILON)
    return when(F.abs(amount) <= MAX_AMOUNT, adjusted_cents.cast("long"))


def rounded_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts and round to the nearest cent. Return null if there are none."""
    # Round off floating-point error first so that half-cent ties do not depend on row order.
    return F.round(F.round(F.sum(amount), 6), 2)


def positive_sum(amount: ColumnOrName) -> Column:
    """Sum the finite positive amounts, treating all other values as 0."""
    return F.sum(when(is_positive(amount), as_column(amount)).otherwise(0.0))
