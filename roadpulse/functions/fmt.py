"""Two-decimal rendering used by report lines and index documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """Text with exactly two decimals, rounded half up from the shortest decimal form.

    Java's formatter rounds the shortest representation, so 2.675 gives '2.68'.
    Null and non-finite values give null.
    """
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, F.format_string("%.2f", value))


def two_decimals_number(value: Column) -> Column:
    """The value as decimal(38,2) (half up from the shortest form), so JSON keeps '11.10'."""
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value.cast("decimal(38,2)"))
