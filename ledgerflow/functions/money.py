"""Exact decimal arithmetic. Floating-point error would make comparisons at exactly one cent unreliable."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if all are null."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left` minus `right`, cast to `TOTAL_TYPE`."""
    return (as_column(left) - as_column(right)).cast(TOTAL_TYPE)


def is_within_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance: Decimal
) -> Column:
    """Check whether the amounts differ by at most `tolerance`; null if either is null."""
    return F.abs(as_column(left) - as_column(right)) <= F.lit(tolerance)


def format_amount(amount: ColumnOrName) -> Column:
    """Format the amount as a string without trailing decimal zeros: 100.00 becomes 100 and 0.50 becomes 0.5."""
    return F.regexp_replace(
        as_column(amount).cast("string"), r"\.0+$|(\.\d*[1-9])0+$", "$1"
    )
