"""Money columns: decimal(18,2), rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY


def money(col: Column | str) -> Column:
    """Cast to the money type; the value must already have at most two decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def round_money(col: Column | str) -> Column:
    """Round to cents, half away from zero (Spark's decimal ``round`` is HALF_UP), as money."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, 0 when there is nothing to add, back in the money type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def signed_balance() -> Column:
    """A ledger line's balance: debit - credit."""
    return (F.col("debit") - F.col("credit")).cast(MONEY)
