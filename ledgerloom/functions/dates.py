"""Date helpers: leap years and month stepping that keeps a clamped day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column) -> Column:
    """Gregorian leap year test on a year column."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def clamped_chain_array(start: Column, step_months: Column, count: Column) -> Column:
    """Array of ``count`` dates from ``start``, each ``step_months`` after the previous one,
    the day clamped to the month length as each step is taken.

    Built with ``aggregate`` over a ``sequence`` so one row holds its own chain and no
    window or shuffle is needed.
    """
    steps = F.sequence(F.lit(1), F.greatest(count - 1, F.lit(1)))
    first = F.array(start)
    chain = F.aggregate(
        steps,
        first,
        lambda acc, k: F.concat(
            acc,
            F.array(
                F.make_date(
                    F.year(F.add_months(start, k * step_months)),
                    F.month(F.add_months(start, k * step_months)),
                    F.least(
                        F.dayofmonth(F.element_at(acc, -1)),
                        F.dayofmonth(F.last_day(F.add_months(start, k * step_months))),
                    ),
                )
            ),
        ),
    )
    return F.when(count <= 0, F.array().cast("array<date>")).when(count == 1, first).otherwise(chain)
