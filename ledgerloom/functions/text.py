"""Text helpers: labels, e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_nonblank(sep: str, *cols: Column, skip: tuple[str, ...] = ("", "/")) -> Column:
    """Join values with ``sep``, skipping NULLs and the values in ``skip``; values are kept as stored."""
    arr = F.array(*cols)
    skip_arr = F.array(*[F.lit(s) for s in skip])
    kept = F.filter(arr, lambda v: v.isNotNull() & ~F.array_contains(skip_arr, v))
    return F.array_join(kept, sep)


def clean_email(col: Column) -> Column:
    """Trimmed, lower-cased address."""
    return F.lower(F.trim(col))


def email_address(col: Column) -> Column:
    """The address inside ``<...>`` when present, else the whole value; trimmed, lower-cased."""
    inner = F.regexp_extract(col, r"<([^>]*)>", 1)
    return clean_email(F.when(inner != "", inner).otherwise(col))
