"""Text helpers shared by the loads and the joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def fold_key(c: Column | str) -> Column:
    """Comparison form of a business key: upper-cased, trailing spaces removed.

    The source system compared keys case-insensitively and ignored trailing
    spaces; joining on this form reproduces that while the original value is
    what the tables keep.
    """
    return F.upper(F.rtrim(_col(c)))
