"""Strict text-to-value conversions used by the Bronze loads.

Each parser first checks the exact shape of the text with a regular expression
and only then converts it, so values Spark's lenient casts would accept (tabs,
exponents, one-digit months in the wrong format) become NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import _col

#: Optional sign and decimal digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
#: Optional sign, digits, and an optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: yyyy-MM-dd; there is no year 0.
ISO_DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: yyyyMMdd
COMPACT_DATE_TEXT = r"^(?!0000)[0-9]{8}\z"
#: d-M-yyyy, day and month of one or two digits.
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"

#: Date-repair translation: slash, en dash and em dash become hyphens, a
#: no-break space becomes a space and a tab is deleted.
DATE_REPAIR_FROM = "/\u2013\u2014\u00a0\t"
DATE_REPAIR_TO = "--- "

#: Earliest birth date the ERP load accepts.
EARLIEST_BIRTH_DATE = "1753-01-01"


def parse_int(c: Column | str) -> Column:
    """Space-trimmed text of an optional sign and digits as ``int``, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Space-trimmed plain decimal text as ``decimal(p, s)``, else NULL.

    Rounds half away from zero; text that overflows the type after rounding,
    commas, exponents and empty text give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` naming a real calendar date, else NULL."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def parse_compact_date(c: Column | str) -> Column:
    """Space-trimmed ``yyyyMMdd`` naming a real calendar date, else NULL.

    Casting ISO text takes about half the time of parsing by a pattern.
    """
    t = F.trim(_col(c))
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when(t.rlike(COMPACT_DATE_TEXT), iso.try_cast("date"))


def parse_day_first_date(c: Column | str) -> Column:
    """Space-trimmed ``d-M-yyyy`` naming a real calendar date, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(t, "d-M-yyyy"))


def repair_date_text(c: Column | str) -> Column:
    """Normalise hand-typed date text before parsing.

    Slashes and dashes become hyphens, no-break spaces become spaces, tabs are
    deleted, surrounding spaces are trimmed and empty text becomes NULL.
    """
    repaired = F.trim(F.translate(_col(c), DATE_REPAIR_FROM, DATE_REPAIR_TO))
    return F.nullif(repaired, F.lit(""))


def birth_date_from_text(c: Column | str) -> Column:
    """Repaired day-first birth date; NULL when unparseable or before 1753."""
    d = parse_day_first_date(repair_date_text(c))
    return F.when(d >= F.lit(EARLIEST_BIRTH_DATE).cast("date"), d)
