"""Code maps that turn source codes into warehouse labels.

Codes are compared after trimming spaces and upper-casing.  The maps are plain
data so reports (for example the code coverage audit) can show them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import _col

# CRM marital status codes and their labels; anything else is 'N/A'.
MARITAL_STATUS: Mapping[str, str] = {
    "M": "Married",
    "MARRIED": "Married",
    "S": "Single",
    "SINGLE": "Single",
}

# CRM gender codes; anything else, including the word 'Male', is 'N/A'.
CRM_GENDER: Mapping[str, str] = {"M": "Male", "F": "Female"}

# CRM product line codes; anything else is 'N/A'.
PRODUCT_LINE: Mapping[str, str] = {
    "M": "Mountain",
    "R": "Road",
    "S": "Other Sales",
    "T": "Touring",
}

# ERP gender codes; anything else is 'n/a' (lower case in this source).
ERP_GENDER: Mapping[str, str] = {
    "F": "Female",
    "FEMALE": "Female",
    "M": "Male",
    "MALE": "Male",
}

# ERP country codes; blank text is 'n/a', other values keep their trimmed text.
COUNTRY_NAMES: Mapping[str, str] = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": "n/a",
}

UNKNOWN_CRM = "N/A"
UNKNOWN_ERP = "n/a"


def decode(c: Column | str, mapping: Mapping[str, str], default: Column | str) -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; otherwise ``default``.

    ``default`` is a literal label or a column.  A NULL code takes the default.
    """
    code = F.upper(F.trim(_col(c)))
    labels: dict[str, list[str]] = {}
    for k, v in mapping.items():
        labels.setdefault(v, []).append(k)
    otherwise = default if isinstance(default, Column) else F.lit(default)
    expr = None
    for label, codes in labels.items():
        cond = code.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return otherwise if expr is None else expr.otherwise(otherwise)


def decode_country(c: Column | str) -> Column:
    """Standardise a country: known codes to names, blank to 'n/a', NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), decode(col, COUNTRY_NAMES, F.trim(col)))
