"""Column expressions: text handling, value parsing and code maps.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from tierhouse.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode,
    decode_country,
)
from tierhouse.functions.parse import (
    birth_date_from_text,
    parse_compact_date,
    parse_day_first_date,
    parse_decimal,
    parse_int,
    parse_iso_date,
    repair_date_text,
)
from tierhouse.functions.text import fold_key, strip_chars, trim_spaces

__all__ = [
    "COUNTRY_NAMES",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "birth_date_from_text",
    "decode",
    "decode_country",
    "fold_key",
    "parse_compact_date",
    "parse_day_first_date",
    "parse_decimal",
    "parse_int",
    "parse_iso_date",
    "repair_date_text",
    "strip_chars",
    "trim_spaces",
]
