"""Splitting delimited text lines into fields with built-in expressions.

The ERP customer file arrives as raw lines whose fields may be enclosed in
double quotes.  A comma inside quotes does not separate fields; a field that
starts and ends with a quote loses them.  A line with an odd number of quotes
has an unclosed quote and no well-defined field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separator: runs of plain characters or quoted
# segments.  Prefixing the line with a separator makes every field, empty ones
# included, a non-empty match.  Possessive repeats keep long lines off the stack.
_FIELD = r',((?:[^,"]++|"[^"]*+")*+)'


def split_delimited_line(line: Column) -> tuple[Column, Column]:
    """Return ``(fields, field_count)`` for a comma-separated line.

    ``fields`` is the array of raw fields (quotes still on); ``field_count`` is
    its size, or NULL when a double quote is left unclosed.  An empty line has
    one (empty) field.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    balanced = (quotes % 2) == 0
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    count = F.when(balanced, F.size(fields))
    return fields, count


def unquote(field: Column) -> Column:
    """Drop the enclosing double quotes of a field that starts and ends with one."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(enclosed, F.substring(field, 2, F.length(field) - 2)).otherwise(field)
