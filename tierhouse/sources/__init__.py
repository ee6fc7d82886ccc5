"""Where data comes from and goes to: raw extracts, CSV files and layer storage."""

from tierhouse.sources.extracts import read_extract, read_manifest
from tierhouse.sources.lines import split_delimited_line

__all__ = ["read_extract", "read_manifest", "split_delimited_line"]
