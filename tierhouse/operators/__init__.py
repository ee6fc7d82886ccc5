"""Reusable DataFrame operators of the warehouse."""

from tierhouse.operators.audit import (
    contract_violations,
    enforce_contract,
    guard_error_budget,
    load_summary,
    row_count,
)
from tierhouse.operators.dedup import latest_per_key, ordering
from tierhouse.operators.joins import left_lookup
from tierhouse.operators.keys import dense_keys

__all__ = [
    "contract_violations",
    "dense_keys",
    "enforce_contract",
    "guard_error_budget",
    "latest_per_key",
    "left_lookup",
    "load_summary",
    "ordering",
    "row_count",
]
