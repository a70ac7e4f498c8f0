"""Checks and the table operators they are built from."""
from qualitas.operators.duplicates import duplicate_key_groups, duplicate_keys, duplicate_rows
from qualitas.operators.nulls import null_check, null_profile
from qualitas.operators.range import range_constant, range_expression, range_fluctuation
from qualitas.operators.ranking import distinct_with_positions, rank_align, ranked_values

__all__ = [
    "distinct_with_positions",
    "duplicate_key_groups",
    "duplicate_keys",
    "duplicate_rows",
    "null_check",
    "null_profile",
    "range_constant",
    "range_expression",
    "range_fluctuation",
    "rank_align",
    "ranked_values",
]
