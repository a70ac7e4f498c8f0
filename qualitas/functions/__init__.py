"""Column functions: date keys, bound formulas and JSON packing."""

from qualitas.functions.dates import (
    day_key_is_valid,
    hour_key_is_valid,
    key_granularity,
    normalize_date_key,
    shift_date_key,
)
from qualitas.functions.formulas import bound_columns, formula_body, is_formula_text

__all__ = [
    "bound_columns",
    "day_key_is_valid",
    "formula_body",
    "hour_key_is_valid",
    "is_formula_text",
    "key_granularity",
    "normalize_date_key",
    "shift_date_key",
]
