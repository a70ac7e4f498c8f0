"""Result codes every check writes into its ``result`` column, and their reasons.

A check labels each row with a passing or failing code. A row whose inputs are
insufficient to decide (for example a NULL driving value) gets a NULL result,
called *unknown*: it counts in the total but never as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IN_RANGE = "in_range"
OUT_OF_RANGE = "out_of_range"
NOT_NULL = "not_null"
NULL_VALUE = "null_value"
INLIER = "inlier"
OUTLIER = "outlier"
SAME = "same"
DIFFERENT = "different"
UNIQUE = "unique"
DUPLICATE = "duplicate"
PRESENT = "present"
MISSING = "missing"
PASS = "pass"
FAIL = "fail"

# Failing code -> the reason written to the detail record's judgment basis.
REASONS = {
    OUT_OF_RANGE: "value lies outside the allowed range",
    NULL_VALUE: "value is NULL (or NaN where NaN counts as missing)",
    OUTLIER: "value lies more than 1.5 interquartile ranges beyond a quartile",
    DIFFERENT: "row is present in only one of the two compared datasets",
    DUPLICATE: "row or key occurs more than once",
    MISSING: "period has no rows",
}

FAILING = tuple(REASONS)

RESULT = "result"
BASIS = "basis"


def judgment_basis(result: Column) -> Column:
    """Reason for a failing code, and '' for passing codes and unknown rows."""
    expr = F.lit("")
    for code, reason in reversed(list(REASONS.items())):
        expr = F.when(result == F.lit(code), F.lit(reason)).otherwise(expr)
    return expr


def is_failure(result: Column) -> Column:
    """True when ``result`` is a failing code; False for passing and unknown rows."""
    return F.coalesce(result.isin(*FAILING), F.lit(False))
