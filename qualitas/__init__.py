"""qualitas: rule-driven data-quality checks on Spark DataFrames.

Give it a DataFrame (or a SQL query over warehouse tables) and a check, and it
labels every row with a result and a reason, gives the check a pass or fail verdict,
and writes detail and overview records. Checks are plain ``DataFrame -> DataFrame``
functions built from Spark's own expressions; a rule catalog stores checks as JSON
and runs them together over a date window.
"""

from qualitas.operators import (
    distinct_with_positions,
    duplicate_key_groups,
    duplicate_keys,
    duplicate_rows,
    null_check,
    null_profile,
    range_constant,
    range_expression,
    range_fluctuation,
    rank_align,
)
from qualitas.plans.assessment import assessment_by, overall_assessment
from qualitas.plans.runner import RuleRejected, run_catalog, run_rule
from qualitas.sources.catalog import RuleCatalog

__all__ = [
    "RuleCatalog",
    "RuleRejected",
    "assessment_by",
    "distinct_with_positions",
    "duplicate_key_groups",
    "duplicate_keys",
    "duplicate_rows",
    "null_check",
    "null_profile",
    "overall_assessment",
    "range_constant",
    "range_expression",
    "range_fluctuation",
    "rank_align",
]
