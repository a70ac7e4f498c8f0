"""Range checks: constant bounds, bounds from another column, and fluctuation.

Bounds are inclusive. A NULL or NaN checked value fails (unless ``null_as`` supplies a
value for NULL); a row whose bounds cannot be computed is unknown (NULL result).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import bound_columns, quote
from qualitas.labels import IN_RANGE, OUT_OF_RANGE
from qualitas.operators.common import labelled, require_free
from qualitas.operators.ranking import rank_align

_LO, _HI = "__lower", "__upper"


def _inside(value: Column, lower: Column, upper: Column) -> Column:
    ok = (
        value.isNotNull()
        & ~F.isnan(value)
        & ~F.isnan(lower)
        & ~F.isnan(upper)
        & (value >= lower)
        & (value <= upper)
    )
    return F.coalesce(ok, F.lit(False))


def range_constant(
    df: DataFrame,
    columns: Sequence[str],
    lower: float | None,
    upper: float | None,
    null_as: float | None = None,
) -> DataFrame:
    """``in_range`` when every listed column lies in [lower, upper], else ``out_of_range``.

    NULL fails unless ``null_as`` is given (``null_as=0.0`` reads NULL as zero); NaN
    always fails. Missing bounds make every row unknown.
    """
    if not columns:
        raise ValueError("range check needs at least one column")
    if lower is None or upper is None:
        return labelled(df, F.lit(None).cast("string"))
    lo, hi = F.lit(float(lower)), F.lit(float(upper))
    passed = F.lit(True)
    for name in columns:
        value = F.col(quote(name)).try_cast("double")
        if null_as is not None:
            value = F.coalesce(value, F.lit(float(null_as)))
        passed = passed & _inside(value, lo, hi)
    return labelled(df, F.when(passed, IN_RANGE).otherwise(OUT_OF_RANGE))


def range_expression(
    df: DataFrame, checked: str, driving: str, lower: str, upper: str
) -> DataFrame:
    """Check ``checked`` against bounds computed per row from formulas in x = ``driving``.

    Unknown when x is NULL or a bound is NULL; otherwise ``in_range`` when the value
    is non-NULL, nothing is NaN and lower <= value <= upper. Bounds are never
    reordered, so lower > upper always fails.
    """
    require_free(df, [_LO, _HI])
    bounded = bound_columns(df, driving, lower, upper, _LO, _HI)
    x = F.col(quote(driving))
    lo, hi = F.col(_LO), F.col(_HI)
    value = F.col(quote(checked)).try_cast("double")
    result = (
        F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None).cast("string"))
        .when(_inside(value, lo, hi) & ~F.isnan(x.try_cast("double")), IN_RANGE)
        .otherwise(OUT_OF_RANGE)
    )
    return labelled(bounded, result).drop(_LO, _HI)


def range_fluctuation(
    current: DataFrame,
    prior: DataFrame,
    column: str,
    lower: str,
    upper: str,
    group_cols: Sequence[str] = (),
    rank_col: str = "rn",
) -> DataFrame:
    """Compare each current value with the same-ranked value of the earlier period.

    Both samples are ranked by ``column`` (NULLs first, NaN last) and paired by rank,
    never by a business key, so the check compares two distributions. With x the
    earlier value, bounds are the formulas in x. A rank whose earlier value is NULL or
    missing is unknown; a rank with only an earlier value fails. Output: (groups,)
    ``rn``, ``column``, result, basis.
    """
    x = "__prior"
    pairs = rank_align(current, prior, column, x, group_cols, rank_col)
    bounded = bound_columns(pairs, x, lower, upper, _LO, _HI)
    lo, hi = F.col(_LO), F.col(_HI)
    value = F.col(quote(column)).try_cast("double")
    result = (
        F.when(F.col(x).isNull() | lo.isNull() | hi.isNull(), F.lit(None).cast("string"))
        .when(_inside(value, lo, hi) & ~F.isnan(F.col(x)), IN_RANGE)
        .otherwise(OUT_OF_RANGE)
    )
    return labelled(bounded, result).select(
        *[quote(g) for g in group_cols], rank_col, quote(column), "result", "basis"
    )
