"""Bounds computed per row from formulas in ``x``.

A range rule may give its limits as formulas such as ``y>=x*0.8`` and ``y<=x*1.2``:
``y`` is the checked value and ``x`` the row's driving value. The optional
``y>=``/``y<=`` prefix only documents the side; bounds are always inclusive. The rest
is a Spark SQL expression in ``x`` (``abs(x)``, ``power(x, 2)``, ``try_divide(1, x)``),
evaluated by Spark itself, so it runs as generated JVM code on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX = re.compile(r"^\s*y\s*(>=|<=)\s*")
# A formula joins terms by + - * / %. A term is x, a number, a bracket or a function call. Brackets
# and calls whose insides are flat stand for a term, so they are replaced by x from the inside out.
# What this lets through but Spark cannot resolve is rejected when planned.
NUMBER_PATTERN = r"(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TERM = r"[+-]?\s*(x\b|" + NUMBER_PATTERN + r"(?!\w))"
_FLAT = r"\s*" + _TERM + r"(\s*[-+*/%]\s*" + _TERM + r")*\s*"
_INNERMOST = r"([A-Za-z_]\w*\s*)?\(" + _FLAT + "(," + _FLAT + r")*\)|[A-Za-z_]\w*\s*\(\s*\)"
MAX_NESTING = 12
MENTIONS_X = r"\bx\b"

_ROW = "__qualitas_row"


def formula_body(text: str) -> str:
    """The expression part of a limit, without its optional 'y>=' or 'y<=' prefix."""
    return _PREFIX.sub("", text, count=1).strip()


def is_formula_text(text: Column) -> Column:
    """Column test: the text looks like a formula in x (with an optional prefix)."""
    flat = F.regexp_replace(text, r"\A\s*y\s*(>=|<=)", "")
    for _ in range(MAX_NESTING):
        flat = F.regexp_replace(flat, _INNERMOST, "x")
    return F.coalesce(flat.rlike(r"\A" + _FLAT + r"\z") & text.rlike(MENTIONS_X), F.lit(False))


def is_number_text(text: Column) -> Column:
    """Column test: the text is a plain decimal number."""
    return F.coalesce(text.rlike(r"\A[+-]?" + NUMBER_PATTERN + r"\z"), F.lit(False))


def quote(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def bound_columns(
    df: DataFrame,
    driving: str,
    lower: str,
    upper: str,
    lower_name: str = "lower",
    upper_name: str = "upper",
) -> DataFrame:
    """Append ``lower`` and ``upper`` double columns computed from formulas in x.

    ``x`` is bound to the ``driving`` column, and only to it: the row is packed into a
    struct while the formulas are evaluated, so a sample column that happens to be
    called ``x`` never shadows it. NULL ``x`` gives NULL bounds and NaN gives NaN.
    """
    for name in (lower_name, upper_name):
        if name in df.columns:
            raise ValueError(f"input already has a column named {name!r}")
    packed = df.select(
        F.struct(*[F.col(quote(c)) for c in df.columns]).alias(_ROW),
        F.col(quote(driving)).try_cast("double").alias("x"),
    )
    evaluated = packed.select(
        _ROW,
        F.expr(formula_body(lower)).cast("double").alias(lower_name),
        F.expr(formula_body(upper)).cast("double").alias(upper_name),
    )
    return evaluated.select(f"{_ROW}.*", lower_name, upper_name)
