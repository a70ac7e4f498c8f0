"""Word splitting and row carrying shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space and the control characters tab to carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def whole_text(name: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words between white space, in order; no empty strings."""
    return F.array_remove(F.split(text, SPACE_CLASS + "+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def packed(docs: DataFrame, name: str = "document") -> DataFrame:
    """Every row as one struct column, so that no helper column can clash with an input column."""
    return docs.select(F.struct("*").alias(name))


def unpacked(df: DataFrame, name: str = "document") -> DataFrame:
    """The rows that :func:`packed` wrapped."""
    return df.select(f"{name}.*")
