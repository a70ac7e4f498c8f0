"""Duplicate checks: repeated rows, repeated keys, and a summary of repeated keys.

Most keys occur once, and their rows need neither a count nor a join: the hashes of all keys
are counted first, and a bitmap of the repeated ones, of a few megabytes at most, tells such rows
apart where they are read. Only the other rows are counted by their key and shuffled to that
count. Map-side combine collapses even a key that holds a third of the table, and the join is
an equi-join on the key, so adaptive execution splits a hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.labels import DUPLICATE, UNIQUE
from qualitas.operators.common import comparable, labelled, require_free

_KEY = "__key"
_HASH = "__hash"
_BITS = "__repeated"
_BITS_ROW = "__bits_row"
NUM = "num"
#: Hashed keys are marked in so many cells, whatever their number.
CELLS = 1 << 25
CELLS_PER_ROW = 1 << 15


def _repeated_cells(keyed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Which cells hold the hash of several rows' keys: ``CELLS / CELLS_PER_ROW`` bitmaps of 4 KB at most."""
    repeated = keyed.groupBy(F.xxhash64(*names).alias(_HASH)).agg(F.count(F.lit(1)).alias(NUM)).where(F.col(NUM) > 1)
    cell = F.pmod(_HASH, F.lit(CELLS))
    return repeated.groupBy((cell / CELLS_PER_ROW).cast("int").alias(_BITS_ROW)).agg(
        F.bitmap_construct_agg(cell % CELLS_PER_ROW).alias(_BITS)
    )


def _cell(names: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*names), F.lit(CELLS))


def with_group_count(df: DataFrame, keys: Sequence[Column], num: str = NUM) -> DataFrame:
    """Append ``num``: how many rows share this row's key values (NULL equals NULL)."""
    names = [f"{_KEY}{i}" for i in range(len(keys))]
    require_free(df, [num, *names])
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, names)])
    bits = F.broadcast(_repeated_cells(keyed.select(*names), names))
    place = _cell(names) % CELLS_PER_ROW
    byte = F.conv(F.hex(F.substring(_BITS, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = keyed.withColumn(_BITS_ROW, (_cell(names) / CELLS_PER_ROW).cast("int")).join(bits, _BITS_ROW, "left")
    marked = marked.withColumn(_BITS, F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)))

    columns = [quote(c) for c in df.columns]
    counts = marked.where(_BITS).groupBy(*[F.col(n).alias(f"{n}_") for n in names]).agg(F.count(F.lit(1)).alias(num))
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    one = F.lit(1).cast("long")
    maybe = marked.where(_BITS).join(counts.where(F.col(num) > 1), same, "left").select(*columns, F.coalesce(num, one).alias(num))
    return maybe.unionByName(marked.where(~F.col(_BITS)).select(*columns, one.alias(num)))


def _flag(df: DataFrame) -> DataFrame:
    return labelled(df, F.when(F.col(NUM) > 1, DUPLICATE).otherwise(UNIQUE))


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flag every copy of a repeated row, first copy included, and give the copy count.

    Rows are compared column by column, NULL equal to NULL and NaN equal to NaN.
    """
    cols = list(columns or df.columns)
    return _flag(with_group_count(df, [comparable(df, c) for c in cols]))


def key_columns(df: DataFrame, keys: str | Sequence[str]) -> list[Column]:
    """Key columns; a string is a comma-separated SQL expression list, parsed by Spark."""
    if isinstance(keys, str):
        if not keys.strip():
            raise ValueError("duplicate-key check needs at least one key expression")
        packed = F.expr(f"struct({keys})")
        fields = df.select(packed.alias("__keys")).schema["__keys"].dataType.fieldNames()
        if len(set(fields)) == len(fields):
            return [packed.getField(f) for f in fields]
        return [packed]
    return [comparable(df, k) for k in keys]


def duplicate_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Flag every row whose key occurs on more than one row, and give the key's count.

    ``keys`` may be column names or SQL expressions (``"merchant_id, dt"``,
    ``"lower(trim(currency))"``); NULL keys equal each other.
    """
    return _flag(with_group_count(df, key_columns(df, keys)))


def duplicate_key_groups(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per repeated key: ``num`` rows and ``versions`` distinct rows.

    Distinct rows compare all ``columns`` (default: every column), NULL equal to NULL
    and NaN equal to NaN. Keys seen once are left out.
    """
    cols = list(columns or df.columns)
    versions = df.groupBy(*[comparable(df, c).alias(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(quote(key)).agg(
        F.sum("__n").cast("long").alias(NUM), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col(NUM) > 1)
