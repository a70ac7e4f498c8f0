"""Keeping texts out of shuffles when only some rows have a partner in a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The wanted keys are marked in two to this power hashed cells: a megabyte, whatever their number.
CELL_BITS = 23


def by_key(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the wanted ones, and the rows whose key surely isn't.

    A join on the first part gives the same as on all rows. NULL keys are in the second part.
    """
    cell = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(1 << CELL_BITS))).cast("int")
    # Tasks mark the cells. What reaches the driver are bitmaps of 2 ** 15 cells each.
    marked = wanted.filter(F.col(key).isNotNull()).select(cell.cast("long").alias("cell")).groupBy(F.floor(F.col("cell") / (1 << 15)).alias("part")).agg(
        F.bitmap_construct_agg(F.col("cell") % (1 << 15)).alias("bits"))
    bits = np.zeros((1 << CELL_BITS - 15, 1 << 12), np.uint8)
    for part in marked.toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)

    def part(kept: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flags = np.unpackbits(bits.ravel(), bitorder="little").astype(bool)
            for batch in batches:
                cells = batch.column("cell_")
                hit = flags[cells.fill_null(0).to_numpy()] & ~np.asarray(cells.is_null())
                yield batch.filter(pa.array(hit == kept)).drop_columns(["cell_"])

        return rows.withColumn("cell_", cell).mapInArrow(choose, rows.schema)

    return part(True), part(False)
