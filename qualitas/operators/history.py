"""Comparing each row with the earlier rows of its own key."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitas.functions.formulas import quote
from qualitas.operators.common import require_free


def with_earlier_median(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Append ``name``: the lower median of the key's non-NULL, non-NaN values in earlier rows.

    NULL where there are none. ``value`` is a double. Rows are in ascending ``order``, which has no
    ties within a key. Tasks hold one key's values at a time, so this suits keys with a row per day or hour.
    """
    require_free(df, [name])

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, earlier = object(), []
        for batch in batches:
            found = []
            for owner, number in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist()):
                if owner != current:
                    current, earlier = owner, []
                found.append(earlier[(len(earlier) - 1) // 2] if earlier else None)
                if number is not None and number == number:
                    insort(earlier, number)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, name])

    rows = df.repartition(F.col(quote(key))).sortWithinPartitions(quote(key), quote(order))
    return rows.mapInArrow(medians, df.withColumn(name, F.lit(None).cast("double")).schema)
