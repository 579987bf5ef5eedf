"""Element-wise sums of arrays that many tasks make, such as histograms or rows of a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def array_sums(parts: DataFrame) -> DataFrame:
    """One row per `key` with the element-wise sum of its `values`, all of one length.

    Arrays are added as they arrive, so a task holds one array for each of its keys however many tasks
    contributed. Callers cut large results into several keys, which are then added up side by side.
    """
    field = parts.schema["values"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, values in zip(batch["key"].to_pylist(), batch["values"].to_numpy(zero_copy_only=False)):
                totals[key] = totals[key] + values if key in totals else values
        yield as_batch(totals)

    return parts.repartition("key").mapInArrow(add, f"key int, values array<{field}>")


def as_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows of key and values."""
    sample = next(iter(totals.values()), np.empty(0))
    values = pa.array([list(v) for v in totals.values()], pa.list_(pa.from_numpy_dtype(sample.dtype)))
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), values], ["key", "values"])
