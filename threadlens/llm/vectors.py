"""Vectors inside tasks: Arrow lists as numpy matrices, and sums of matrices over all tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that have exactly ``length`` entries, all finite, and these vectors as rows of doubles."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(at)).flatten().cast(pa.float64())
    found = pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False).reshape(len(at), length)
    finite = np.isfinite(found).all(axis=1)
    return at[finite], found[finite]


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.ascontiguousarray(rows).ravel(), kind))


# Whole numbers stay below this, so that squared distances fit 64 bits.
GRID_LIMIT = 1 << 25


def on_grid(vectors: DataFrame, column: str, length: int, scale: int) -> DataFrame:
    """(vec_id, x): each entry times ``scale``, rounded down to a whole number.

    Left out are vectors that are NULL, don't have exactly ``length`` entries,
    or hold an entry that is NULL, not finite or ``GRID_LIMIT`` or more after scaling.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = matrix(batch["v"], length)
            whole = np.floor(found * scale)
            fits = (np.abs(whole) < GRID_LIMIT).all(axis=1)
            ids = batch["vec_id"].take(pa.array(at[fits]))
            yield pa.RecordBatch.from_arrays([ids, lists(whole[fits].astype(np.int32), pa.int32())], ["vec_id", "x"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("v")).mapInArrow(work, "vec_id long, x array<int>")


def commonest_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the greater one in a tie; 0 if there are none."""
    counts = vectors.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n")).where("length > 0")
    most = counts.orderBy(F.desc("n"), F.desc("length")).first()
    return most["length"] if most else 0


def add_up(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of matrices that tasks return row by row, as (i int, row array).

    Each row index is added up in a task of its own, so the driver gets
    one matrix, however many tasks there were.  Sums of longs are exact.
    """
    kind = pa.int64() if dict(parts.dtypes)["row"] == "array<bigint>" else pa.float64()

    def total(rows: pa.Table) -> pa.Table:
        stacked = rows["row"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        return pa.table({"i": rows["i"][:1], "row": lists(stacked.sum(axis=0)[None], kind)})

    out = np.zeros(shape, kind.to_pandas_dtype())
    for i, row in parts.groupBy("i").applyInArrow(total, parts.schema).collect():
        out[i] = row
    return out


def numbered_rows(rows: np.ndarray) -> pa.RecordBatch:
    """A matrix as the rows that ``add_up`` takes."""
    kind = pa.int64() if rows.dtype == np.int64 else pa.float64()
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), lists(rows, kind)], ["i", "row"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
