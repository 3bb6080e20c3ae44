"""Embedding columns as integer vectors, as matrices in tasks, and as totals over all rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.session import checkpoint_dir


def usable(vector: Column) -> Column:
    """False for a null vector and for one with null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def floored(vector: Column, scale: float) -> Column:
    """Integer components floor(``scale`` * x), worked out in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of integers as one row per vector; missing components are 0."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    if len(values) == width * len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width), dtype=values.dtype)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    rows[row_of, np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return rows


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a compressed table in the checkpoint folder, and read from there."""
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/vectors-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def summed(arrays: DataFrame) -> np.ndarray:
    """Sum, place by place, of the arrays in the one column of a table; only the result reaches the driver."""
    places = arrays.select(F.posexplode(arrays.columns[0])).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([value for _, value in sorted(map(tuple, places))])


def total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the array that ``part`` gives for some of them.

    ``vectors`` has one column of integer vectors.  Each task adds up its own
    rows and sends one array, however many rows there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0), width))
                held = own if held is None else held + own
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held.ravel()])], ["held"])

    return summed(vectors.mapInArrow(run, f"held array<{kind}>"))
