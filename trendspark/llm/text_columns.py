"""Columns worked out from a text column by numpy over the bytes of many rows at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from trendspark.llm.bytes_text import Slice, text_slices


def add_text_columns(df: DataFrame, text_col: str, added: dict[str, str],
                     convert: Callable[[Slice, pa.Array], list[pa.Array]], drop_text: bool = True) -> DataFrame:
    """``df`` with the columns ``added`` (name to type) that ``convert`` works out for slices of rows.

    ``convert`` gets a slice's bytes and its text values.  New columns replace
    those of the same name; the text itself is left out unless asked for.
    """
    kept = [f for f in df.schema if f.name not in added and not (drop_text and f.name == text_col)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            for part in text_slices(texts):
                values = convert(part, texts.slice(part.first, part.rows))
                old = [batch.column(n).slice(part.first, part.rows) for n in names]
                yield pa.RecordBatch.from_arrays([*old, *values], [*names, *added])

    return df.mapInArrow(run, with_fields(kept, added))


def with_fields(kept: list[StructField], added: dict[str, str]) -> StructType:
    """Schema of kept fields, all nullable, followed by new ones (name to type)."""
    schema = StructType([StructField(f.name, f.dataType) for f in kept])
    for name, kind in added.items():
        schema = schema.add(name, DataType.fromDDL(kind))
    return schema
