"""Adding computed columns to a table of texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewire.llm.words import SLICE_BYTES, slices


def with_computed(df: DataFrame, text: str, fields: Sequence[T.StructField],
                  make: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
                  carry: Sequence[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``carry`` columns of ``df`` (default: all) followed by computed ``fields``.

    ``make`` runs once in each task and returns the function that turns a text
    column into one Arrow array per field.  A computed field takes the place of
    a carried column of the same name.
    """
    names = {f.name for f in fields}
    kept = [c for c in (df.columns if carry is None else carry) if c not in names]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                made = compute(part.column(part.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([*columns, *made], names=[*kept, *(f.name for f in fields)])

    return df.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
