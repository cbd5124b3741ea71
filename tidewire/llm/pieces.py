"""SentencePiece encoding and decoding of whole texts.

Pieces never reach across a white-space mark, so each distinct marked word of
a batch is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewire.llm.chunks import TABLE_BYTES, chunk_ids, piece_encoder
from tidewire.llm.rows import with_computed


def with_piece_ids(docs: DataFrame, model_file: str, text: str = "text", into: str = "ids",
                   carry: list[str] | None = None) -> DataFrame:
    """``docs`` with each text's piece ids, without begin or end ids.

    A null or empty text has no ids.
    """
    def start() -> Callable:
        encode = piece_encoder(model_file)

        def compute(column: pa.Array) -> list[pa.Array]:
            ids, offsets = chunk_ids(column, encode, own_space=False)
            return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]
        return compute

    return with_computed(docs, text, [T.StructField(into, T.ArrayType(T.IntegerType()))], start, carry, TABLE_BYTES)


def with_decoded(encoded: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the model makes of each row's ids."""
    schema = T.StructType([f for f in encoded.schema if f.name != into] + [T.StructField(into, T.StringType())])

    def run(batches):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [model.decode(row or []) for row in part.column(part.schema.get_field_index(ids)).to_pylist()]
                kept = [part.column(part.schema.get_field_index(c)) for c in schema.names[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, type=pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)
