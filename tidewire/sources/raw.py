"""Raw feed files: headerless tab-separated events, mentions and knowledge-graph records.

The files are positional, so they are read with the fixed column lists and no
inference.  Quoting is off, because a field that starts with ``"`` would
otherwise swallow the fields after it; empty fields read as null, short lines
get nulls and extra fields are dropped (permissive mode).  The batch of a row
is the first 14 characters of its file name, taken from the file metadata, so
one read over a whole history recovers every row's batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.schemas import FEED_SCHEMAS, RAW_SUFFIX


def read_raw(spark: SparkSession, path: str | list[str], kind: str,
             recursive: bool = True) -> DataFrame:
    """All raw files of one ``kind`` (``export``, ``mentions`` or ``gkg``) below ``path``.

    Only files named ``*<suffix>`` of that kind are read, so the three kinds
    can share a folder; ``batch_id`` comes from each file's own name.
    """
    schema = FEED_SCHEMAS[kind]
    reader = (spark.read.schema(schema)
              .option("sep", "\t")
              .option("header", "false")
              .option("quote", "")
              .option("mode", "PERMISSIVE")
              .option("pathGlobFilter", "*" + RAW_SUFFIX[kind])
              .option("recursiveFileLookup", str(recursive).lower()))
    df = reader.csv(path)
    return df.select(*schema.fieldNames(),
                     F.substring(F.col("_metadata.file_name"), 1, 14).alias("batch_id"))


def read_raw_batch(spark: SparkSession, folder: str, kind: str, batch_id: str) -> DataFrame:
    """One batch's raw file of one kind, ``<folder>/<batch><suffix>``."""
    path = f"{folder.rstrip('/')}/{batch_id}{RAW_SUFFIX[kind]}"
    return read_raw(spark, path, kind, recursive=False)


def filled_fields(schema: T.StructType) -> Column:
    """How many of the schema's fields are neither null nor empty text."""
    def filled(field: T.StructField) -> Column:
        col = F.col(field.name)
        ok = col.isNotNull()
        if isinstance(field.dataType, T.StringType):
            ok = ok & (col != "")
        return F.when(ok, 1).otherwise(0)
    return reduce(lambda a, b: a + b, [filled(f) for f in schema.fields]).cast("int")
