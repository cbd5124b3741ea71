"""Importing a seed copy of the published dataset from headerless text files.

Each seed file is comma-separated without a header; its column names come
separately.  Columns are typed by name from the fixed feed schemas (unknown
names stay text), events get their URL key, and the three tables are stored
as one publication of the versioned dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.text import url_key
from tidewire.schemas import EVENTS, MENTIONS, NEWS
from tidewire.sources import published
from tidewire.sources.batches import CSV_OPTIONS

_TYPES = {"events": EVENTS, "mentions": MENTIONS, "news": NEWS}


def seed_schema(table: str, names: list[str]) -> T.StructType:
    known = {f.name: f.dataType for f in _TYPES[table].fields}
    return T.StructType([T.StructField(n, known.get(n, T.StringType()), True) for n in names])


def read_seed(spark: SparkSession, path: str, table: str, names: list[str]) -> DataFrame:
    options = dict(CSV_OPTIONS, header="false")
    return spark.read.schema(seed_schema(table, names)).options(**options).csv(path)


def import_seed(spark: SparkSession, store: str, files: dict[str, tuple[str, list[str]]],
                seed_batch: str = "seed") -> DataFrame:
    """Read the seed files ``{table: (path, names)}`` and publish them as one version.

    Rows without a ``batch_id`` column are published under ``seed_batch``.
    Returns the new ``(version, batch_id)`` rows.
    """
    tables = {}
    for table, (path, names) in files.items():
        df = read_seed(spark, path, table, names)
        if "batch_id" not in df.columns:
            df = df.withColumn("batch_id", F.lit(seed_batch))
        if table == "events":
            df = df.withColumn("HashURL", url_key("SOURCEURL"))
        tables[table] = df
    batch_ids = [seed_batch]
    for table, df in tables.items():
        if table != "events":
            tables[table] = df.withColumn("batch_id", F.lit(seed_batch))
    return published.publish(spark, store, tables, batch_ids=batch_ids)
