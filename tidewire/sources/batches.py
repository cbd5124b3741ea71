"""Per-batch storage of enriched tables: one folder per ``batch_id``.

A write replaces only the batches it holds.  A single-batch write targets the
batch's own folder, so rewriting a batch with no rows empties that batch
(a dynamic partition overwrite with no rows would leave the old ones).
Parquet is the default format; the text format is comma-separated with a
header and quotes only where needed, and it round-trips texts holding commas,
quotes, line feeds, backslashes, edge spaces and the empty string.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.schemas import with_batch

# Options of the enriched-batch text format.  '\N' marks null and the empty
# string is written quoted, so both survive; white space at the edges of a
# field is kept.  A text that is itself '\N' gets one more backslash.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "quoteAll": "false",
}


def _texts_changed(df: DataFrame, pattern: str, change) -> DataFrame:
    return df.select(*[F.when(F.col(f.name).rlike(pattern), change(F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) and f.name != "batch_id" else f.name for f in df.schema])


def _writer(df: DataFrame, fmt: str, csv_options: dict | None = None):
    if fmt == "csv" and not csv_options:
        df = _texts_changed(df, r"\A\\+N\z", lambda text: F.concat(F.lit("\\"), text))
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**{**CSV_OPTIONS, **(csv_options or {})}).format("csv")
    else:
        writer = writer.format(fmt)
    return writer


def batch_folder(base: str, batch_id: str) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def write_batches(df: DataFrame, base: str, fmt: str = "parquet", csv_options: dict | None = None,
                  together: bool = False) -> None:
    """Write every batch present in ``df``, replacing only those batches.

    Rows are rebalanced on the batch first, so each batch folder gets few
    files, while adaptive execution still splits an oversized batch.  Where the
    rows of a batch lie ``together`` already, they are written as they are.
    """
    (_writer(df if together else df.hint("rebalance", "batch_id"), fmt, csv_options)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .save(base))


def write_batch(df: DataFrame, base: str, batch_id: str, fmt: str = "parquet",
                csv_options: dict | None = None) -> None:
    """Replace one batch with ``df`` (which may be empty); other batches stay."""
    rows = df.where(F.col("batch_id") == batch_id).drop("batch_id") if "batch_id" in df.columns else df
    _writer(rows, fmt, csv_options).save(batch_folder(base, batch_id))


def append_batch(df: DataFrame, base: str, batch_id: str, fmt: str = "parquet") -> None:
    """Add batch ``batch_id`` to a cumulative history, replacing any earlier copy.

    Columns are matched by name, duplicates inside the batch stay, and no
    other batch is touched.
    """
    write_batch(df, base, batch_id, fmt)


def read_batches(spark: SparkSession, base: str, schema: T.StructType, fmt: str = "parquet",
                 batch_ids: list[str] | None = None, csv_options: dict | None = None) -> DataFrame:
    """Read stored batches with a fixed schema; ``batch_id`` stays text.

    With ``batch_ids`` only the folders of those batches are listed; all
    folders are listed only where one of them does not exist.  For text
    batches written with other conventions (a backslash escape, say),
    ``csv_options`` overrides the defaults.
    """
    full = with_batch(schema) if "batch_id" not in schema.fieldNames() else schema
    reader = spark.read.schema(full).option("basePath", base)
    if fmt == "csv":
        reader = reader.options(**{**CSV_OPTIONS, **(csv_options or {})})
    reader = reader.format(fmt)
    try:
        df = reader.load([batch_folder(base, b) for b in batch_ids] if batch_ids else base)
    except AnalysisException as err:
        if not batch_ids or err.getCondition() != "PATH_NOT_FOUND":
            raise
        df = reader.load(base)
    if fmt == "csv" and not csv_options:
        df = _texts_changed(df, r"\A\\{2,}N\z", lambda text: F.substring(text, 2, 2**31 - 1))
    if batch_ids is not None:
        df = df.where(F.col("batch_id").isin(list(batch_ids)))
    return df
