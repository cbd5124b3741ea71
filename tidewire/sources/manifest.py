"""The feed's archive manifest: reading it, selecting files and the latest batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CUTOFF = dt.date(2019, 1, 1)


def read_manifest(spark: SparkSession, path: str, columns: int | None = None) -> DataFrame:
    """A headerless manifest of ``id hash url`` lines, or of lines holding only a URL.

    ``columns`` says which: 3 or 1.  Without it each line counts by its own
    spaces, for files that mix both.  Fields are parted by single spaces, so an
    empty field never shifts the others; it reads as null.  All values stay
    text, blank lines are skipped.
    """
    if columns not in (None, 1, 3):
        raise ValueError("a manifest has 3 columns or 1")
    fields = F.split("value", " ")
    whole = F.size(fields) > 1 if columns is None else F.lit(columns == 3)
    url = {None: F.element_at(fields, -1), 1: F.col("value"), 3: F.get(fields, F.lit(2))}[columns]
    return (spark.read.text(path).where(F.col("value") != "")
            .select(F.when(whole, F.nullif(F.get(fields, F.lit(0)), F.lit(""))).alias("id"),
                    F.when(whole, F.nullif(F.get(fields, F.lit(1)), F.lit(""))).alias("hash"),
                    F.nullif(url, F.lit("")).alias("url")))


def file_name(url) -> F.Column:
    """Last ``/``-separated segment of a URL's path; null for an unparsable URL."""
    return F.substring_index(F.try_parse_url(url, F.lit("PATH")), "/", -1)


def select_files(manifest: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Archive rows dated strictly after ``cutoff``, with name, day and batch id.

    Rows without a URL, and names whose first 8 characters are not a valid
    ``yyyyMMdd`` day, are dropped without failing.
    """
    name = file_name(F.col("url"))
    day_text = F.substring(name, 1, 8)
    day = F.when(day_text.rlike("^[0-9]{8}$"), F.try_to_date(day_text, "yyyyMMdd"))
    return (manifest.where(F.col("url").isNotNull())
            .select("id", "hash", "url", name.alias("file_name"))
            .withColumn("file_day", day)
            .where(F.col("file_day") > F.lit(cutoff))
            .withColumn("batch_id", F.substring("file_name", 1, 14)))


def latest_batch(selected: DataFrame) -> DataFrame:
    """One row with the greatest selected batch id (text order); none when empty."""
    return (selected.agg(F.max("batch_id").alias("batch_id"))
            .where(F.col("batch_id").isNotNull()))
