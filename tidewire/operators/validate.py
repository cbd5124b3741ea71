"""Validation of raw feed rows: typed clean rows and quarantined rows with a reason.

Each row gets its first failing reason in one projection, and one write lands
every checked row under ``outcome=clean`` or ``outcome=quarantine``, so the
raw table is scanned once; readers of either side prune the other folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.times import event_id, int_date, stamp_to_timestamp


def event_reason(events: DataFrame) -> DataFrame:
    """Event rows with ``reason``: ``no_id``, ``bad_sqldate``, ``bad_dateadded`` or null."""
    reason = (F.when(F.col("GLOBALEVENTID").isNull(), F.lit("no_id"))
              .when(int_date("SQLDATE").isNull(), F.lit("bad_sqldate"))
              .when(stamp_to_timestamp("DATEADDED").isNull(), F.lit("bad_dateadded")))
    return events.withColumn("reason", reason)


def quarantined_events(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull())
            .select("GLOBALEVENTID", "SQLDATE", "DATEADDED", "batch_id", "reason"))


def clean_events(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


# Typed columns of a mention; their text is kept only where a row is quarantined.
_TYPED = {"GLOBALEVENTID": event_id, "EventTimeDate": stamp_to_timestamp, "MentionTimeDate": stamp_to_timestamp}


def mention_reason(mentions: DataFrame) -> DataFrame:
    """Mention rows with typed id and times and ``reason``: ``bad_id``, ``bad_time`` or null.

    An id that reads as an integer is kept even when it is ``-1`` or names an
    unknown event; only unreadable ids are quarantined.  Quarantined rows keep
    the texts of the typed columns in ``raw_<column>``.
    """
    reason = (F.when(event_id("GLOBALEVENTID").isNull(), F.lit("bad_id"))
              .when(stamp_to_timestamp("MentionTimeDate").isNull(), F.lit("bad_time")))
    checked = mentions.withColumn("reason", reason)
    return checked.select(*[_TYPED[c](c).alias(c) if c in _TYPED else c for c in checked.columns],
                          *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(f"raw_{c}") for c in _TYPED])


def quarantined_mentions(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull())
            .select(F.col("raw_GLOBALEVENTID").alias("GLOBALEVENTID"), "MentionIdentifier", "batch_id", "reason"))


def clean_mentions(checked: DataFrame) -> DataFrame:
    """Clean rows, with the id as bigint and both times as timestamps."""
    return checked.where(F.col("reason").isNull()).drop("reason", *[f"raw_{c}" for c in _TYPED])


def land_checked(checked: DataFrame, out: str) -> None:
    """Write checked rows once, split into ``outcome=clean`` and ``outcome=quarantine``."""
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)


def read_outcome(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    """The landed rows of one outcome (the other folder is pruned)."""
    return spark.read.parquet(out).where(F.col("outcome") == outcome).drop("outcome")
