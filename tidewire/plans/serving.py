"""Shaping results into serving tables and refreshing the derived views.

Serving rows take the serving tables' names and types.  Required columns are
checked by one bounded probe before anything is written, so a null fails the
job with the table untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators import mentions, words
from tidewire.schemas import SERVING_TABLES


class NotNullViolation(ValueError):
    """A serving row holds a null in a column its table requires."""


def top_mentions_rows(per_event: DataFrame) -> DataFrame:
    """``mentions_per_event`` in the serving types of ``top_mentions``.

    The tone is rounded to the nearest integer with halves to even.
    """
    return per_event.select(
        F.col("globaleventid").cast("bigint").alias("globaleventid"),
        F.col("total").cast("bigint").alias("total"),
        F.col("year_month").cast("string").alias("year_month"),
        F.bround("avg_tone", 0).cast("bigint").alias("avg_tone"),
        F.col("event_code").cast("string").alias("event_code"),
        F.col("year_month_int").cast("int").alias("year_month_int"),
    )


_TEXT_LIMITS = {"varchar(3)": 3, "varchar(6)": 6, "varchar(32)": 32}


def check_serving(table: str, df: DataFrame) -> DataFrame:
    """Fail when a required column holds a null or a text exceeds its width.

    The probe stops at the first offending row; the returned DataFrame is the
    input, ready to be written.
    """
    bad = F.lit(False)
    for name, typ, nullable in SERVING_TABLES[table]:
        if not nullable:
            bad = bad | F.col(name).isNull()
        if typ in _TEXT_LIMITS:
            bad = bad | (F.length(F.col(name)) > _TEXT_LIMITS[typ])
    offending = df.where(bad).limit(1).collect()
    if offending:
        raise NotNullViolation(f"{table}: row violates the table definition: {offending[0].asDict()}")
    return df


def serving_projection(per_event: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """``top_mentions`` rows, checked against the table's rules.

    All columns but the total, which is never null, come from the events.  With
    ``events`` given the check reads only those, so the join with the mentions
    runs once, for the write.
    """
    if events is None:
        return check_serving("top_mentions", top_mentions_rows(per_event))
    check_serving("top_mentions", top_mentions_rows(mentions.without_mentions(events)))
    return top_mentions_rows(per_event)


def write_sources(store, ranked: DataFrame) -> None:
    """Store the ranked sources as a view, and their names and totals as ``top_channels``."""
    store.write("top_channels_view", ranked)
    store.write("top_channels", store.read("top_channels_view").select("mention_source_name", "total"))


def as_items(table: str, df: DataFrame, item: str, value: str) -> DataFrame:
    """Rows of one result as ``(serving_table, item, value)``."""
    return df.select(F.lit(table).alias("serving_table"),
                     F.col(item).cast("string").alias("item"),
                     F.col(value).cast("double").alias("value"))


def refresh_views_from(store, tone: DataFrame) -> None:
    """Replace the top-words view from the stored word counts and the tone view with ``tone``."""
    store.write("news_to_show_view", words.top_words(store.read("news_to_show")))
    store.write("avg_tone_view", tone)


def serving_items(store) -> DataFrame:
    """Every stored serving table and view as ``(serving_table, item, value)``."""
    parts = [
        as_items("top_events", store.read("top_events"), "country_code", "total"),
        as_items("top_channels", store.read("top_channels"), "mention_source_name", "total"),
        as_items("news_to_show", store.read("news_to_show"), "word", "count"),
        as_items("news_to_show_view", store.read("news_to_show_view"), "word", "count"),
        as_items("avg_tone_view", store.read("avg_tone_view"), "year_month", "tone"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def view_items(store) -> DataFrame:
    """The derived tables as ``(view, item, value)``."""
    tone = store.read("avg_tone_view").select(F.lit("avg_tone_view").alias("view"),
                                              F.col("year_month").alias("item"),
                                              F.col("tone").cast("double").alias("value"))
    top = store.read("news_to_show_view").select(F.lit("news_to_show_view").alias("view"),
                                                 F.col("word").alias("item"),
                                                 F.col("count").cast("double").alias("value"))
    return tone.unionByName(top)
