"""Mention statistics: mentions per event, the event-to-mention join and monthly tone.

Mentions are the largest table and one story can hold a tenth of them, so the
counts are aggregated by event id before any join: the join then meets at most
one mention row per id and carries no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.times import event_id
from tidewire.operators.joins import collected_hot_keys, key_counts, skew_split_join
from tidewire.session import checkpoint_dir

EVENT_GROUP = ("GLOBALEVENTID", "MonthYear", "AvgTone", "EventCode")


def mention_counts(mentions: DataFrame) -> DataFrame:
    """``(GLOBALEVENTID, n_mentions)`` per readable mention id.

    The id is the mention's text id, trimmed and read as a 64-bit integer;
    unreadable ids match nothing and are left out.
    """
    return (mentions.select(event_id("GLOBALEVENTID").alias("GLOBALEVENTID"))
            .where(F.col("GLOBALEVENTID").isNotNull())
            .groupBy("GLOBALEVENTID")
            .agg(F.count(F.lit(1)).alias("n_mentions")))


def event_groups(events: DataFrame) -> DataFrame:
    """Event rows grouped by id, month, tone and code, with ``n_rows`` per group.

    The partial aggregate runs before the shuffle, so an id repeated in a
    third of all rows still reaches the reducers as one row per map task.
    """
    return events.groupBy(*EVENT_GROUP).agg(F.count(F.lit(1)).alias("n_rows"))


def per_event_from_groups(groups: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Join event groups to mention counts (unless they hold them): ``total = n_mentions * n_rows``.

    So a repeated event row doubles its total and an event with no mention
    gets 0.  Both inputs hold at most one row per group or id, so the join
    carries no skew however hot an event is.
    """
    joined = groups if counts is None else groups.join(counts, "GLOBALEVENTID", "left")
    return joined.select(
        F.col("GLOBALEVENTID").alias("globaleventid"),
        (F.coalesce(F.col("n_mentions"), F.lit(0)) * F.col("n_rows")).cast("bigint").alias("total"),
        F.col("MonthYear").cast("string").alias("year_month"),
        F.col("AvgTone").alias("avg_tone"),
        F.col("EventCode").alias("event_code"),
        F.col("MonthYear").alias("year_month_int"),
    )


def mentions_per_event_from_counts(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Group events by id, month, tone and code and multiply in the mention count."""
    return per_event_from_groups(event_groups(events), counts)


def mentions_per_event(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions per event over all rows of both tables."""
    return mentions_per_event_from_counts(events, mention_counts(mentions))


def without_mentions(events: DataFrame) -> DataFrame:
    """Event rows in the form of ``mentions_per_event``, before any mention is counted."""
    return per_event_from_groups(events.select(*EVENT_GROUP, F.lit(1).alias("n_rows"), F.lit(0).alias("n_mentions")))


def top_mentioned_events(per_event: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-mentioned events; ties by id, then month, tone and code."""
    ranked = per_event.orderBy(F.desc("total"), F.asc("globaleventid"), F.asc("year_month"),
                               F.asc("avg_tone"), F.asc("event_code")).limit(k)
    return ranked.select(F.col("globaleventid").alias("val"), "total", "year_month")


def monthly_tone(events: DataFrame) -> DataFrame:
    """Mean tone per month over the event groups of ``mentions_per_event``.

    Each (id, month, tone, code) group counts once, so neither mentions nor
    repeated event rows weigh in, and the mention table is not needed at all.
    """
    groups = events.select(*EVENT_GROUP).distinct()
    return (groups.groupBy("MonthYear")
            .agg(F.avg("AvgTone").alias("tone"))
            .select(F.col("MonthYear").cast("string").alias("year_month"), "tone"))


def event_mentions(events: DataFrame, mentions: DataFrame, hot_min_rows: int = 100_000) -> DataFrame:
    """Left outer join of every event row to every mention row with its id.

    Written as an inner join plus the events that have no mention.  The inner
    part splits hot ids over several tasks (a left outer join cannot split its
    inner side); the unmatched part is an anti-join against the distinct
    mention ids, which are aggregated before the shuffle.
    """
    ev = events.select("GLOBALEVENTID", "batch_id")
    mt = mentions.select(
        event_id("GLOBALEVENTID").alias("GLOBALEVENTID"),
        F.col("MentionSourceName").alias("mention_source"),
        F.col("MentionIdentifier").alias("mention_url"),
        F.col("batch_id").alias("mention_batch_id"),
        F.col("SentenceID").alias("_sentence"),
    ).where(F.col("GLOBALEVENTID").isNotNull())
    # The per-id counts feed both the hot-key list and the anti-join, so they
    # are computed once and checkpointed (their size is the number of ids).
    checkpoint_dir(mentions.sparkSession)
    counts = key_counts(mt, "GLOBALEVENTID").checkpoint(eager=True)
    hot = collected_hot_keys(mt, "GLOBALEVENTID", hot_min_rows, counts=counts)
    matched = skew_split_join(
        mt, ev, "GLOBALEVENTID",
        salt_cols=["mention_url", "mention_batch_id", "mention_source", "_sentence"],
        min_rows=hot_min_rows, hot=hot,
    ).select("GLOBALEVENTID", "batch_id", "mention_source", "mention_url", "mention_batch_id")
    ids = counts.select("GLOBALEVENTID")
    unmatched = ev.join(ids, "GLOBALEVENTID", "left_anti").select(
        "GLOBALEVENTID", "batch_id",
        F.lit(None).cast("string").alias("mention_source"),
        F.lit(None).cast("string").alias("mention_url"),
        F.lit(None).cast("string").alias("mention_batch_id"),
    )
    return matched.unionByName(unmatched)
