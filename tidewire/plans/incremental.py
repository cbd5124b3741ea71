"""Incremental statistics for the 15-minute batch run.

Recomputing country, source and mention statistics from the raw history every
15 minutes would rescan all events and mentions 96 times a day.  Instead each
day of batches is folded into per-batch counts (the tables the streaming jobs
keep, too), and the serving tables are derived from them, which are far
smaller than the raw rows.  The state also says how many rows each batch had
when it was folded.  Days where that no longer holds are folded again, so
skipped batches and mentions that land after their events are made up for.  Of the
mention counts per event, only the months that such days touch are served anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators import channels, words
from tidewire.plans.serving import check_serving, refresh_views_from, serving_items, serving_projection, write_sources
from tidewire.sources.files import exists
from tidewire.streaming import jobs as partial_jobs
from tidewire.streaming.deliveries import batch_day, read_days, write_days


FOLDED = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("n_rows", T.LongType())])
MONTHS = "year_month string"


def changed_days(rows: DataFrame, folded: DataFrame, batch_id: str | None) -> list[str]:
    """Days with a batch whose number of ``rows`` is not what ``folded`` says, and that of ``batch_id``."""
    now = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("now"))
    days = now.join(folded, "batch_id", "left").where(
        F.col("n_rows").isNull() | (F.col("now") != F.col("n_rows")) | (F.col("batch_id") == F.lit(batch_id)))
    return sorted(r[0] for r in days.where(F.col("batch_id").isNotNull()).select(batch_day()).distinct().collect())


def months_of(spark: SparkSession, state: str, event_days: list[str], mention_days: list[str]) -> DataFrame:
    """Months of the events that the stored counts of these days hold or mention."""
    groups = read_days(spark, f"{state}/event_groups", partial_jobs.EVENT_GROUP_PARTIAL)
    mentioned = read_days(spark, f"{state}/mention_counts", partial_jobs.MENTION_PARTIAL, mention_days).select("GLOBALEVENTID")
    found = groups.join(mentioned, "GLOBALEVENTID", "left_semi").select("MonthYear").unionByName(
        read_days(spark, f"{state}/event_groups", partial_jobs.EVENT_GROUP_PARTIAL, event_days).select("MonthYear"))
    return found.where(F.col("MonthYear").isNotNull()).select(F.col("MonthYear").cast("string").alias("year_month")).distinct()


def read_months(spark: SparkSession, state: str) -> list[str]:
    """Months whose served mention counts are out of date."""
    path = f"{state}/stale_months"
    return sorted({r[0] for r in spark.read.schema(MONTHS).parquet(path).collect()}) if exists(spark, path) else []


def update_partials(spark: SparkSession, state: str, events: DataFrame, mentions_df: DataFrame, batch_id: str | None) -> None:
    """Fold the days of all batches that are new or have changed, and that of ``batch_id``, into the stored counts.

    The months whose mention counts may change are noted, once from the old counts
    and once from the new.  How many rows were folded is written last, so a
    run that fails midway is made up for by the next.
    """
    tables = {"events": (events, {"country": partial_jobs.country_partials, "event_groups": partial_jobs.event_group_partials}),
              "mentions": (mentions_df, {"mention_counts": partial_jobs.mention_count_partials, "source": partial_jobs.source_partials})}
    days = {name: changed_days(rows, read_days(spark, f"{state}/folded_{name}", FOLDED), batch_id) for name, (rows, _) in tables.items()}

    def note_months() -> None:
        months_of(spark, state, days["events"], days["mentions"]).coalesce(1).write.mode("append").parquet(f"{state}/stale_months")

    note_months()
    changed = {name: rows.where(batch_day().isin(days[name])).withColumn("copies", F.lit(1).cast("long")) for name, (rows, _) in tables.items()}
    for name, (_, counters) in tables.items():
        for table, counter in counters.items():
            if days[name]:
                write_days(counter(changed[name]), f"{state}/{table}")
    note_months()
    for name, rows in changed.items():
        if days[name]:
            write_days(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows")), f"{state}/folded_{name}")


def write_top_mentions(spark: SparkSession, state: str, store) -> None:
    """Serve the mention counts anew: the months out of date where ``store`` can replace them alone, else all."""
    months = read_months(spark, state) if store.replaces_parts("top_mentions") else None
    rows = partial_jobs.mentions_per_event_from_partials(spark, state, months)
    if months is None:
        store.write("top_mentions", serving_projection(rows), partition_by="year_month")
    elif months:
        store.write("top_mentions", serving_projection(rows), partition_by="year_month", parts=months)
    spark.createDataFrame([], MONTHS).write.mode("overwrite").parquet(f"{state}/stale_months")


def stats(spark: SparkSession, state: str, events: DataFrame, mentions_df: DataFrame,
          news: DataFrame, batch_id: str, store) -> DataFrame:
    """The statistics job, fed by partial counts instead of raw history.

    Folds the days of ``batch_id`` and of every new or changed batch into the stored
    counts, then writes the same serving tables and derived views as
    ``jobs.stats`` and returns them as ``(serving_table, item, value)``.  A
    ``state`` folder belongs to one store, which may lack only what these
    counts have not reached.
    """
    update_partials(spark, state, events, mentions_df, batch_id)
    current = partial_jobs.stats_from_partials(spark, state)
    store.write("top_events", check_serving("top_events", current.where(F.col("stat") == "country")
                .select(F.col("item").alias("country_code"), F.col("value").alias("total"))))
    write_sources(store, channels.top_sources(current.where(F.col("stat") == "source").select(
        F.col("item").alias("mention_source_name"), F.col("value").alias("total"), "n_rows")))
    store.write("news_to_show", words.word_counts(news.where(F.col("batch_id") == batch_id)))
    write_top_mentions(spark, state, store)
    refresh_views_from(store, partial_jobs.monthly_tone_from_partials(spark, state))
    return serving_items(store)
