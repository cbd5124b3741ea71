"""Job runs over the landed feed tables, each writing below a fresh folder of
the shared checkpoint location and returning what the job reports.

Each function takes a session and the folder holding the tables.  Where a job
has a batch parameter, the default is the newest batch of the table that
drives it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import mentions, validate, words
from tidewire.plans import jobs, reports
from tidewire.plans.serving import serving_projection as shape_top_mentions
from tidewire.plans.serving import view_items
from tidewire.session import run_dir
from tidewire.sources import manifest, pages
from tidewire.sources.serving import ParquetServingStore
from tidewire.sources.tables import read_table


def newest_batch(df: DataFrame) -> str | None:
    return df.agg(F.max("batch_id")).first()[0]


# ---------------------------------------------------------------- manifest


def manifest_select(spark: SparkSession, base: str, cutoff: dt.date = manifest.DEFAULT_CUTOFF) -> DataFrame:
    """Archive files dated after the cutoff day, with their batch ids."""
    return manifest.select_files(read_table(spark, base, "feed_manifest"), cutoff)


def latest_batch(spark: SparkSession, base: str) -> DataFrame:
    """The newest selected batch, the default batch to process."""
    return manifest.latest_batch(manifest_select(spark, base))


_FILE_NAME_SQL = "regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '[^/]*$', 0)"

MANIFEST_SELECT_SQL = f"""
WITH f AS (SELECT id, hash, url, {_FILE_NAME_SQL} AS file_name FROM feed_manifest WHERE url IS NOT NULL),
     d AS (SELECT *, CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{{8}}')
                          THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS file_day
           FROM f)
SELECT id, hash, url, file_name, file_day, substr(file_name, 1, 14) AS batch_id
FROM d WHERE file_day > DATE '2019-01-01'
"""

LATEST_BATCH_SQL = f"""
SELECT max(batch_id) AS batch_id FROM ({MANIFEST_SELECT_SQL}) s HAVING max(batch_id) IS NOT NULL
"""

# ---------------------------------------------------------------- validation


def validate_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land clean and quarantined event rows in one pass; return the quarantined ones.

    Clean rows are read back with ``validate.clean_events(read_outcome(..., "clean"))``.
    """
    out = out or run_dir(spark, "validated-events")
    validate.land_checked(validate.event_reason(read_table(spark, base, "feed_events")), out)
    return validate.quarantined_events(validate.read_outcome(spark, out, "quarantine"))


VALIDATE_EVENTS_SQL = """
SELECT GLOBALEVENTID, SQLDATE, DATEADDED, batch_id, reason FROM (
  SELECT *, CASE
    WHEN GLOBALEVENTID IS NULL THEN 'no_id'
    WHEN NOT regexp_full_match(CAST(SQLDATE AS VARCHAR), '[0-9]{8}')
         OR try_strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_sqldate'
    WHEN DATEADDED IS NULL OR NOT regexp_full_match(DATEADDED, '[0-9]{14}')
         OR try_strptime(DATEADDED, '%Y%m%d%H%M%S') IS NULL THEN 'bad_dateadded'
  END AS reason FROM feed_events) t
WHERE reason IS NOT NULL
"""


def validate_mentions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land typed clean mention rows and quarantined ones in one pass; return the quarantined.

    Clean rows, with the id as bigint and both times as timestamps, are read
    back with ``validate.clean_mentions(read_outcome(..., "clean"))``.
    """
    out = out or run_dir(spark, "validated-mentions")
    validate.land_checked(validate.mention_reason(read_table(spark, base, "feed_mentions")), out)
    return validate.quarantined_mentions(validate.read_outcome(spark, out, "quarantine"))


VALIDATE_MENTIONS_SQL = """
SELECT GLOBALEVENTID, MentionIdentifier, batch_id, reason FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(trim(GLOBALEVENTID, ' \t\n\r'), '[+-]?[0-9]+'), false)
         OR try_cast(trim(GLOBALEVENTID, ' \t\n\r') AS BIGINT) IS NULL THEN 'bad_id'
    WHEN MentionTimeDate IS NULL OR NOT regexp_full_match(MentionTimeDate, '[0-9]{14}')
         OR try_strptime(MentionTimeDate, '%Y%m%d%H%M%S') IS NULL THEN 'bad_time'
  END AS reason FROM feed_mentions) t
WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- serving


def serving_projection(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per event in the serving table's types, required columns checked."""
    per_event = mentions.mentions_per_event(read_table(spark, base, "feed_events"),
                                            read_table(spark, base, "feed_mentions"))
    return shape_top_mentions(per_event, read_table(spark, base, "feed_events"))


def _store(spark: SparkSession, out: str | None) -> ParquetServingStore:
    return ParquetServingStore(spark, out or run_dir(spark, "serving"))


def country_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Events per country, written as ``top_events``."""
    return reports.country_totals(spark, base, _store(spark, out))


def mentions_per_event(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Mentions per event, written as ``top_mentions``."""
    return reports.mentions_per_event(spark, base, _store(spark, out))


def monthly_tone(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Mean tone per month, written as ``avg_tone_view``."""
    return reports.monthly_tone(spark, base, _store(spark, out))


def top_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The ten largest sources, written as ``top_channels``."""
    return reports.top_sources(spark, base, _store(spark, out))


def word_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Word counts, written as ``news_to_show``."""
    return reports.word_counts(spark, base, store=_store(spark, out))


def top_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The 200 most frequent words, written as ``news_to_show_view``."""
    return reports.top_words(spark, base, _store(spark, out))


MONTHLY_TOP_EVENTS = """
SELECT year_month, CAST(place AS INT) AS rank, globaleventid, total, event_code, avg_tone
FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY total DESC, globaleventid, event_code, avg_tone) AS place
      FROM top_mentions) ranked
WHERE place <= 10
"""


def serving_query(spark: SparkSession, base: str, query: str = MONTHLY_TOP_EVENTS, store=None) -> DataFrame:
    """Fill ``top_mentions`` and answer ``query`` from the stored table alone.

    The default query ranks each month's ten most-mentioned events.  ``store``
    may be any serving store, such as a relational one with the caller's
    connection URL and properties.
    """
    store = store or _store(spark, None)
    store.write("top_mentions", serving_projection(spark, base), partition_by="year_month")
    return store.query(query, ["top_mentions"])


SERVING_PROJECTION_SQL = """
WITH m AS (SELECT CASE WHEN regexp_full_match(trim(GLOBALEVENTID, ' \t\n\r'), '[+-]?[0-9]+')
                       THEN try_cast(trim(GLOBALEVENTID, ' \t\n\r') AS BIGINT) END AS id FROM feed_mentions)
SELECT e.GLOBALEVENTID AS globaleventid, CAST(count(m.id) AS BIGINT) AS total,
       CAST(e.MonthYear AS VARCHAR) AS year_month, CAST(round_even(e.AvgTone, 0) AS BIGINT) AS avg_tone,
       e.EventCode AS event_code, e.MonthYear AS year_month_int
FROM feed_events e LEFT JOIN m ON e.GLOBALEVENTID = m.id
GROUP BY e.GLOBALEVENTID, e.MonthYear, e.AvgTone, e.EventCode
"""


def stats_job(spark: SparkSession, base: str, batch_id: str | None = None,
              out: str | None = None) -> DataFrame:
    """Serving tables and derived views; word counts over one news batch."""
    news = read_table(spark, base, "feed_news")
    batch_id = batch_id or newest_batch(news)
    store = ParquetServingStore(spark, out or run_dir(spark, "serving"))
    return jobs.stats(spark, read_table(spark, base, "feed_events"),
                      read_table(spark, base, "feed_mentions"), news, batch_id, store)


SERVING_QUERY_SQL = f"""
SELECT year_month, CAST(row_number() OVER month AS INTEGER) AS rank, globaleventid, total, event_code, avg_tone
FROM ({SERVING_PROJECTION_SQL}) t
WINDOW month AS (PARTITION BY year_month ORDER BY total DESC, globaleventid, event_code, avg_tone)
QUALIFY row_number() OVER month <= 10
"""

STATS_JOB_SQL = f"""
SELECT 'top_events' AS serving_table, country_code AS item, CAST(total AS DOUBLE) AS value
FROM ({reports.COUNTRY_TOTALS_SQL}) a
UNION ALL
SELECT 'top_channels', mention_source_name, CAST(total AS DOUBLE) FROM ({reports.TOP_SOURCES_SQL}) b
UNION ALL
SELECT 'news_to_show', word, CAST(count AS DOUBLE)
FROM ({reports.word_counts_sql("batch_id = (SELECT max(batch_id) FROM feed_news)")}) c
UNION ALL
SELECT 'news_to_show_view', word, CAST(count AS DOUBLE)
FROM (SELECT * FROM ({reports.word_counts_sql("batch_id = (SELECT max(batch_id) FROM feed_news)")}) w
      ORDER BY count DESC, word LIMIT 200) d
UNION ALL
SELECT 'avg_tone_view', year_month, tone FROM ({reports.MONTHLY_TONE_SQL}) e
"""


def serving_feeds_from_store(spark: SparkSession, base: str, batch_id: str | None = None, out: str | None = None) -> DataFrame:
    """Run the statistics job, then build the six dashboard feeds from its stored tables alone."""
    work = out or run_dir(spark, "stored-feeds")
    stats_job(spark, base, batch_id, f"{work}/serving")
    store = ParquetServingStore(spark, f"{work}/serving")
    for table in ("event_categories", "event_subcategories"):
        store.write(table, read_table(spark, base, table))
    found = jobs.stored_feeds(store)
    jobs.write_feeds(found, f"{work}/feeds")
    return found


def refresh_derived(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the word and tone serving tables, then recompute both derived views."""
    store = ParquetServingStore(spark, out or run_dir(spark, "serving"))
    events = read_table(spark, base, "feed_events")
    store.write("news_to_show", words.word_counts(read_table(spark, base, "feed_news")))
    store.write("top_mentions", shape_top_mentions(
        mentions.mentions_per_event(events, read_table(spark, base, "feed_mentions")), events),
        partition_by="year_month")
    jobs.refresh_views(store, events)
    return view_items(store)


REFRESH_DERIVED_SQL = f"""
SELECT 'avg_tone_view' AS view, year_month AS item, tone AS value FROM ({reports.MONTHLY_TONE_SQL}) a
UNION ALL
SELECT 'news_to_show_view', word, CAST(count AS DOUBLE) FROM ({reports.TOP_WORDS_SQL}) b
"""


def dashboard_feeds(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The six dashboard feeds, also written as JSON arrays."""
    feeds = jobs.dashboard_feeds(
        read_table(spark, base, "feed_events"), read_table(spark, base, "feed_mentions"),
        read_table(spark, base, "feed_news"), read_table(spark, base, "event_categories"),
        read_table(spark, base, "event_subcategories"))
    jobs.write_feeds(feeds, out or run_dir(spark, "feeds"))
    return feeds


# ---------------------------------------------------------------- gather and runs


def gather_job(spark: SparkSession, base: str, batch_id: str | None = None,
               out: str | None = None) -> DataFrame:
    """Enrich one batch with stored page fetches; returns the batch's news rows."""
    events = read_table(spark, base, "feed_events")
    batch_id = batch_id or newest_batch(events)
    source = pages.stored_page_texts(read_table(spark, base, "fetched_pages"))
    result = jobs.gather(spark, events, read_table(spark, base, "feed_mentions"), source,
                         batch_id, out or run_dir(spark, "enriched"))
    return result.news.select("SOURCEURL", "HashURL", "SQLDATE", "NewsText", "batch_id")


def fetch_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fetch every distinct article URL of the events once, storing each attempt."""
    urls = read_table(spark, base, "feed_events").select("SOURCEURL")
    return pages.fetch_and_store(spark, urls, out or run_dir(spark, "pages"))


def batch_run(spark: SparkSession, base: str, batch_id: str | None = None,
              out: str | None = None) -> DataFrame:
    """Gather, publish and compute statistics for one batch (default: the
    manifest's latest)."""
    if batch_id is None:
        row = latest_batch(spark, base).first()
        batch_id = row["batch_id"] if row else None
    if batch_id is None:
        raise ValueError("no batch to process")
    work = out or run_dir(spark, "batch-run")
    return jobs.run_batch(
        spark, batch_id, read_table(spark, base, "feed_events"), read_table(spark, base, "feed_mentions"),
        pages.stored_page_texts(read_table(spark, base, "fetched_pages")),
        f"{work}/enriched", f"{work}/published", ParquetServingStore(spark, f"{work}/serving"),
        partials=f"{work}/partials")


def batch_backfill(spark: SparkSession, base: str, published_in: str, first: str = "", last: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Make up for missed runs: process every batch of the manifest from ``first`` to ``last``
    that has events and is not yet published in ``published_in``."""
    wanted = manifest_select(spark, base).where(F.col("batch_id") >= first).select("batch_id").distinct()
    if last is not None:
        wanted = wanted.where(F.col("batch_id") <= last)
    work = out or run_dir(spark, "backfill")
    return jobs.backfill(
        spark, wanted, read_table(spark, base, "feed_events"), read_table(spark, base, "feed_mentions"),
        pages.stored_page_texts(read_table(spark, base, "fetched_pages")), f"{work}/enriched", published_in,
        ParquetServingStore(spark, f"{work}/serving"), f"{work}/partials")
