"""The batch jobs: gather (enrich one batch), statistics, derived views,
dashboard feeds and the one-batch run that chains gather, publish and stats.

Every write is keyed on the feed's ``batch_id``, so rerunning a batch replaces
its outputs instead of adding to them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import categories, channels, countries, links, mentions, words
from tidewire.plans import incremental
from tidewire.plans.serving import check_serving, refresh_views_from, serving_items, serving_projection, write_sources
from tidewire.schemas import EVENTS, MENTIONS, NEWS, with_batch
from tidewire.sources import batches, published

log = logging.getLogger(__name__)

PageSource = Callable[[DataFrame], DataFrame]


@dataclass
class GatherResult:
    batch_id: str
    events: int
    mentions: int
    links: int
    texts: int
    news: DataFrame


def enriched_paths(out: str) -> dict[str, str]:
    base = out.rstrip("/")
    return {"events": f"{base}/events", "mentions": f"{base}/mentions", "news": f"{base}/news"}


def enriched_schemas() -> dict[str, object]:
    events = with_batch(EVENTS)
    events = events.add("HashURL", "string")
    return {"events": events, "mentions": with_batch(MENTIONS), "news": with_batch(NEWS)}


def news_rows(batch_events: DataFrame, page_texts: PageSource) -> DataFrame:
    """One news row per distinct (URL, key, event date) of the batch.

    Each URL is looked up once, however many dates cite it, and the text is
    joined back to every link of that URL.
    """
    found = links.distinct_links(batch_events)
    urls = found.select("SOURCEURL").where(F.col("SOURCEURL").isNotNull()).distinct()
    texts = page_texts(urls).withColumnRenamed("url", "SOURCEURL")
    return (found.join(texts, "SOURCEURL", "left")
            .select("SOURCEURL", "HashURL", "SQLDATE", F.col("text").alias("NewsText"), "batch_id"))


def gather(spark: SparkSession, events: DataFrame, mentions_df: DataFrame, page_texts: PageSource,
           batch_id: str, out: str, fmt: str = "parquet") -> GatherResult:
    """Enrich batch ``batch_id`` and land its events, mentions and news.

    Events get their URL key, mentions are landed unchanged, and news holds
    the extracted text of each distinct link (null when the fetch failed or
    left nothing).  Each table's copy of the batch is replaced, and its rows are
    counted as they are written.
    """
    paths = enriched_paths(out)
    ev = events.where(F.col("batch_id") == batch_id)
    mt = mentions_df.where(F.col("batch_id") == batch_id)
    rows = F.count(F.lit(1)).alias("rows")
    counts = {name: Observation() for name in paths}
    batches.write_batch(links.with_url_key(ev).observe(counts["events"], rows), paths["events"], batch_id, fmt)
    batches.write_batch(mt.observe(counts["mentions"], rows), paths["mentions"], batch_id, fmt)
    stored_events = batches.read_batches(spark, paths["events"], enriched_schemas()["events"], fmt, [batch_id])
    found = news_rows(stored_events, page_texts).observe(counts["news"], rows, F.count("NewsText").alias("texts"))
    batches.write_batch(found, paths["news"], batch_id, fmt)
    news = batches.read_batches(spark, paths["news"], enriched_schemas()["news"], fmt, [batch_id])
    result = GatherResult(batch_id, *(counts[name].get["rows"] for name in ("events", "mentions", "news")),
                          counts["news"].get["texts"], news)
    log.info("batch %s: %d events, %d mentions, %d links, %d texts", batch_id,
             result.events, result.mentions, result.links, result.texts)
    return result


def stats(spark: SparkSession, events: DataFrame, mentions_df: DataFrame, news: DataFrame,
          batch_id: str | None, store) -> DataFrame:
    """Write the serving tables, then refresh the derived views from them.

    Country and source statistics cover all rows given; word counts cover the
    news of ``batch_id`` (all news when it is None).  Returns every written
    row as ``(serving_table, item, value)``, read back from the store.
    """
    batch_news = news if batch_id is None else news.where(F.col("batch_id") == batch_id)
    store.write("top_events", check_serving("top_events", countries.country_totals(events)))
    write_sources(store, channels.top_sources(channels.source_totals(mentions_df)))
    store.write("news_to_show", words.word_counts(batch_news))
    store.write("top_mentions", serving_projection(mentions.mentions_per_event(events, mentions_df), events),
                partition_by="year_month")
    refresh_views(store, events)
    return serving_items(store)


def refresh_views(store, events: DataFrame) -> None:
    """Recompute both derived tables and replace them whole.

    The top words come from the stored ``news_to_show``; the monthly tone is
    averaged from the events' unrounded tones, which the serving table of
    mention counts no longer holds.
    """
    refresh_views_from(store, mentions.monthly_tone(events))


FEEDS = ("categories", "subcategories", "countries", "tone", "channels", "words")


def _feed(name: str, df: DataFrame, order: list, item: str, value: str | None = None) -> DataFrame:
    # Every feed is a short ranked list (a top-k or a fixed code table), so the
    # position window runs over a few hundred rows at most.
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.lit(name).alias("feed"),
                     F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                     F.col(item).alias("item"), (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
                     record.alias("record"))


def feeds(cats: DataFrame, subcats: DataFrame, totals: DataFrame, tone: DataFrame, ranked: DataFrame,
          top: DataFrame) -> DataFrame:
    """The six feeds as ``(feed, position, item, value, record)``, from category tables,
    country totals, monthly tone, ranked sources and top words."""
    return reduce(DataFrame.unionByName, [
        _feed("categories", categories.category_list(cats), [F.asc("code")], "code"),
        _feed("subcategories", categories.subcategory_list(subcats), [F.asc("code")], "code"),
        _feed("countries", countries.top_countries(totals), [F.desc("total"), F.asc("country_code")], "country_code", "total"),
        _feed("tone", tone, [F.asc("year_month")], "year_month", "tone"),
        _feed("channels", channels.top_sources_served(ranked), [F.asc("rank")], "mention_source_name", "total"),
        _feed("words", top, [F.desc("count"), F.asc("word")], "word", "count"),
    ])


def dashboard_feeds(events: DataFrame, mentions_df: DataFrame, news: DataFrame,
                    cats: DataFrame, subcats: DataFrame) -> DataFrame:
    """The six JSON record feeds of the dashboard as ``(feed, position, record)``."""
    return feeds(cats, subcats, countries.country_totals(events), mentions.monthly_tone(events),
                 channels.top_sources(channels.source_totals(mentions_df)),
                 words.top_words(words.word_counts(news))).select("feed", "position", "record")


def stored_feeds(store) -> DataFrame:
    """The six feeds from the tables and views that ``stats`` keeps in ``store``, and
    the two category tables stored there."""
    return feeds(*(store.read(table) for table in (
        "event_categories", "event_subcategories", "top_events", "avg_tone_view", "top_channels_view", "news_to_show_view")))


def write_feeds(rows: DataFrame, path: str) -> None:
    """Write each feed as one JSON array of its records, ``<path>/feed=<name>``; ``[]`` when it has none."""
    records = rows.groupBy("feed").agg(F.sort_array(F.collect_list(F.struct("position", "record"))).alias("_r"))
    names = rows.sparkSession.createDataFrame([(name,) for name in FEEDS], "feed string")
    arrays = names.join(records, "feed", "left").select("feed", F.concat(
        F.lit("["), F.coalesce(F.array_join("_r.record", ","), F.lit("")), F.lit("]")).alias("value"))
    arrays.write.mode("overwrite").partitionBy("feed").text(path)


BATCH_REPORT = "batch_id string, events bigint, mentions bigint, links bigint, texts bigint, version int"


def backfill(spark: SparkSession, wanted: DataFrame, events: DataFrame, mentions_df: DataFrame, page_texts: PageSource,
             out: str, store_path: str, serving_store, partials: str) -> DataFrame:
    """Gather, count and publish every batch of ``wanted`` that has events and was never published.

    All missed batches go through each step together, so a long gap costs one
    run.  Publishing comes last: after a failure the same batches are still
    unpublished, and the next run replaces what this one wrote.  Returns one row
    per batch, as ``run_batch`` does.
    """
    done = published.read_versions(spark, store_path).select("batch_id")
    missed = (events.select("batch_id").distinct().join(wanted, "batch_id", "left_semi")
              .join(done, "batch_id", "left_anti"))
    # One short id per missed 15-minute batch, as publishing them needs.
    ids = sorted(r["batch_id"] for r in missed.collect())
    if not ids:
        return spark.createDataFrame([], BATCH_REPORT)
    chosen = F.broadcast(spark.createDataFrame([(i,) for i in ids], "batch_id string"))
    paths, schemas = enriched_paths(out), enriched_schemas()
    batches.write_batches(links.with_url_key(events.join(chosen, "batch_id", "left_semi")), paths["events"])
    batches.write_batches(mentions_df.join(chosen, "batch_id", "left_semi"), paths["mentions"])
    stored = {name: batches.read_batches(spark, paths[name], schemas[name]).join(chosen, "batch_id", "left_semi")
              for name in ("events", "mentions")}
    batches.write_batches(news_rows(stored["events"], page_texts), paths["news"])
    stored["news"] = batches.read_batches(spark, paths["news"], schemas["news"]).join(chosen, "batch_id", "left_semi")
    incremental.stats(spark, partials, events, mentions_df, stored["news"], ids[-1], serving_store)
    report = published.publish(spark, store_path, stored, batch_ids=ids).select("batch_id", "version")
    counts = [stored["events"].groupBy("batch_id").agg(F.count(F.lit(1)).alias("events")),
              stored["mentions"].groupBy("batch_id").agg(F.count(F.lit(1)).alias("mentions")),
              stored["news"].groupBy("batch_id").agg(F.count(F.lit(1)).alias("links"), F.count("NewsText").alias("texts"))]
    for found in counts:
        report = report.join(found, "batch_id", "left")
    return report.na.fill(0).select("batch_id", "events", "mentions", "links", "texts", "version")


def run_batch(spark: SparkSession, batch_id: str, events: DataFrame, mentions_df: DataFrame,
              page_texts: PageSource, out: str, store_path: str,
              serving_store, retries: int = 1, partials: str | None = None) -> DataFrame:
    """Gather, publish and compute statistics for one batch, in that order.

    A failure stops the run at that step; it is retried once from there, so a
    batch is published once.
    With a ``partials`` folder the statistics are kept incrementally (see
    ``plans.incremental``) instead of being recomputed from all history.
    Returns one row: the batch, its event, mention, link and text counts and
    the version it was published as.
    """
    attempt, gathered, version = 0, None, None
    while True:
        try:
            gathered = gathered or gather(spark, events, mentions_df, page_texts, batch_id, out)
            if version is None:
                schemas = enriched_schemas()
                paths = enriched_paths(out)
                tables = {name: batches.read_batches(spark, paths[name], schemas[name], batch_ids=[batch_id])
                          for name in ("events", "mentions", "news")}
                version = published.publish(spark, store_path, tables, batch_ids=[batch_id]).collect()[0]["version"]
            if partials:
                incremental.stats(spark, partials, events, mentions_df, gathered.news, batch_id, serving_store)
            else:
                stats(spark, events, mentions_df, gathered.news, batch_id, serving_store)
            return spark.createDataFrame(
                [(batch_id, gathered.events, gathered.mentions, gathered.links, gathered.texts, version)], BATCH_REPORT)
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            log.exception("batch %s failed; retrying", batch_id)
