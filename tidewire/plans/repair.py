"""Completing the article history: links whose fetch failed or was lost.

A link without a text takes the text stored for its URL in another batch.  Only
URLs without any stored text are fetched again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.links import LINK, distinct_links
from tidewire.plans.jobs import PageSource
from tidewire.schemas import NEWS, with_batch
from tidewire.sources import batches


def _same(a: DataFrame, b: DataFrame, columns: tuple[str, ...] = LINK) -> Column:
    """Rows agree in ``columns``; a missing date or batch equals another missing one."""
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def article_sources(events: DataFrame, news: DataFrame, page_texts: PageSource) -> DataFrame:
    """Where each link of the events gets its text from, one row per link.

    ``text_source`` is ``stored`` (the link's own news row), ``reused`` (the
    newest batch that has a text for the URL), ``fetched`` or ``missing``.  Among
    several texts the longest wins, then the first in byte order.
    """
    wanted = distinct_links(events).where(F.col("SOURCEURL").isNotNull())
    text = F.struct((-F.length("NewsText")).alias("shorter"), F.col("NewsText").alias("text"))
    own = news.where(F.col("NewsText").isNotNull() & F.col("SOURCEURL").isNotNull()).groupBy(*LINK).agg(F.min(text).alias("own"))
    other = (own.groupBy("SOURCEURL", "batch_id").agg(F.min("own").alias("own"))
             .groupBy("SOURCEURL").agg(F.max(F.struct("batch_id", "own")).alias("other")))
    urls = wanted.select("SOURCEURL").distinct().join(other, "SOURCEURL", "left_anti")
    pages = page_texts(urls).toDF("SOURCEURL", "page")
    found = (wanted.join(own, _same(wanted, own), "left").select(*[wanted[c] for c in wanted.columns], "own")
             .join(other, "SOURCEURL", "left").join(pages, "SOURCEURL", "left"))
    first = lambda stored, reused, fetched, missing: (
        F.when(F.col("own").isNotNull(), stored).when(F.col("other").isNotNull(), reused)
        .when(F.col("page").isNotNull(), fetched).otherwise(missing))
    return found.select(
        "batch_id", "SOURCEURL", "SQLDATE", "HashURL",
        first(F.lit("stored"), F.lit("reused"), F.lit("fetched"), F.lit("missing")).alias("text_source"),
        first(F.col("batch_id"), F.col("other.batch_id"), F.lit(None), F.lit(None)).alias("text_batch"),
        first(F.col("own.text"), F.col("other.own.text"), F.col("page"), F.lit(None)).alias("NewsText"))


def repair_news(spark: SparkSession, events: DataFrame, news_path: str, page_texts: PageSource, out: str) -> DataFrame:
    """Write every text that can be found into the stored news; returns ``article_sources``.

    Only batches that gain something are rewritten, with all their other rows.
    Links that are still missing keep a news row without a text, so the next run
    looks for them again.  The report is written to ``out`` first, so nothing
    is fetched twice.
    """
    news = batches.read_batches(spark, news_path, NEWS)
    made = article_sources(events, news, page_texts)
    made.write.parquet(out)
    report = spark.read.schema(made.schema).parquet(out)

    found = report.where(F.col("text_source").isin("reused", "fetched"))
    new = report.where(F.col("text_source") != "stored").join(news, _same(report, news), "left_anti").select(*with_batch(NEWS).fieldNames())
    gaining = found.select("batch_id").union(new.select("batch_id")).distinct()
    old = news.join(gaining, _same(news, gaining, ("batch_id",)), "left_semi")
    texts = found.select(*LINK, F.col("HashURL").alias("_key"), F.col("NewsText").alias("_text"))
    filled = old.join(texts, _same(old, texts), "left").select(
        old["SOURCEURL"], F.coalesce("HashURL", "_key").alias("HashURL"), old["SQLDATE"],
        F.coalesce("NewsText", "_text").alias("NewsText"), old["batch_id"])
    batches.write_batches(filled.unionByName(new), news_path)
    return report
