"""Event-code categories: listings and mentions per category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import kept_feed_tokens
from tidewire.functions.times import month_label
from tidewire.operators.joins import broadcast_if_small


def category_list(categories: DataFrame) -> DataFrame:
    """Every category ``(code, description)`` by ascending code."""
    return categories.select("code", "description").orderBy("code")


def subcategory_list(subcategories: DataFrame) -> DataFrame:
    """Every subcategory ``(code, description, category)`` by ascending code."""
    return subcategories.select("code", "description", "category").orderBy("code")


def _year_ranges(month_key, year: str):
    """A filter implied by "the month key's text starts with ``year``", written as
    integer ranges so Parquet statistics can skip row groups of other years."""
    if not (year.isdigit() and not year.startswith("0")):
        return F.lit(True)
    y = int(year)
    cond = F.lit(False)
    for extra in range(0, 11 - len(year)):
        low, high = y * 10 ** extra, (y + 1) * 10 ** extra - 1
        if low > 2 ** 31 - 1:
            break
        cond = cond | month_key.between(low, min(high, 2 ** 31 - 1))
    return cond


def category_words(events: DataFrame, news: DataFrame, categories: DataFrame) -> DataFrame:
    """How much more often a category's articles hold a word than all articles do.

    An article is a URL with a stored text; it belongs to the categories of all
    events that cite it, and articles without one are left out.  ``share`` is
    the part of the category's articles that hold the word, ``lift`` that share
    over the same share of all articles.
    """
    cats = broadcast_if_small(categories.select("code", "description").distinct())
    texts = news.where(F.col("NewsText").isNotNull()).select("SOURCEURL", "NewsText")
    # At most one entry per category, so an article's list stays short.
    articles = (events.select("SOURCEURL", F.substring("EventCode", 1, 2).alias("code")).distinct()
                .join(cats.select("code"), "code", "left_semi")
                .join(texts.select("SOURCEURL"), "SOURCEURL", "left_semi")
                .groupBy("SOURCEURL").agg(F.collect_set("code").alias("codes")))
    words = texts.select("SOURCEURL", F.explode(F.array_distinct(kept_feed_tokens("NewsText"))).alias("word")).distinct()
    # "all" stands for all articles, so both counts come from one aggregate.
    every = F.explode(F.concat(F.array(F.lit("all")), "codes")).alias("code")
    sizes = articles.select(every).groupBy("code").agg(F.count(F.lit(1)).alias("_size"))
    held = (words.join(articles, "SOURCEURL").select("word", every)
            .groupBy("word", "code").agg(F.count(F.lit(1)).alias("articles"))
            .join(sizes, "code").select("word", "code", "articles", (F.col("articles") / F.col("_size")).alias("share")))
    overall = held.where(F.col("code") == "all").select("word", F.col("share").alias("_overall"))
    return (held.join(cats, "code").join(overall, "word")
            .select("code", "description", "word", "articles", "share", (F.col("share") / F.col("_overall")).alias("lift")))


def category_trend(per_event: DataFrame, categories: DataFrame, year: str = "2019") -> DataFrame:
    """Mentions per category description and month within ``year``.

    Keeps the ``mentions_per_event`` rows of the year whose code's first two
    characters name a category, then sums ``total`` by description and month;
    codes sharing a description add up.  The category table is a small
    dimension, broadcast after a size check.
    """
    cats = broadcast_if_small(categories.select(F.col("code").alias("_root"), "description"))
    rows = per_event.where(F.col("year_month").startswith(year) & _year_ranges(F.col("year_month_int"), year))
    joined = rows.join(cats, F.substring(rows["event_code"], 1, 2) == cats["_root"], "inner")
    return (joined.groupBy("description", "year_month")
            .agg(F.sum("total").cast("bigint").alias("total"))
            .select("description", "total", month_label("year_month").alias("m")))
