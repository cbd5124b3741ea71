"""How the news covers events: who reports first, what is known of each event, what surges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import kept_feed_tokens
from tidewire.functions.times import event_id, stamp_to_timestamp


def _reports(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """Mentions of known events, with typed id and time."""
    return mentions.select(
        event_id("GLOBALEVENTID").alias("GLOBALEVENTID"), F.col("MentionSourceName").alias("source"),
        F.col("MentionIdentifier").alias("url"), stamp_to_timestamp("MentionTimeDate").alias("time"),
    ).join(known, "GLOBALEVENTID", "left_semi")


def source_leads(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per source: events it reports, how often it is first, and its median delay in minutes.

    A source reports an event at its earliest mention; the event breaks at the
    earliest of all.  Sources with equal times are all first, and events that
    one source alone reports don't count.  Mentions shrink to one row per event and
    source, then to one per source and delay, so no large source fills a task.
    """
    first = (_reports(mentions, events.select("GLOBALEVENTID")).where(F.col("source").isNotNull() & F.col("time").isNotNull())
             .groupBy("GLOBALEVENTID", "source").agg(F.min("time").alias("time")))
    breaks = first.groupBy("GLOBALEVENTID").agg(F.min("time").alias("break"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    delay = (F.unix_timestamp("time") - F.unix_timestamp("break")) / 60
    delays = first.join(breaks, "GLOBALEVENTID").groupBy("source", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    return delays.groupBy(F.col("source").alias("mention_source_name")).agg(
        F.sum("n").alias("events"), F.sum(F.when(F.col("delay") == 0, F.col("n")).otherwise(0)).alias("firsts"),
        F.percentile("delay", 0.5, F.col("n")).alias("median_delay"))


def document_themes(gkg: DataFrame) -> DataFrame:
    """The distinct themes of every document URL, as an array."""
    themes = F.filter(F.split("V1THEMES", ";"), lambda t: t != "")
    return (gkg.select(F.col("V2DOCUMENTIDENTIFIER").alias("url"), F.explode(themes).alias("theme"))
            .where(F.col("url").isNotNull()).groupBy("url").agg(F.collect_set("theme").alias("themes")))


def event_dossiers(events: DataFrame, mentions: DataFrame, news: DataFrame, gkg: DataFrame, most_themes: int = 5) -> DataFrame:
    """One row per event: its documents, sources, time in the news, longest article text and main themes.

    An event's documents are the distinct URLs of its rows and of its mentions.
    Texts and themes are first reduced to one row per URL, so the joins on
    URLs add no rows, however many events share a page.
    """
    ids = events.select("GLOBALEVENTID").distinct()
    reports = _reports(mentions, ids)
    times = reports.groupBy("GLOBALEVENTID").agg(F.min("time").alias("first_mention"), F.max("time").alias("last_mention"))
    sources = (reports.where(F.col("source").isNotNull()).select("GLOBALEVENTID", "source").distinct()
               .groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("sources")))
    links = (events.select("GLOBALEVENTID", F.col("SOURCEURL").alias("url")).unionByName(reports.select("GLOBALEVENTID", "url"))
             .where(F.col("url").isNotNull()).distinct())
    texts = (news.where(F.col("NewsText").isNotNull()).groupBy(F.col("SOURCEURL").alias("url"))
             .agg(F.max(F.length("NewsText")).alias("length")))
    # The longest text, then the first URL: the least of (-length, URL).
    best = F.min(F.when(F.col("length").isNotNull(), F.struct((-F.col("length")).alias("short"), "url")))
    documents = links.join(texts, "url", "left").groupBy("GLOBALEVENTID").agg(
        F.count(F.lit(1)).alias("documents"), F.count("length").alias("texts"), best.alias("best"))
    counted = (links.join(document_themes(gkg), "url").select("GLOBALEVENTID", F.explode("themes").alias("theme"))
               .groupBy("GLOBALEVENTID", "theme").agg(F.count(F.lit(1)).alias("n")))
    place = F.row_number().over(Window.partitionBy("GLOBALEVENTID").orderBy(F.desc("n"), "theme"))
    themes = (counted.withColumn("place", place).where(F.col("place") <= most_themes).groupBy("GLOBALEVENTID")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "theme"))), lambda t: t["theme"]), ";").alias("themes")))
    known = reduce(lambda left, right: left.join(right, "GLOBALEVENTID", "left"), [ids, documents, sources, times, themes])
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return known.select("GLOBALEVENTID", zero("documents"), zero("sources"), "first_mention", "last_mention", zero("texts"),
                        F.col("best.url").alias("text_url"), (-F.col("best.short")).alias("text_length"), "themes")


def news_surges(events: DataFrame, gkg: DataFrame, news: DataFrame, least: int = 5, times: float = 3.0) -> DataFrame:
    """Articles per country, event category, theme or word and day, against the mean of the seven days before.

    ``surge`` marks at least ``least`` articles that are also at least ``times`` the
    usual number.  Rows begin a week after the first day of the kind's table.
    """
    day = F.try_to_date(F.when(F.substring("batch_id", 1, 8).rlike("^[0-9]{8}$"), F.substring("batch_id", 1, 8)), "yyyyMMdd").alias("day")

    def found(kind: str, table: DataFrame, url: str, items: Column) -> DataFrame:
        rows = table.select(F.lit(kind).alias("kind"), F.explode(F.array_distinct(items)).alias("item"), day, F.col(url).alias("url"))
        return rows.where(F.col("item").isNotNull() & F.col("day").isNotNull() & F.col("url").isNotNull()).distinct()

    kinds = [("country", events, "SOURCEURL", F.array("Actor1CountryCode", "Actor2CountryCode")),
             ("category", events, "SOURCEURL", F.array("EventRootCode")),
             ("theme", gkg, "V2DOCUMENTIDENTIFIER", F.filter(F.split("V1THEMES", ";"), lambda t: t != "")),
             ("word", news, "SOURCEURL", kept_feed_tokens("NewsText"))]
    counts = reduce(DataFrame.unionByName, [found(*kind).groupBy("kind", "item", "day").agg(F.count(F.lit(1)).alias("articles")) for kind in kinds])
    starts = reduce(DataFrame.unionByName, [table.select(day).agg(F.min("day").alias("start")).select(F.lit(kind).alias("kind"), "start")
                                            for kind, table, _, _ in kinds])
    week = Window.partitionBy("kind", "item").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    usual = F.coalesce(F.sum("articles").over(week) / 7, F.lit(0.0))
    # One row per kind is broadcast.
    return (counts.withColumn("usual", usual).join(F.broadcast(starts), "kind").where(F.col("day") >= F.date_add("start", 7))
            .select("kind", "item", "day", "articles", "usual",
                    ((F.col("articles") >= least) & (F.col("articles") >= times * F.col("usual"))).alias("surge")))
