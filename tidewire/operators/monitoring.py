"""Health of the feed and of the enrichment: fetch outcomes, late arrivals and gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.times import batch_time, stamp_to_timestamp
from tidewire.schemas import KIND_SUFFIXES


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per host: attempts, distinct URLs, retried URLs and how the attempts ended.

    ``ok`` is a 200 answer with a page, ``client_error`` a 4xx, ``server_error``
    a 5xx, ``no_answer`` an attempt with no status (a timeout or a network
    failure).  One aggregate per URL, then one per host.
    """
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    status = F.col("http_status")
    per_url = (pages.select(host.alias("host"), "url", status.alias("s"), F.col("html"))
               .groupBy("host", "url")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if((F.col("s") == 200) & F.col("html").isNotNull()).alias("ok"),
                    F.count_if(F.col("s").between(400, 499)).alias("c4"),
                    F.count_if(F.col("s").between(500, 599)).alias("c5"),
                    F.count_if(F.col("s").isNull()).alias("na")))
    return (per_url.groupBy("host")
            .agg(F.sum("n").cast("bigint").alias("attempts"),
                 F.count(F.lit(1)).cast("bigint").alias("urls"),
                 F.count_if(F.col("n") > 1).cast("bigint").alias("retried_urls"),
                 F.sum("ok").cast("bigint").alias("ok"),
                 F.sum("c4").cast("bigint").alias("client_error"),
                 F.sum("c5").cast("bigint").alias("server_error"),
                 F.sum("na").cast("bigint").alias("no_answer")))


def mention_delays(mentions: DataFrame) -> DataFrame:
    """How many 15-minute batches after its mention time each mention landed.

    ``delay`` is the whole number of 15-minute steps from the mention time to
    the start of the batch that delivered it; rows whose times cannot be read
    are left out.  The distribution bounds how long incremental jobs must keep
    accepting a batch's late rows.
    """
    mention = stamp_to_timestamp("MentionTimeDate")
    landed = batch_time("batch_id")
    seconds = F.unix_timestamp(landed) - F.unix_timestamp(mention)
    delay = F.floor(seconds / F.lit(900)).cast("int")
    return (mentions.select(delay.alias("delay"))
            .where(F.col("delay").isNotNull())
            .groupBy("delay").agg(F.count(F.lit(1)).alias("mentions")))


def slot_states(selected: DataFrame, landed: dict[str, DataFrame], first: str | None = None, last: str | None = None) -> DataFrame:
    """Every quarter hour of each archive kind from ``first`` to ``last``, whether it is listed and whether it landed.

    ``selected`` holds the manifest's selected files and ``landed`` the landed
    table of each kind.  The range defaults to that of the listed quarter hours.
    """
    slot = F.col("batch_id")
    is_slot = stamp_to_timestamp(slot).isNotNull() & slot.rlike("(00|15|30|45)00$")
    suffixes = F.create_map(*[F.lit(x) for suffix, kind in KIND_SUFFIXES for x in (suffix, kind)])
    listed = (selected.select(slot, suffixes[F.substring("file_name", 15, 100)].alias("kind"))
              .where(is_slot & F.col("kind").isNotNull()).distinct().withColumn("listed", F.lit(True)))
    bound = lambda given, found: F.unix_timestamp(stamp_to_timestamp(F.lit(given) if given else F.col(found)))
    second = F.col("second")
    stamp = F.format_string("%s%02d%02d00", F.date_format(F.date_from_unix_date((second / 86400).cast("int")), "yyyyMMdd"),
                            F.floor(second % 86400 / 3600), F.floor(second % 3600 / 60))
    slots = (listed.agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"))
             .select(F.posexplode(F.sequence(bound(first, "low"), bound(last, "high"), F.lit(900))).alias("at", "second"))
             .select("at", stamp.alias("batch_id"), F.explode(F.array(*[F.lit(kind) for _, kind in KIND_SUFFIXES])).alias("kind")))
    there = reduce(DataFrame.unionByName, [table.select("batch_id").distinct().select("batch_id", F.lit(kind).alias("kind"), F.lit(True).alias("landed"))
                                           for kind, table in landed.items()])
    key = ["kind", "batch_id"]
    return slots.join(listed, key, "left").join(there, key, "left").na.fill(False, ["listed", "landed"])


def feed_gaps(states: DataFrame) -> DataFrame:
    """The longest runs of quarter hours of a kind that never landed, all listed or all unlisted.

    Consecutive slots keep the same distance from their number among the missing ones.
    """
    row = F.row_number().over(Window.partitionBy("kind", "listed").orderBy("at"))
    missing = states.where(~F.col("landed")).withColumn("run", F.col("at") - row)
    return missing.groupBy("kind", "listed", "run").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"), F.count(F.lit(1)).alias("slots"),
    ).select("kind", "first_batch", "last_batch", "listed", "slots")


def missing_lines(selected: DataFrame, states: DataFrame) -> DataFrame:
    """One manifest line, as text, for each listed archive that never landed."""
    suffixes = F.create_map(*[F.lit(x) for suffix, kind in KIND_SUFFIXES for x in (kind, suffix)])
    wanted = states.where(F.col("listed") & ~F.col("landed")).select(F.concat("batch_id", suffixes[F.col("kind")]).alias("file_name"))
    line = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("id", "hash", "url")])
    return selected.join(wanted, "file_name", "left_semi").groupBy("file_name").agg(F.min(line).alias("value")).select("value")
