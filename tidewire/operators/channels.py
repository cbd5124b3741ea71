"""Source statistics: mentions per source name and the top sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def source_totals(mentions: DataFrame) -> DataFrame:
    """``(mention_source_name, total, n_rows)`` per exact source name.

    Null names form one group; ``total`` counts named rows only, so that group
    reports 0, while ``n_rows`` counts every row.
    """
    return (mentions.groupBy(F.col("MentionSourceName").alias("mention_source_name"))
            .agg(F.count("MentionSourceName").alias("total"),
                 F.count(F.lit(1)).alias("n_rows")))


def top_sources(totals: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, mention_source_name, total)`` of the ``k`` sources with most rows.

    Ranked by row count, ties by name with the null name last; the reported
    total stays the named-row count.
    """
    order = [F.desc("n_rows"), F.asc_nulls_last("mention_source_name")]
    top = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit has already gathered.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "mention_source_name", "total")


def top_sources_served(ranked: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` ranks of ``top_sources``."""
    return ranked.where(F.col("rank") <= k)
