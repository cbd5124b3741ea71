"""Reading the landed feed tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "feed_events", "feed_mentions", "feed_gkg", "feed_news", "fetched_pages",
    "feed_manifest", "event_categories", "event_subcategories",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table by name below ``base``."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names=FEED_TABLES) -> None:
    """Temp views under the table names, for SQL access."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
