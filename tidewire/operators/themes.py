"""Themes of the knowledge-graph records per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def theme_trends(gkg: DataFrame) -> DataFrame:
    """Documents, share of the day's documents and mean tone per day and theme.

    Every record is a document; one without a valid day is left out.  A theme
    named twice in a document counts once.  A document whose tone is not a
    decimal number takes no part in the mean.
    """
    day = F.substring("V2_1DATE", 1, 8)
    tone = F.regexp_replace(F.split("V1_5TONE", ",")[0], r"^\s+|\s+$", "")
    docs = gkg.select(
        F.when(day.rlike("^[0-9]{8}$"), F.try_to_date(day, "yyyyMMdd")).alias("day"),
        F.when(tone.rlike(_DECIMAL), tone.try_cast("double")).alias("tone"),
        F.array_distinct(F.filter(F.split("V1THEMES", ";"), lambda t: t != "")).alias("themes"),
    ).where(F.col("day").isNotNull())
    days = docs.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    themes = (docs.select("day", "tone", F.explode("themes").alias("theme")).groupBy("day", "theme")
              .agg(F.count(F.lit(1)).alias("documents"), F.avg("tone").alias("tone")))
    return themes.join(days, "day").select("day", "theme", "documents", (F.col("documents") / F.col("_all")).alias("share"), "tone")
