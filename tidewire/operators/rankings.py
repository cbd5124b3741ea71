"""Full rankings: every row of a count table, largest count first.

A global sort is range-partitioned by Spark, so a full ranking of millions
of words stays distributed; ties are broken by the key so the order is
deterministic.  Top-k reports use ``orderBy`` next to ``limit`` instead,
which Spark plans as a per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import checkpoint_dir


def full_ranking(counts: DataFrame, count_col: str, key_col: str) -> DataFrame:
    """All rows ordered by ``count_col`` descending, then ``key_col`` ascending (nulls last)."""
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key_col))


def with_positions(rows: DataFrame, within: str, order: list[Column], into: str = "position") -> DataFrame:
    """``rows`` numbered 1, 2, 3 and so on in ``order``, separately for each ``within``.

    A window over a whole ranking would sort it in one task.  Here the rows are
    sorted across tasks and stored, numbered inside their task, and each task's
    numbers are moved up by the rows of the tasks before it: one row per task
    and ranking.
    """
    checkpoint_dir(rows.sparkSession)
    # The generated id holds the task's number in its upper bits and counts rows in the lower 33.
    numbered = (rows.orderBy(within, *order).withColumn("_at", F.monotonically_increasing_id())
                .withColumn("_task", F.shiftright("_at", 33)).checkpoint(eager=True))
    sizes = numbered.groupBy(within, "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy(within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(within, "_task", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (numbered.join(F.broadcast(starts), [within, "_task"])
            .withColumn(into, F.col("_at") - F.col("_first") + F.col("_before") + 1)
            .drop("_at", "_task", "_first", "_before"))
