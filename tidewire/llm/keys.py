"""Row numbers for tables whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import stored


def with_row_numbers(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "row") -> DataFrame:
    """``docs`` with a number that tells rows apart and follows the order of ``key``.

    That is the key itself where it is a whole number that no two rows share
    and none lacks.  Otherwise all rows are numbered, those without a key last,
    and the numbered table is stored so that the numbers hold.
    """
    whole = docs.schema[key].dataType.typeName() in ("long", "integer", "short", "byte")
    rows, keys = docs.agg(F.count("*"), F.count_distinct(key)).first() if whole else (1, 0)
    if rows == keys:
        return docs.withColumn(into, F.col(key).cast("long"))
    ordered = docs.orderBy(F.col(key).asc_nulls_last(), F.xxhash64(text))
    return stored(ordered.withColumn(into, F.monotonically_increasing_id()), "numbered")
