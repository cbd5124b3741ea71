"""Exact nearest vectors by histogram selection.

Vectors are compared by integer inner product.  Every round scores all
vectors against a block of queries and counts the scores of each query in a
histogram over the range that still holds its k-th best score; the next round
refines the one bin that does.  Once the scores from there up are few, they
are selected in a last pass and ties are broken by the smaller id.

What is sent to tasks and back is bounded by the block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewire.llm.components import stored

QUERIES_AT_ONCE = 4096
BINS = 1024
CELLS = 2 << 20


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``(id, v)`` with ``v`` the floor of each component times ``scale``.

    Rows without an id or vector, or with a null or non-finite component, are left out.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return df.where(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), whole.alias("v"))


class Block:
    """Queries scored together, and the lowest score each still has to look at."""

    def __init__(self, rows: list):
        self.ids = np.array([r.id for r in rows], dtype=np.int64)
        self.sizes = np.array([len(r.v) for r in rows])
        self.by_size = {int(n): np.array([r.v for r in rows if len(r.v) == n], dtype=float) for n in np.unique(self.sizes)}
        self.low = np.full(len(rows), -np.inf)
        self.width = np.ones(len(rows))
        self.above = np.zeros(len(rows), dtype=np.int64)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(query rows, candidate ids, scores)`` of parts of the input.

        Vectors meet only queries of their length; a query's own id scores minus infinity.
        """
        for batch in batches:
            names, column = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            for n, wanted in self.by_size.items():
                which, found = np.flatnonzero(self.sizes == n), np.flatnonzero(sizes == n)
                step = max(1, CELLS // len(which))
                for at in range(0, len(found), step):
                    rows = found[at:at + step]
                    made = wanted @ flat[begins[rows][:, None] + np.arange(n)].T
                    own = np.minimum(np.searchsorted(self.ids[which], names[rows]), len(which) - 1)
                    same = self.ids[which][own] == names[rows]
                    made[own[same], np.flatnonzero(same)] = -np.inf
                    yield which, names[rows], made


def _count(vectors: DataFrame, block: Block, k: int) -> DataFrame:
    """``(row, bin, n)``: scores per query and bin, from each task only down to its own k-th best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(block.ids), BINS + 1), dtype=np.int64)  # the last counts all scores above the range
        for which, _, made in block.scores(batches):
            made -= block.low[which, None]
            made /= block.width[which, None]
            row, column = np.nonzero(made >= 0)
            cells = which[row] * (BINS + 1) + np.minimum(made[row, column], BINS).astype(np.int64)
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, column = np.nonzero((counts > 0) & (better < k))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(counts[row, column])], names=["row", "bin", "n"])

    return vectors.mapInArrow(run, "row long, bin long, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))


def _select(vectors: DataFrame, block: Block, k: int) -> DataFrame:
    """``(query_id, id, score)`` from each task: its k best at or above each query's lowest score."""
    def best(found: pd.DataFrame) -> pd.DataFrame:
        return found.sort_values(["row", "score", "id"], ascending=[True, False, True]).groupby("row").head(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new, size = pd.DataFrame({"row": [], "id": [], "score": []}, dtype="int64").astype({"score": float}), [], 0
        for which, names, made in block.scores(batches):
            row, column = np.nonzero((made >= block.low[which, None]) & (made > -np.inf))
            new.append(pd.DataFrame({"row": which[row], "id": names[column], "score": made[row, column]}))
            size += len(row)
            if size > CELLS:
                kept, new, size = best(pd.concat([kept, *new])), [], 0
        kept = best(pd.concat([kept, *new]))
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[kept["row"].to_numpy()]), pa.array(kept["id"].to_numpy()),
                                          pa.array(kept["score"].to_numpy())], names=["query_id", "id", "score"])

    return vectors.mapInArrow(run, "query_id long, id long, score double")


def _narrow(block: Block, vectors: DataFrame, reach: float, k: int) -> None:
    """Raise each query's lowest score until few candidates beyond ``k`` are left.

    ``reach`` bounds the length of any vector, so no score lies outside the
    first histogram.
    """
    lengths = np.zeros(len(block.ids))
    for n, wanted in block.by_size.items():
        lengths[block.sizes == n] = np.sqrt((wanted ** 2).sum(axis=1))
    bound = np.floor(lengths * reach) + 1
    block.low, block.width = -bound, 2.0 ** np.ceil(np.log2(np.maximum(2 * (bound + 1) / BINS, 1)))
    from_best = F.sum("n").over(W.partitionBy("row").orderBy(F.desc("bin")))
    while True:
        found = (_count(vectors, block, k).withColumn("total", from_best)
                 .where((F.col("total") >= k) & (F.col("total") - F.col("n") < k)).toPandas())
        low, many = np.full(len(block.ids), -np.inf), np.zeros(len(block.ids))
        row = found["row"].to_numpy()
        low[row] = block.low[row] + found["bin"].to_numpy() * block.width[row]
        many[row] = found["total"]
        more = (many > 4 * k) & (block.width > 1)
        if not more.any():
            block.low = low
            return
        block.low = np.where(np.isfinite(low), low, block.low)
        block.width = np.where(np.isfinite(low), np.maximum(block.width / BINS, 1), block.width)


def top_scores(df: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
               scale: int = 64) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` best rows for every row that ``is_query`` selects.

    A score is the inner product of the vectors' components times ``scale``,
    rounded down.  Rows with the query's id or with vectors of another length
    are no candidates; equal scores rank by the smaller id.  An id that stands
    on several rows searches with its smallest vector, and each of its rows is
    a candidate.  Scores are exact up to 2^53.
    """
    vectors = stored(integer_vectors(df, key, vector, scale), "vectors")
    queries = integer_vectors(df.where(is_query), key, vector, scale).groupBy("id").agg(F.min("v").alias("v"))
    reach = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0.0
    parts, last = [], None
    while True:
        left = queries if last is None else queries.where(F.col("id") > last)
        rows = left.orderBy("id").limit(QUERIES_AT_ONCE).collect()
        if not rows:
            break
        block, last = Block(rows), rows[-1].id
        _narrow(block, vectors, reach ** 0.5, k)
        parts.append(stored(_select(vectors, block, k), "best"))
    if not parts:
        parts = [vectors.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)]
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), F.col("score").cast("long").alias("score")))
