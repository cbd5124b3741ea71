"""Packing tokenized documents into training sequences.

Which lengths share a sequence is planned on the histogram of lengths, which
has at most one entry for each length up to the capacity.  The longest length
left opens a sequence; a single length, a pair or a triple that fills the gap
exactly closes it, and where none is left the largest length that fits goes in
first.  Each such recipe is used as often as its lengths are available.  The
rows are then numbered within their length and find their places in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.chunks import TABLE_BYTES, byte_pair_encoder, chunk_ids
from tidewire.llm.rows import with_computed

ROWS_PER_COUNTER = 50_000


def with_token_ids(docs: DataFrame, ranks_file: str, end_id: int, special: dict[str, int] | None = None,
                   text: str = "text", into: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with each text's token ids and ``end_id``, as little-endian 32-bit integers."""
    def start() -> Callable:
        encode = byte_pair_encoder(ranks_file, special=special)

        def compute(column: pa.Array) -> list[pa.Array]:
            ids, offsets = chunk_ids(column, encode, own_space=True)
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            offsets = (4 * (offsets + np.arange(len(offsets)))).astype(np.int32)
            return [pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])]
        return compute

    return with_computed(docs, text, [T.StructField(into, T.BinaryType())], start, carry, TABLE_BYTES)


def cut_pieces(docs: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``piece``, ``start``, ``length`` and its ``ids``.

    Only longer documents are cut.  Their first piece takes the remainder, so
    all others are full.
    """
    total = (F.length(ids) / 4).cast("long")
    pieces = F.greatest(F.ceil(total / capacity), F.lit(1)).cast("int")
    rest = total - (pieces - 1) * capacity
    cut = docs.select("*", rest.alias("_rest"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_rest") + (F.col("piece") - 1) * capacity).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_rest")).otherwise(F.lit(capacity)).cast("long")
    return (cut.withColumns({"start": start, "length": length})
            .withColumn(ids, F.substring(ids, (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int")))
            .drop("_rest"))


def _exact(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, the largest first."""
    if left[gap] > 0:
        return [gap]
    there = np.flatnonzero(left[:gap] > 0)
    pairs = there[2 * there >= gap]
    pairs = pairs[(left[gap - pairs] > 0) & ((2 * pairs != gap) | (left[pairs] > 1))]
    if len(pairs):
        return [int(pairs[-1]), gap - int(pairs[-1])]
    for a in there[3 * there >= gap][::-1].tolist():
        rest = gap - a
        b = there[(2 * there >= rest) & (there < rest) & (there <= a)]
        b = b[left[rest - b] > 0]
        for b in b[::-1].tolist():
            if all(left[x] >= n for x, n in Counter((a, b, rest - b)).items()):
                return [a, b, rest - b]
    return None


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths, copies)`` of sequences that use up the histogram.

    Every recipe exhausts one of its lengths, so there are at most as many
    recipes as lengths.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            recipe, left, gap = [longest], counts.copy(), capacity - longest
            left[longest] -= 1
            while gap:
                fill = _exact(left, gap)
                if fill is None:
                    fits = np.flatnonzero(left[:gap] > 0)
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for length in fill:
                    left[length] -= 1
                    gap -= length
                recipe += fill
            uses = Counter(recipe)
            copies = min(int(counts[x]) // n for x, n in uses.items())
            for length, n in uses.items():
                counts[length] -= copies * n
            plan.append((recipe, copies))
    return plan


def plan_places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``, ordered by length and rank.

    The pieces of a length take its places in rank order: the piece ``i`` ranks
    after the first goes ``i`` sequences further.
    """
    places, used, sequence = [], Counter(), 0
    for recipe, copies in plan:
        offset = 0
        for length in recipe:
            places.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def with_rank(df: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """``df`` numbered from 0 within ``group``, without gathering a group in one task.

    Each group is dealt to counters of about ``ROWS_PER_COUNTER`` rows; a
    counter's numbers start after those of the counters before it.
    """
    spread = int(df.count() // ROWS_PER_COUNTER) + 1
    dealt = df.withColumn("_counter", F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int"))
    before = W.partitionBy(group).orderBy("_counter").rowsBetween(W.unboundedPreceding, -1)
    firsts = (dealt.groupBy(group, "_counter").agg(F.count("*").alias("_n"))
              .select(group, "_counter", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(W.partitionBy(group, "_counter").orderBy(*order))
    return dealt.withColumn("_own", own).join(firsts, [group, "_counter"]).withColumn(into, F.col("_before") + F.col("_own") - 1).drop(
        "_counter", "_own", "_before")


def pack(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan finds.

    ``pieces`` is read more than once and should be a stored table; ``order``
    names columns that tell its rows apart.  Lengths are from 1 to ``capacity``.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(plan_places(plan_sequences(histogram, capacity)))
    ranked = with_rank(pieces, length, order, "_rank")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = T.StructType([pieces.schema[c] for c in kept] + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = (table[:, 0] << 40) + table[:, 1]
        for batch in batches:
            lengths, ranks = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in (length, "_rank"))
            at = np.searchsorted(keys, (lengths << 40) + ranks, side="right") - 1
            made = [pa.array(table[at, 2] + ranks - table[at, 1]), pa.array(table[at, 3])]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), *made], names=schema.names)

    return ranked.select(*kept, "_rank").mapInArrow(place, schema)
