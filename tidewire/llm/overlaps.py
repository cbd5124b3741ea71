"""Removing long byte strings that occur more than once in a corpus.

Texts are cut into segments around anchors: the smallest hash among the short
grams of each window names it, and consecutive windows with one name form a
segment.  Equal windows have equal names, so only segments that share an
anchor can repeat each other; equal segments count as one from there on.

The segments of a set of anchors are searched together.  Their suffixes are
sorted, and intervals of the Burrows-Wheeler transform are extended backwards,
breadth first.  That finds the places where neighbouring suffixes share 8 bytes,
then 9, and so on; the search ends at the length asked for.  Suffixes that are
still together then start repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.components import stored
from tidewire.llm.keys import with_row_numbers
from tidewire.llm.words import byte_values, mix, slices, span_hashes, text_bytes

GRAM = 24
# A byte that UTF-8 never has, between segments.
BREAK = 0xFF
SEED = 8
SEARCH_BYTES = 4 << 20
# Anchors with more different segments than this have their windows compared by hash.
GROUP_SEGMENTS = 4_000


def eight_bytes(data: np.ndarray, order: str) -> np.ndarray:
    """The integer formed by the eight bytes from each place on."""
    return np.ndarray(len(data) - 7, dtype=f"{order}u8", buffer=data, strides=(1,)).astype(np.uint64)


def sliding(values: np.ndarray, span: int, pick: np.ufunc, least: int) -> np.ndarray:
    """``pick``, a minimum or maximum, over every ``span`` values in a row; ``least`` never wins.

    The pick of any stretch is that of the end of one block and the beginning of the next.
    """
    blocks = np.full((len(values) // span + 2) * span, least, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, span)
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    found = len(values) - span + 1
    return pick(behind[:found], ahead[span - 1:span - 1 + found])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on."""
    eight = eight_bytes(np.ascontiguousarray(data), "<")
    n = len(data) - GRAM + 1
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:n + 8] * np.uint64(0xC2B2AE3D27D4EB4F) + (eight[16:n + 16] ^ (eight[8:n + 8] >> np.uint64(7))))


def cut_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, anchors, again)`` of the segments of all texts; texts shorter than a window have none.

    ``again`` tells whether a segment holds its anchor more than once, as only such a segment can repeat itself.
    """
    if len(data) < length:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
    grams, span = gram_hashes(data), length - GRAM + 1
    names = sliding(grams, span, np.minimum, np.iinfo(np.uint64).max)
    valid = np.zeros(len(names) + 1, dtype=np.int32)
    long = np.diff(offsets) >= length
    valid[offsets[:-1][long]] += 1
    valid[offsets[1:][long] - length + 1] -= 1
    valid = np.cumsum(valid[:-1]) > 0
    first = valid.copy()
    first[1:] &= (names[1:] != names[:-1]) | ~valid[:-1]
    first[offsets[:-1][long]] = True
    begins = np.flatnonzero(first)
    # Periodic texts have one name over long stretches, which are cut evenly.
    at = np.arange(len(names)) - np.repeat(np.append(0, begins), np.diff(np.append(np.append(0, begins), len(names))))
    first |= valid & (at % length == 0)
    begins = np.flatnonzero(first)
    last = valid.copy()
    last[:-1] &= first[1:] | ~valid[1:]
    ends, anchors = np.flatnonzero(last) + length, names[begins]

    # A gram names some window if it is the largest name among those of the windows that hold it.
    around = np.zeros(span - 1, dtype=np.uint64)
    naming = np.flatnonzero(sliding(np.concatenate([around, names, around]), span, np.maximum, 0) == grams)
    low, high = np.searchsorted(naming, begins), np.searchsorted(naming, ends - GRAM, side="right")
    of = np.repeat(np.arange(len(begins)), high - low)
    held = naming[np.arange(len(of)) + (low - np.cumsum(high - low) + high - low)[of]]
    return begins, ends, anchors, np.bincount(of[grams[held] == anchors[of]], minlength=len(begins)) > 1


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, by ``depth`` bytes at least, and how many of the
    first eight bytes each shares with the one before."""
    n = len(data)
    keys = eight_bytes(np.append(data, np.full(8, BREAK, dtype=np.uint8)), ">")[:n]
    order = np.argsort(keys)
    keys = keys[order]
    differ = np.append(np.uint64(1 << 63), keys[1:] ^ keys[:-1])
    shared = np.full(n, 8, dtype=np.int8)
    for size in range(7, -1, -1):
        shared[differ >> np.uint64(8 * (7 - size)) > 0] = size
    head = differ > 0
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = n
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    done = 8
    while done < depth:
        tied = np.flatnonzero(~(head & np.append(head[1:], True)))
        if not len(tied):
            break
        places = order[tied]
        keys = rank[places] << 32 | rank[np.minimum(places + done, n)]
        again = np.argsort(keys)
        order[tied], keys = places[again], keys[again]
        fresh = np.append(True, keys[1:] != keys[:-1])
        head[tied] = fresh
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, tied, 0))
        done *= 2
    return order, shared


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start elsewhere in ``data``.

    Only holds for places whose string has no ``BREAK``.
    """
    n = len(data)
    order, shared = sort_suffixes(data, length)
    before = data[order - 1]
    by_symbol = np.argsort(before, kind="stable").astype(np.int32)
    step = np.empty(n, dtype=np.int32)
    step[by_symbol] = np.arange(n, dtype=np.int32)
    same = before[by_symbol][1:] == before[by_symbol][:-1]
    following, previous = np.full(n, n, dtype=np.int32), np.full(n, -1, dtype=np.int32)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    extends = before != BREAK

    parted = np.append(shared < SEED, True)
    cuts = np.flatnonzero(parted)
    new = np.append(shared == SEED - 1, False)[cuts[1:]]
    low, high = cuts[:-1][new], cuts[1:][new] - 1
    for _ in range(SEED, length):
        if not len(low):
            break
        sizes = high - low + 1
        of = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(of)) + (low - np.cumsum(sizes) + sizes)[of]
        usable = extends[at]
        at, of = at[usable], of[usable]
        low = np.sort(step[at[previous[at] < low[of]]])
        high = np.sort(step[at[following[at] > high[of]]])
        new = ~parted[high + 1]
        low, high = low[new], high[new]
        parted[high + 1] = True
    out = np.empty(n, dtype=bool)
    out[order] = ~(parted[:-1] & parted[1:])
    return out


def segment_table(rows: DataFrame, length: int) -> DataFrame:
    """``(row, begin, size, again, anchor, mark)`` of every segment; equal segments have equal marks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column(1))
                starts, ends, anchors, again = cut_segments(data, offsets, length)
                of = np.searchsorted(offsets, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), pa.array(starts - offsets[of]), pa.array((ends - starts).astype(np.int32)), pa.array(again),
                     pa.array(anchors.view(np.int64)), pa.array(span_hashes(data, starts, ends, byte_values(False)).view(np.int64))],
                    names=["row", "begin", "size", "again", "anchor", "mark"])

    return rows.mapInArrow(cut, "row long, begin long, size int, again boolean, anchor long, mark long")


def searched(segments: DataFrame, length: int) -> DataFrame:
    """``(anchor, mark, low, high)``: the windows from ``low`` to ``high`` of a segment that other segments of its anchor have too.

    ``segments`` holds all of an anchor's rows in one task, one after the other.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            parts = table["bytes"].to_pylist()
            sizes = np.array([len(x) + 1 for x in parts])
            data = np.frombuffer(bytes([BREAK]).join([*parts, b""]), dtype=np.uint8)
            ends = np.cumsum(sizes)
            whole = np.arange(len(data)) < np.repeat(ends - length, sizes)
            again = np.append(False, repeated_starts(data, length) & whole)
            low, high = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again & ~np.append(again[1:], False))
            of = np.searchsorted(ends, low, side="right")
            begins = (ends - sizes)[of]
            return pa.RecordBatch.from_arrays([*(table[c].combine_chunks().take(pa.array(of)) for c in ("anchor", "mark")),
                                               pa.array(low - begins), pa.array(high - 1 - begins)], names=["anchor", "mark", "low", "high"])

        held, size, last = [], 0, None
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            at = 0
            for to in [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]:
                if size > SEARCH_BYTES and anchors[at] != last:
                    yield found(held)
                    held, size = [], 0
                held.append(batch.slice(at, to - at))
                size += held[-1].column(2).nbytes
                at, last = to, anchors[to - 1]
        if held:
            yield found(held)

    return segments.select("anchor", "mark", "bytes").mapInArrow(search, "anchor long, mark long, low long, high long")


def compared_windows(segments: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many segments for one task: every window's hash is looked up among those of all tasks."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bytes"):
                held = part.column(2).to_pylist()
                data, sizes = np.frombuffer(b"".join(held), dtype=np.uint8), np.array([len(x) for x in held])
                offsets, many = np.cumsum(sizes) - sizes, sizes - length + 1
                of = np.repeat(np.arange(len(many)), many)
                low = np.arange(len(of)) - (np.cumsum(many) - many)[of]
                starts = offsets[of] + low
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(of)) for c in (0, 1)), pa.array(low),
                                                  pa.array(span_hashes(data, starts, starts + length, byte_values(False)).view(np.int64))],
                                                 names=["anchor", "mark", "low", "window"])

    windows = stored(segments.select("anchor", "mark", "bytes").mapInArrow(name, "anchor long, mark long, low long, window long"), "windows")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(again, "window", "left_semi").select("anchor", "mark", "low", F.col("low").alias("high"))


def repeated_spans(rows: DataFrame, length: int, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """``(row, spans)``: where the bytes of each row are covered by a string of ``length`` bytes that also starts elsewhere.

    ``rows`` has a ``row`` number and ``text``.
    """
    segments = stored(segment_table(rows, length), "segments")
    distinct = segments.groupBy("anchor", "mark").agg(F.count("*").alias("copies"), F.min(F.struct("row", "begin", "size", "again")).alias("one"))
    distinct = stored(distinct, "distinct-segments")
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("marks"), F.bool_or("one.again").alias("again")).where("marks > 1 or again").drop("again")
    wanted = distinct.join(shared, "anchor").select("anchor", "mark", "marks", "one.*")
    # Binary values take no part in string functions, so places are counted in bytes.
    texts = rows.select("row", F.col("text").cast("binary").alias("whole")).join(wanted, "row")
    texts = stored(texts.select("anchor", "mark", "marks", F.expr("substring(whole, cast(begin + 1 as int), size)").alias("bytes")), "segment-texts")
    few = texts.where(F.col("marks") <= group_segments).repartition("anchor").sortWithinPartitions("anchor")
    found = searched(few, length).unionByName(compared_windows(texts.where(F.col("marks") > group_segments), length))
    alone = distinct.where("copies > 1").select("anchor", "mark", F.lit(0).cast("long").alias("low"), (F.col("one.size") - length).cast("long").alias("high"))
    placed = segments.join(found.unionByName(alone), ["anchor", "mark"])
    return placed.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("high") + length).alias("high"))).alias("spans"))


def without_overlaps(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Texts are taken as UTF-8 bytes.  A byte is removed if it lies in a string of
    ``length`` bytes that also starts at another place, be it in the same text;
    strings are judged on the texts as they came and never reach across texts.  ``kept``
    holds the other bytes, which need not be valid UTF-8; ``n_spans``
    counts the runs taken out.  A null text is empty, and shorter ones than ``length``
    stay whole.  Rows may share a key or have none: each is a text of its own.
    """
    if length < GRAM:
        raise ValueError(f"strings of {GRAM} bytes or more can be searched")
    numbered = with_row_numbers(docs.select(key, text), key, text, "_row")
    rows = numbered.select(F.col("_row").alias("row"), F.col(text).alias("text"))
    found = repeated_spans(rows, length, group_segments).withColumnRenamed("row", "_row")
    joined = numbered.join(found, "_row", "left").select(key, F.col(text).alias("_text"), "spans")
    schema = T.StructType([docs.schema[key], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                data, offsets = text_bytes(part.column(1))
                spans = part.column(2)
                places = spans.flatten()
                base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, base + places.field(0).to_numpy(), 1)
                np.add.at(change, base + places.field(1).to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                begins = offsets[:-1][offsets[:-1] < len(data)]
                first[begins] = gone[begins]
                total, runs = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(first))
                ends = offsets - total[offsets]
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])),
                                                  pa.array(np.diff(runs[offsets])), kept], names=schema.names)

    return joined.mapInArrow(remove, schema)
