"""Removing long passages that already stand in an earlier document.

Every window of consecutive words is compared with the windows of all other
documents.  Recompression keeps this cheap: in each of a few levels, runs of
equal symbols and then pairs of neighbours are replaced by one symbol.  Names
are hashes of what they stand for and pairs are chosen by the symbols alone,
so equal passages get equal symbols everywhere but near their ends.

A first pass over the texts finds the high-level symbols that occur more than
once.  A window can only be repeated if all symbols well inside it are among
them.  In a second pass only such windows are compared, by a hash of all their
words.  The set of repeated symbols is sent to the tasks as a bit map of fixed
size; when it fills up, more windows are compared, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.chunks import ragged_take
from tidewire.llm.words import deal, find_words, mix, slices, span_hashes

LEVELS = 5
BUCKET_BITS = 10
MAP_BITS = 27
HELD_ENTRIES = 4 << 20


def recompress(words: np.ndarray, rows: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, first, last)`` after some levels of naming runs and pairs.

    Any passage that starts at word ``i`` and ends before word ``j`` has the
    same symbols ``first[i]`` to ``last[j]`` (exclusive) wherever it stands.
    The outermost symbols at either end are left out, as they may have merged
    with what stands around the passage.
    """
    symbols, n = words, len(words)
    first, last = np.arange(n + 1), np.arange(n + 1)
    for level in range(levels):
        joined = np.append(False, (symbols[1:] == symbols[:-1]) & (rows[1:] == rows[:-1]))[:len(symbols)]
        heads = np.flatnonzero(~joined)
        run = np.append(np.cumsum(~joined) - 1, len(heads))
        length = np.diff(np.append(heads, len(symbols))).astype(np.uint64)
        symbols, rows = symbols[heads], rows[heads]
        symbols = np.where(length > 1, mix(symbols + length * np.uint64(0x9E3779B97F4A7C15)), symbols)
        first = np.minimum(run[first] + 1, len(heads))
        last = run[np.maximum(last - 1, 0)]

        right = (mix(symbols ^ np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        taken = np.append(False, right[1:] & ~right[:-1] & (rows[1:] == rows[:-1]))[:len(symbols)]
        heads = np.flatnonzero(~taken)
        place = np.append(np.cumsum(~taken) - 1, len(heads))
        pairs = np.append(taken[1:], False)[:len(symbols)][heads]
        after = symbols[np.minimum(heads + 1, len(symbols) - 1)]
        first = place[np.minimum(first + np.append(right, False)[first], len(symbols))]
        ends_right = right[np.maximum(last - 1, 0)]
        last = np.where(last > 0, place[np.maximum(last - 1, 0)] + ends_right, 0)
        symbols, rows = np.where(pairs, mix(symbols[heads] * np.uint64(3) + after), symbols[heads]), rows[heads]
    return symbols, first, last


def _long_texts(part: pa.RecordBatch, text: str, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Word hashes, rows and places in the row, of texts with at least one window."""
    found = find_words(part.column(part.schema.get_field_index(text)))
    rows = found.row_of_words()
    enough = (np.diff(found.first) >= window)[rows]
    if not enough.any():
        return None
    return found.hashes()[enough], rows[enough], (np.arange(len(rows)) - found.first[rows])[enough]


def repeated_symbols(docs: DataFrame, text: str, window: int, levels: int) -> np.ndarray:
    """Bit map of the symbols that occur at least twice in all texts."""
    inner = MAP_BITS - BUCKET_BITS

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list[np.ndarray]) -> pa.RecordBatch:
            symbols, many = np.unique(np.concatenate(found), return_counts=True)
            symbols = np.repeat(symbols, np.minimum(many, 2))
            cuts = np.searchsorted(symbols >> np.uint64(32), np.arange((1 << BUCKET_BITS) + 1))
            low = symbols.astype("<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array(range(1 << BUCKET_BITS), type=pa.int32()), pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                names=["bucket", "symbols"])

        found, size = [], 0
        for batch in batches:
            for part in slices(batch, text):
                if (long := _long_texts(part, text, window)) is None:
                    continue
                symbols = np.unique(recompress(*long[:2], levels)[0] >> np.uint64(32 - BUCKET_BITS), return_counts=True)
                found.append(np.repeat(symbols[0], np.minimum(symbols[1], 2)))
                size += len(found[-1])
                if size > HELD_ENTRIES:
                    yield packed(found)
                    found, size = [], 0
        if found:
            yield packed(found)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, symbols in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(bucket, []).append(symbols.as_buffer())
        for bucket, parts in held.items():
            symbols = np.sort(np.concatenate([np.frombuffer(p, dtype="<u4") for p in parts]))
            bits = np.zeros(1 << inner, dtype=bool)
            bits[symbols[1:][symbols[1:] == symbols[:-1]] >> np.uint32(32 - inner)] = True
            yield pa.RecordBatch.from_arrays([pa.array([bucket], type=pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["bucket", "bits"])

    named = docs.select(text).mapInArrow(name, "bucket int, symbols binary")
    out = np.zeros((1 << BUCKET_BITS, (1 << inner) // 8), dtype=np.uint8)
    for row in named.repartition("bucket").mapInArrow(mark, "bucket int, bits binary").toLocalIterator():
        out[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.reshape(-1)


def repeated_windows(docs: DataFrame, key: str, text: str, window: int, levels: int = LEVELS) -> DataFrame:
    """``(key, at)``: packed word positions of windows that also start in a document with a smaller key."""
    spark = docs.sparkSession
    seen = spark.sparkContext.broadcast(repeated_symbols(docs, text, window, levels))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    schema = "bucket int, hashes binary, keys binary, many binary, at binary"

    def rows_of(bucket: np.ndarray, hashes: np.ndarray | None, keys: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        """One row per bucket; keys are stored once for all their entries."""
        for b, rows in deal(bucket.astype(np.int64), buckets):
            names, many = np.unique(keys[rows], return_counts=True)
            rows = rows[np.argsort(keys[rows], kind="stable")]
            yield (b, b"" if hashes is None else hashes[rows].tobytes(), names.tobytes(), many.astype("<u4").tobytes(), at[rows].astype("<u4").tobytes())

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=["bucket", "hashes", "keys", "many", "at"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in zip(*batch.columns[1:]):
                hashes, names, many, at = (np.frombuffer(x.as_buffer(), dtype=t) for x, t in zip(row, ("<u8", "<i8", "<u4", "<u4")))
                yield hashes, np.repeat(names, many), at

    def home(keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)) % np.uint64(buckets)

    def earlier(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which entries have a hash that a smaller key has too."""
        order = np.lexsort((keys, hashes))
        fresh = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
        least = keys[order][np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        out = np.empty(len(order), dtype=bool)
        out[order] = keys[order] > least
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen.value

        def packed(found: list[tuple]) -> pa.RecordBatch:
            hashes, keys, at = (np.concatenate(x) for x in zip(*found))
            known = earlier(hashes, keys)
            return table([*rows_of(home(keys[known]), None, keys[known], at[known]),
                          *rows_of(hashes[~known] % np.uint64(buckets), hashes[~known], keys[~known], at[~known])])

        found, size = [], 0
        for batch in batches:
            for part in slices(batch, text):
                if (long := _long_texts(part, text, window)) is None:
                    continue
                words, rows, place = long
                symbols, first, last = recompress(words, rows, levels)
                index = symbols >> np.uint64(64 - MAP_BITS)
                once = (bits[index >> np.uint64(3)] >> (np.uint8(7) - (index & np.uint64(7)).astype(np.uint8))) & 1 == 0
                unseen = np.append(0, np.cumsum(once))
                begin = np.flatnonzero(rows[:len(rows) - window + 1] == rows[window - 1:])
                a, b = first[begin], last[begin + window]
                begin = begin[(a >= b) | (unseen[np.maximum(b, a)] == unseen[a])]
                keys = part.column(part.schema.get_field_index(key)).to_numpy()[rows[begin]]
                found.append((span_hashes(words, begin, begin + window), keys, place[begin]))
                size += len(begin)
                if size > HELD_ENTRIES:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, sure = [], []
        for hashes, keys, at in entries(batches):
            (asked if len(hashes) else sure).append((hashes, keys, at))
        if asked:
            hashes, keys, at = (np.concatenate(x) for x in zip(*asked))
            again = earlier(hashes, keys)
            sure.append((hashes[:0], keys[again], at[again]))
        if sure:
            _, keys, at = (np.concatenate(x) for x in zip(*sure))
            if len(keys):
                yield table(list(rows_of(home(keys), None, keys, at)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(entries(batches))
        if not found:
            return
        _, keys, at = (np.concatenate(x) for x in zip(*found))
        at = at[np.argsort(keys, kind="stable")]
        names, many = np.unique(keys, return_counts=True)
        ends = np.append(0, np.cumsum(many))
        for i in range(0, len(names), 10_000):
            to = min(i + 10_000, len(names))
            spans = pa.array([at[a:b].tobytes() for a, b in zip(ends[i:to], ends[i + 1:to + 1])], type=pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(names[i:to]), spans], names=["key", "at"])

    compared = docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(compare, schema)
    resolved = compared.repartition(buckets, "bucket").mapInArrow(resolve, schema)
    return resolved.repartition(buckets, "bucket").mapInArrow(gather, "key long, at binary")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                    carry: list[str] | None = None, tidy: bool = True) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space.  A word is removed if it
    lies in a window of ``window`` words that also starts in a document with a
    smaller key; windows are judged on the texts as they came.  The words kept
    are joined by single spaces; unless ``tidy``, texts that lose no word stay
    as they came.  A null text becomes empty.  Rows without a key are left out;
    rows that share a key should share their text too.
    """
    docs = docs.where(F.col(key).isNotNull())
    kept = [c for c in (docs.columns if carry is None else carry) if c not in (text, "n_words", "n_removed")]
    found = repeated_windows(docs, key, text, window).toDF("_key", "_at")
    joined = docs.select(*dict.fromkeys([*kept, text, key])).join(found, F.col(key) == F.col("_key"), "left")
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = find_words(part.column(part.schema.get_field_index(text)))
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                for row, at in enumerate(part.column(part.schema.get_field_index("_at"))):
                    if at.is_valid:
                        begin = np.frombuffer(at.as_buffer(), dtype="<u4") + words.first[row]
                        begin = begin[begin + window <= words.first[row + 1]]
                        edges[begin] += 1
                        edges[begin + window] -= 1
                stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                first = np.searchsorted(stay, words.first)
                sizes = words.ends[stay] - words.starts[stay] + 1
                last = first[1:][first[1:] > first[:-1]] - 1
                sizes[last] -= 1
                ends = np.append(0, np.cumsum(sizes))
                out = ragged_take(np.append(words.data, np.uint8(32)), words.starts[stay], sizes)
                between = np.ones(len(stay), dtype=bool)
                between[last] = False
                out[ends[1:][between] - 1] = 32
                texts = pa.Array.from_buffers(pa.string(), part.num_rows, [None, pa.py_buffer(ends[first].astype(np.int32)), pa.py_buffer(out)])
                total = np.diff(words.first)
                if not tidy:
                    whole = pc.fill_null(part.column(part.schema.get_field_index(text)), "").cast(pa.string())
                    texts = pc.if_else(pa.array(total == np.diff(first)), whole, texts)
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in kept), texts,
                                                  pa.array(total), pa.array(total - np.diff(first))], names=schema.names)

    return joined.select(*dict.fromkeys([*kept, text, "_at"])).mapInArrow(run, schema)
