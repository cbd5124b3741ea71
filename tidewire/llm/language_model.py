"""Scoring texts with a language model of three words.

The model is interpolated modified Kneser-Ney.  Counts of word triples are
discounted, and the mass taken off is spread by a model of pairs, which counts
how many different words a pair follows; that one is spread likewise by a
model of single words.  All lower counts follow from the triples, so texts are
cut into triples once and only these are shuffled, as distinct triples with
their counts and with words as numbers, small ones for frequent words.

Each bucket of counts becomes a file of sorted hashes in the shared folder.
Workers map these files into memory, so a task reads only the pages it needs
and all tasks of a machine share them.

Words are runs of anything but ASCII white space, with A-Z lower-cased; every
text ends with one more token, and starts behind two tokens that are not
counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewire.llm.chunks import TABLE_BYTES
from tidewire.llm.rows import with_computed
from tidewire.llm.words import deal, find_words, mix, slices
from tidewire.session import run_dir

BEGIN, END = np.uint64(1), np.uint64(2)
UNKNOWN = np.uint64((1 << 64) - 1)
HELD_TOKENS = 4 << 20
# Tokens whose triples one task sorts in memory; the number of buckets follows from it.
BUCKET_TOKENS = 8 << 20
FIELDS = ("n_tokens", "n_known", "base_score", "score")
PART = "bucket int, rows long, data binary, kind string, file string, stats array<long>"
PART_TYPES = (pa.int32(), pa.int64(), pa.binary(), pa.string(), pa.string(), pa.list_(pa.int64()))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end token after each text's words, and row offsets."""
    found = find_words(column)
    return np.insert(found.hashes(fold_case=True), found.first[1:], END), found.first + np.arange(found.rows + 1)


def before(words: np.ndarray, first: np.ndarray, begin: np.uint64) -> np.ndarray:
    """The token before each token, or ``begin``."""
    out = np.append(begin, words[:-1])[:len(words)]
    out[first[:-1]] = begin
    return out


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A key for each sequence that continues ``left`` with ``right``."""
    return mix(mix(left + np.uint64(7)) * np.uint64(3) + right)


def sums(key: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row numbers of one row for each distinct key, in key order, and the sums of columns over each."""
    order = np.argsort(key)
    begin = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(key)])
    return order[begin], *(np.add.reduceat(c[order], begin, dtype=np.int64) if len(begin) else c[:0] for c in columns)


def in_bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, in few bytes, which sort faster."""
    return ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def by_size(counts: np.ndarray) -> list[np.ndarray]:
    """Whether each count is 1, 2, or more."""
    return [counts == 1, counts == 2, counts > 2]


def tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


# Files of counts


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Arrays of any lengths as a new Arrow file of one row; returns its name."""
    from uuid import uuid4

    from pyarrow import fs
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid4().hex
    row = pa.RecordBatch.from_arrays([pa.LargeListArray.from_arrays([0, len(a)], pa.array(a)) for a in arrays.values()], names=list(arrays))
    with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, row.schema) as file:
        file.write_batch(row)
    return name


def map_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory.

    A file in a store that cannot be mapped is copied to an unnamed local file
    first, which goes when the task ends.
    """
    from shutil import copyfileobj
    from tempfile import NamedTemporaryFile

    from pyarrow import fs
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        whole = pa.memory_map(f"{path}/{name}")
    else:
        with NamedTemporaryFile() as local, store.open_input_stream(f"{path}/{name}") as remote:
            copyfileobj(remote, local)
            local.flush()
            whole = pa.memory_map(local.name)
    row = pa.ipc.open_file(whole).get_batch(0)
    return {c: row.column(c).values.to_numpy() for c in row.schema.names}


def _sorted_keys(key: np.ndarray, into: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Sorted keys, and their order.

    Of each key the low half is kept; its leading bits name one of the bins,
    of about eight keys each, whose offsets are stored.
    """
    bits = max(len(key) // 8, 1).bit_length() - 1
    bins = (key >> np.uint64(32)) >> np.uint64(32 - bits)
    order = np.argsort(bins << np.uint64(32) | key & np.uint64(0xFFFFFFFF))
    starts = np.append(0, np.cumsum(np.bincount(bins.astype(np.int64), minlength=1 << bits)))
    return {f"{into}_bins": starts.astype("<i8"), f"{into}_keys": key[order].astype("<u4")}, order


def write_counts(folder: str, key: np.ndarray, columns: Sequence[np.ndarray], usual: Sequence[int]) -> str:
    """A table of distinct keys with 64-bit counts.

    Rows that hold just the ``usual`` counts are stored as keys alone.  The
    other counts take one byte each, and those above 254 a list of their own.
    """
    plain = np.all([c == u for c, u in zip(columns, usual)], axis=0) if usual else np.zeros(len(key), dtype=bool)
    out, _ = _sorted_keys(key[plain], "usual")
    keys, order = _sorted_keys(key[~plain], "other")
    out |= keys | {"usual": np.array(usual, dtype="<i8")}
    for i, column in enumerate(columns):
        column = column[~plain][order]
        large = np.flatnonzero(column > 254)
        if len(large) * 8 > len(column):
            out |= {f"{i}": column.astype(np.min_scalar_type(int(column.max()))), f"{i}_at": large[:0], f"{i}_large": column[:0]}
        else:
            out |= {f"{i}": np.minimum(column, 255).astype("u1"), f"{i}_at": large, f"{i}_large": column[large]}
    return write_arrays(folder, out)


def _places(table: dict[str, np.ndarray], part: str, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a table holds, and the places of those, by binary search within their bins."""
    bins, keys = table[f"{part}_bins"], table[f"{part}_keys"]
    if not len(keys):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    bits = (len(bins) - 1).bit_length() - 1
    own, wanted = ((key >> np.uint64(32)) >> np.uint64(32 - bits)).astype(np.int64), key.astype("<u4")
    low, end = bins[own], bins[own + 1]
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = np.minimum((low + high) >> 1, len(keys) - 1)
        less = (low < high) & (keys[middle] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.maximum(middle, low))
    hit = np.flatnonzero((low < end) & (keys[np.minimum(low, len(keys) - 1)] == wanted))
    return hit, low[hit]


def find_counts(tables: Sequence[dict[str, np.ndarray] | None], by: np.ndarray, key: np.ndarray, columns: int) -> np.ndarray:
    """The counts of some keys, which lie in the buckets of ``by``: one row a column, 0 where unknown."""
    out = np.zeros((columns, len(key)), dtype=np.int64)
    for b, rows in deal(in_bucket(by, len(tables)), len(tables)):
        if tables[b] is None:
            continue
        hit, _ = _places(tables[b], "usual", key[rows])
        if len(hit):
            out[:, rows[hit]] = tables[b]["usual"][:, None]
            rows = np.delete(rows, hit)
        hit, at = _places(tables[b], "other", key[rows])
        for i in range(columns):
            value = tables[b][f"{i}"][at].astype(np.int64)
            listed = tables[b][f"{i}_at"]
            if len(listed):
                large = np.flatnonzero(value == 255)
                value[large] = tables[b][f"{i}_large"][np.searchsorted(listed, at[large])]
            out[i, rows[hit]] = value
    return out


# Rows between tasks


def _part(bucket: int, rows: int = 0, data: bytes | None = None, kind: str | None = None, file: str | None = None,
          stats: Sequence[int] = ()) -> pa.RecordBatch:
    values = (bucket, rows, data, kind, file, list(stats))
    return pa.RecordBatch.from_arrays([pa.array([v], type=t) for v, t in zip(values, PART_TYPES)],
                                      names=["bucket", "rows", "data", "kind", "file", "stats"])


def _send(bucket: np.ndarray, buckets: int, order_by: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Columns of whole numbers for each bucket.

    The first bytes of all numbers lie side by side, then the second ones, so
    that they compress well; leading bytes that all numbers lack are left out.
    """
    for b, rows in deal(bucket, buckets):
        rows = rows[np.argsort(order_by[rows])]
        sent = np.stack([c[rows].astype("<u8") for c in columns])
        width = max(-(-int(sent.max()).bit_length() // 8), 1)
        planes = [np.ascontiguousarray(sent.view("u1")[:, i::8]) for i in range(width)]
        yield _part(b, len(rows), bytes([width]) + pa.compress(np.stack(planes), codec="zstd", asbytes=True))


def _received(batches: Iterator[pa.RecordBatch], columns: int, passed: list[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with its columns; notes on finished files are added to ``passed``."""
    held: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        done = batch.filter(batch.column(4).is_valid())
        if done.num_rows:
            passed.append(done)
        for bucket, rows, data in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if data is not None:
                held.setdefault(bucket, []).append((rows, data))
    for bucket in list(held):
        parts = []
        for rows, data in held.pop(bucket):
            planes = np.frombuffer(pa.decompress(data[1:], decompressed_size=rows * columns * data[0], codec="zstd"), dtype="u1")
            part = np.zeros((columns, rows), dtype="<u8")
            for i, plane in enumerate(planes.reshape(data[0], columns, rows)):
                part.view("u1")[:, i::8] = plane
            parts.append(part)
        yield bucket, np.concatenate(parts, axis=1)


# The model


def discounts(n: Sequence[int]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a small corpus lacks one of these, half of each count is taken.
    """
    if min(n) == 0:
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.append(0.0, [np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k, k) for k in (1, 2, 3)])


@dataclass
class Model:
    """Where the counts lie, and their totals.

    ``files`` names the file of each bucket by kind of table: ``word`` (count
    and rank of each word), ``triple``, ``context`` (of each pair that others
    follow), ``pair`` and ``lower`` (of each word, as second word of a pair
    and as first).  ``tallies`` says how many triples were seen 1 to 4 times,
    and how many pairs and words follow 1 to 4 different words.
    """

    folder: str
    files: dict[str, list[str | None]]
    tallies: dict[str, list[int]]
    tokens: int
    words: int
    pairs: int

    def open(self, kind: str) -> list[dict[str, np.ndarray] | None]:
        return [name and map_arrays(self.folder, name) for name in self.files[kind]]


def _files(found: list, kind: str, buckets: int) -> tuple[list[str | None], np.ndarray]:
    """The file of each bucket, and the sum of their statistics."""
    rows = [r for r in found if r.kind == kind]
    names = {r.bucket: r.file for r in rows}
    return [names.get(b) for b in range(buckets)], np.sum([r.stats for r in rows] or [[0] * 5], axis=0)


def word_numbers(tables: Sequence[dict[str, np.ndarray] | None], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each distinct word, ``UNKNOWN`` where the model lacks it, and its count."""
    count, rank = find_counts(tables, words, words, 2)
    number = rank.astype("<u8") * np.uint64(len(tables)) + in_bucket(words, len(tables)).astype("<u8")
    return np.where(count > 0, number, UNKNOWN), count


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Count the triples of all texts and write the model below the shared checkpoint folder."""
    spark = docs.sparkSession
    folder, word_buckets = run_dir(spark, "language-model"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "://" not in folder and not folder.startswith("file:"):
        folder = "file://" + folder

    def token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens and row offsets of texts, a bounded number of tokens at once."""
        found, size = [], 0
        for batch in batches:
            for part in slices(batch, text):
                found.append(part.column(0))
                size += part.column(0).nbytes
                if size > 4 * HELD_TOKENS:
                    yield tokens(pa.chunked_array(found))
                    found, size = [], 0
        if found:
            yield tokens(pa.chunked_array(found))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, first in token_runs(batches):
            which, distinct = pd.factorize(words)
            distinct, count = np.append(distinct, BEGIN), np.append(np.bincount(which, minlength=len(distinct)), len(first) - 1)
            yield from _send(in_bucket(mix(distinct), word_buckets), word_buckets, distinct, mix(distinct), count)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (key, count) in _received(batches, 2, []):
            one, count = sums(key, count)
            rank = np.empty(len(one), dtype=np.int64)
            rank[np.argsort(-count)] = np.arange(len(one))
            real = count[key[one] != mix(np.array([BEGIN]))]
            yield _part(bucket, kind="word", file=write_counts(folder, key[one], (count, rank), ()), stats=[len(real), int(real.sum()), 0, 0, 0])

    found = docs.select(text).mapInArrow(count_words, PART).repartition(word_buckets, "bucket").mapInArrow(store_words, PART)
    words, (n_words, n_tokens, *_) = _files(found.select("bucket", "kind", "file", "stats").collect(), "word", word_buckets)
    model = Model(folder, {"word": words}, {}, int(n_tokens), int(n_words), 0)
    buckets = max(word_buckets, -(-model.tokens // BUCKET_TOKENS))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.open("word")
        begin = word_numbers(tables, mix(np.array([BEGIN])))[0][0]
        for words, first in token_runs(batches):
            which, distinct = pd.factorize(words)
            third = word_numbers(tables, mix(distinct))[0][which]
            second = before(third, first, begin)
            one, count = sums(joined(joined(before(second, first, begin), second), third), np.ones(len(third), dtype=np.int64))
            a, b, c = before(second, first, begin)[one], second[one], third[one]
            yield from _send(in_bucket(joined(a, b), buckets), buckets, a << np.uint64(32) | b, a, b, c, count)

    def store_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (a, b, c, count) in _received(batches, 4, []):
            context = joined(a, b)
            key = joined(context, c)
            one, count = sums(key, count)
            yield _part(bucket, kind="triple", file=write_counts(folder, key[one], [count], [1]), stats=[*tally(count), len(one)])
            context, b, c = context[one], b[one], c[one]
            each, *totals = sums(context, count, *by_size(count))
            yield _part(bucket, kind="context", file=write_counts(folder, context[each], totals, [1, 1, 0, 0]), stats=[0] * 5)
            pair = joined(b, c)
            each, follows = sums(pair, np.ones(len(pair), dtype=np.int64))
            yield from _send(in_bucket(pair[each], buckets), buckets, b[each], b[each], c[each], follows)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[pa.RecordBatch] = []
        for bucket, (b, c, follows) in _received(batches, 3, done):
            pair = joined(b, c)
            one, follows = sums(pair, follows)
            yield _part(bucket, kind="pair", file=write_counts(folder, pair[one], [follows], [1]), stats=[*tally(follows), len(one)])
            first, *totals = sums(b[one], follows, *by_size(follows))
            last, pairs = sums(c[one], np.ones(len(one), dtype=np.int64))
            word = np.append(b[one][first], c[one][last])
            columns = [np.append(np.zeros(len(first), dtype=np.int64), pairs), *(np.append(t, np.zeros(len(last), dtype=np.int64)) for t in totals)]
            yield from _send(in_bucket(mix(word), buckets), buckets, word, word, *columns)
        yield from done

    def store_lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[pa.RecordBatch] = []
        for bucket, (word, *columns) in _received(batches, 6, done):
            one, *columns = sums(word, *columns)
            yield _part(bucket, kind="lower", file=write_counts(folder, mix(word[one]), columns, [1, 1, 1, 0, 0]), stats=[*tally(columns[0]), 0])
        yield from done

    found = docs.select(text).mapInArrow(count_triples, PART)
    for step in (store_triples, store_pairs, store_lower):
        found = found.repartition(buckets, "bucket").mapInArrow(step, PART)
    rows = found.where("file is not null").select("bucket", "kind", "file", "stats").collect()
    for kind in ("triple", "context", "pair", "lower"):
        model.files[kind], stats = _files(rows, kind, buckets)
        model.tallies[kind] = [int(n) for n in stats[:4]]
        if kind == "pair":
            model.pairs = int(stats[4])
    return model


def with_log_probability(docs: DataFrame, model: Model, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text's words and its end;
    ``base_score`` that of single words with one added to every count.
    ``n_known`` counts the tokens seen in fitting.  A null or empty text has
    the end token alone.
    """
    triple_off, pair_off, word_off = (discounts(model.tallies[kind]) for kind in ("triple", "pair", "lower"))
    n_tokens, n_words, n_pairs = model.tokens, model.words, max(model.pairs, 1)
    # Mass taken off single words goes to all words and one unknown word alike.
    ones, twos = model.tallies["lower"][:2]
    spare = (word_off[1] * ones + word_off[2] * twos + word_off[3] * (n_words - ones - twos)) if n_words else 1.0
    floor = spare / n_pairs / (n_words + 1)

    def start() -> Callable:
        tables = {kind: model.open(kind) for kind in model.files}
        begin = word_numbers(tables["word"], mix(np.array([BEGIN])))[0][0]

        def blend(count: np.ndarray, off: np.ndarray, totals: np.ndarray, lower: np.ndarray) -> np.ndarray:
            """Discounted share of each count in its context, and the context's spare mass spread by ``lower``."""
            total, once, twice, more = totals
            share = count - off[np.minimum(count, 3)] + (once * off[1] + twice * off[2] + more * off[3]) * lower
            return np.where(total > 0, share / np.maximum(total, 1), lower)

        def compute(column: pa.Array) -> list[pa.Array]:
            words, first = tokens(column)
            which, distinct = pd.factorize(words)
            number, seen = word_numbers(tables["word"], mix(distinct))
            third = number[which]
            second = before(third, first, begin)
            # The word before each word, as a row of the distinct words; the last row stands for the start of a text.
            last = np.append(len(distinct), which[:-1])[:len(which)]
            last[first[:-1]] = len(distinct)
            key = mix(np.append(number, begin))
            follows, *totals = find_counts(tables["lower"], key, key, 5)
            alone = (follows - word_off[np.minimum(follows, 3)])[:-1] / n_pairs + floor
            pair, context = joined(second, third), joined(before(second, first, begin), second)
            chance = blend(find_counts(tables["pair"], pair, pair, 1)[0], pair_off, np.stack(totals)[:, last], alone[which])
            chance = blend(find_counts(tables["triple"], context, joined(context, third), 1)[0], triple_off,
                           find_counts(tables["context"], context, context, 4), chance)
            base = np.log10((seen + 1) / (n_tokens + n_words + 1))[which]
            row_sums = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else x[:0]
            return [pa.array(np.diff(first)), pa.array(row_sums((seen > 0).astype(np.int64)[which])),
                    pa.array(row_sums(base)), pa.array(row_sums(np.log10(chance)))]
        return compute

    kinds = dict(zip(FIELDS, (T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType())))
    return with_computed(docs, text, [T.StructField(c, t) for c, t in kinds.items()], start, carry, TABLE_BYTES // 2)
