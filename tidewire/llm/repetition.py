"""Quality rules for texts: word statistics and repetition inside a text.

Repetition is read off a suffix array over the words of each text.  The
longest common prefixes of neighbouring suffixes give, for every position,
the longest word sequence from there that occurs again in the same text;
those that cannot be extended to the left are the maximal repeats.  A text is
rejected when the union of its long repeats covers too much of it, or when a
single repeat is too long.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.rows import with_computed
from tidewire.llm.words import byte_flags, find_words

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def repeat_lengths(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each position the length of the longest word sequence starting there
    that also starts at another position of the same row.

    Suffixes are sorted by doubling: ranks by the first ``h`` words of two
    suffixes give ranks by ``2 h`` words.  Only suffixes that still share their
    rank are sorted again, so texts without long repeats cost a few passes.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    row_end = np.searchsorted(rows, rows, side="right")
    key = np.unique(words, return_inverse=True)[1] + rows * n
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels, h = [rank], 1
    while True:
        tied = np.bincount(rank, minlength=n)[rank] > 1
        at = np.flatnonzero(tied)
        if not len(at):
            break
        after = at + h
        follows = np.where(after < row_end[at], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((follows, rank[at]))
        at, follows = at[order], follows[order]
        old = rank[at]
        group = np.append(True, old[1:] != old[:-1])
        fresh = group | np.append(True, follows[1:] != follows[:-1])
        place = np.arange(len(at))
        start = np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[at] = old + np.maximum.accumulate(np.where(fresh, place, 0)) - start
        levels.append(rank)
        h *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    common = _common_prefixes(levels, suffixes[:-1], suffixes[1:], row_end)
    out = np.zeros(n, dtype=np.int64)
    out[suffixes[:-1]] = common
    out[suffixes[1:]] = np.maximum(out[suffixes[1:]], common)
    return out


def _common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, row_end: np.ndarray) -> np.ndarray:
    """Longest common prefixes of suffix pairs, from the ranks of each doubling."""
    common = np.zeros(len(a), dtype=np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[live], b[live]
    a_end, b_end = row_end[a], row_end[b]
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < a_end) & (b < b_end)
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        step = np.where(same, 1 << k, 0)
        common[live] += step
        a, b = a + step, b + step
    return common


def covered(spans: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of spans; ``spans[i]`` words start at ``i``."""
    reach = np.maximum.accumulate(np.where(spans > 0, np.arange(len(spans)) + spans, 0))
    return reach > np.arange(len(spans))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def text_statistics(column: pa.Array, min_repeat: int) -> list[np.ndarray]:
    """The statistics named in ``COLUMNS`` for each text."""
    texts = find_words(column)
    rows = texts.row_of_words()
    points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64))
    word_points = points[texts.ends] - points[texts.starts]
    lines = find_words(column, b"\n")
    words_before = np.searchsorted(texts.starts, lines.starts), np.searchsorted(texts.starts, lines.ends)
    filled = words_before[1] > words_before[0]
    line_rows = lines.row_of_words()[filled]
    distinct = np.unique(np.stack([line_rows.astype(np.uint64), lines.hashes()[filled]], axis=1), axis=0)[:, 0].astype(np.int64)
    repeats = repeat_lengths(texts.hashes(), rows)
    maximal = repeats.copy()
    extends = np.append(False, (repeats[1:] == repeats[:-1] - 1) & (rows[1:] == rows[:-1]))[:len(repeats)]
    maximal[extends | (repeats < min_repeat)] = 0
    longest = np.zeros(texts.rows, dtype=np.int64)
    np.maximum.at(longest, rows, repeats)
    return [
        np.diff(texts.first),
        _per_row(word_points, texts.first),
        _per_row(byte_flags(SYMBOLS)[texts.data], texts.offsets),
        np.bincount(line_rows, minlength=texts.rows) - np.bincount(distinct, minlength=texts.rows),
        _per_row(covered(np.where(repeats >= WINDOW, WINDOW, 0)), texts.first),
        _per_row(covered(maximal), texts.first),
        longest,
    ]


def with_quality(docs: DataFrame, text: str = "text", carry: list[str] | None = None, min_words: int = 20,
                 max_repeat_percent: int = 30, min_repeat: int = 5, max_covered_percent: int = 30,
                 max_repeat: int = 100) -> DataFrame:
    """``docs`` with word statistics, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space.  ``base_failed``: fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    eight-word windows that occur twice.  ``kept``: not failed, repeats of
    ``min_repeat`` words or more cover at most ``max_covered_percent`` of the
    words, and no repeat is longer than ``max_repeat`` words.  A null or empty
    text has no words and fails.
    """
    def start() -> Callable:
        return lambda column: [pa.array(x) for x in text_statistics(column, min_repeat)]

    stats = with_computed(docs, text, [T.StructField(c, T.LongType()) for c in COLUMNS], start, carry)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    repetitive = ((100 * F.col("n_covered_words") > max_covered_percent * F.col("n_words"))
                  | (F.col("longest_repeat") > max_repeat))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~repetitive)
