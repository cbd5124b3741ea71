"""Grouping spelling variants: words that differ by one character from a far more frequent one.

Near words are found through an index of variable-length grams.  Words are
framed by marks and cut into one gram per position: two characters, made
longer as long as too many words share the gram.  An edit can only touch the
grams around it, so a word's affected-gram bound says how many grams a near
word may lack at most.  One more than that many of the rarest grams must hold a
common one; only the lists of those are merged, and each pair found is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import stored
from tidewire.llm.words import slices

# Letters of the Latin-1 range: A-Z, a-z and U+00C0 to U+00FF as UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]+|\xc3[\x80-\xbf])+")
HELD_WORDS = 1 << 20
SHORTEST_GRAM = 2
LONGEST_GRAM = 8
# Marks in front of and after a word; no word holds them.
BEGIN, END = "^", "$"


def lose_letter(word: bytes, h: int) -> bytes:
    """``word`` without its code point number ``h`` modulo its length."""
    letters = word.decode()
    at = h % len(letters)
    return (letters[:at] + letters[at + 1:]).encode()


def word_counts(docs: DataFrame, key: str, text: str, slip_every: int) -> DataFrame:
    """``(word, n)`` over all texts.

    One in ``slip_every`` pairs of document and word loses a letter, which
    stands for the slips that corpora from scans have.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(total: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in total], type=pa.string()), pa.array(total.values(), type=pa.int64())],
                                              names=["word", "n"])

        total = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for name, value in zip(part.column(0).to_pylist(), part.column(1)):
                    own = Counter(LETTERS.findall(value.as_buffer().to_pybytes().lower())) if value.is_valid else {}
                    marks = map(crc32, own, repeat(crc32(f"{'' if name is None else name}:".encode())))
                    slips = [(word, h) for word, h in zip(own, marks) if h % slip_every == 0]
                    total.update(own)
                    for word, h in slips:
                        total[word] -= own[word]
                        total[lose_letter(word, h)] += own[word]
                if len(total) > HELD_WORDS:
                    yield packed(total)
                    total = Counter()
        if total:
            yield packed(total)

    found = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0 and word <> ''")


def longest_gram(shorter: int) -> int:
    """Longest gram for pairs whose shorter word has that many letters.

    Wherever one letter of the framed word changes, a whole gram stays on one side.
    """
    return min(LONGEST_GRAM, (shorter + 2) // 2)


def frequent_grams(words: DataFrame, list_size: int) -> dict[str, int]:
    """Grams that more words hold than ``list_size``, and how often they occur.

    Only continuations of frequent grams are counted, one length at a time.
    The list grows to a fixed share of all grams where need be, so a length has at most
    100,000 frequent ones.
    """
    positions = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    list_size = max(list_size, positions // 100_000)
    frequent: dict[str, int] = {}

    def counted(size: int) -> dict[str, int]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = Counter()
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    framed = BEGIN + word + END
                    total.update(framed[a:a + size] for a in range(len(framed) - size + 1)
                                 if size == SHORTEST_GRAM or framed[a:a + size - 1] in frequent)
            yield pa.RecordBatch.from_arrays([pa.array(total, type=pa.string()), pa.array(total.values(), type=pa.int64())], names=["gram", "n"])

        found = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        return {r.gram: r.n for r in found.where(F.col("n") > list_size).collect()}

    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        longer = counted(size)
        if not longer:
            break
        frequent.update(longer)
    return frequent


def cut_grams(framed: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each position: no longer than it takes to be rare, ``longest`` or the word's end."""
    grams = []
    for a in range(len(framed) - SHORTEST_GRAM + 1):
        b = a + SHORTEST_GRAM
        while b - a < longest and b < len(framed) and framed[a:b] in frequent:
            b += 1
        grams.append(framed[a:b])
    return grams


def affected_grams(grams: list[str]) -> int:
    """How many of a word's grams one edit can change at most."""
    change = [0] * (len(grams) + LONGEST_GRAM + 1)
    for a, gram in enumerate(grams):
        change[a] += 1
        change[a + len(gram)] -= 1
    most = held = 0
    for at in range(len(grams)):
        held += change[at]
        most = max(most, held) if at else most
    return most


def probe_grams(word: str, shorter: int, frequent: dict[str, int]) -> list[str]:
    """The rarest grams of a word, of which every near word shares one.

    A gram that occurs again in the word counts as another gram.
    """
    grams = cut_grams(BEGIN + word + END, frequent, longest_gram(shorter))
    seen: Counter = Counter()
    known = []
    for gram in grams:
        seen[gram] += 1
        known.append((frequent.get(gram, 0), gram, seen[gram]))
    return [f"{gram}{again}" for _, gram, again in sorted(known)[:affected_grams(grams) + 1]]


def near_words(words: DataFrame, list_size: int = 64) -> DataFrame:
    """``(word, near)``, both ways round, for all words that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct words of three code points or more in ``word``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, list_size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                rows = [(word, shorter, gram) for word in batch.column(0).slice(at, 10_000).to_pylist()
                        for shorter in (len(word) - 1, len(word)) for gram in probe_grams(word, shorter, frequent.value)]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string()))],
                                                 names=["word", "shorter", "gram"])

    grams = words.select("word").mapInArrow(index, "word string, shorter int, gram string")
    lists = stored(grams.select("word", (F.length("word") > F.col("shorter")).alias("longer"), F.xxhash64("shorter", "gram").alias("list")), "gram-lists")
    a, b = lists.where("not longer").select("list", "word"), lists.select("list", F.col("word").alias("near"), "longer")
    found = a.join(b, (a.list == b.list) & (F.col("longer") | (F.col("near") > F.col("word"))) & (F.levenshtein("word", "near", 1) == 1))
    found = stored(found.select("word", "near").distinct(), "near-words")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each word over ``(word, form)``.

    Each round doubles the steps taken.  Forms are at least twice as frequent
    as their words, so the steps are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 5, min_count: int = 3,
                      slip_every: int = 97) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts that is long and frequent enough.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it is at least twice as frequent as the word; else null.
    ``root`` is where the forms lead in the end, the word itself if it has
    none.  Null and empty texts have no words; rows that share a key or have none count
    like any others.  Words are runs of Latin-1 letters with A-Z lower-cased,
    and ``word_counts`` says which lose a letter.
    """
    words = stored(word_counts(docs, key, text, slip_every).where((F.col("n") >= min_count) & (F.length("word") >= min_length)), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best"))
    judged = stored(judged.select("word", "best.form", "n", "n_near", "best.form_n"), "judged-words")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
