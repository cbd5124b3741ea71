"""Repeated strings, weighted draws and spelling variants against plain computations.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewire.llm import overlaps, queries, resampling, spellings

ODD = [(None, None), (None, "ab" * 90), (1, None), (2, ""), (3, "a" * 150), (4, "ab" * 90), (4, "é" * 70), (5, "x" * 39), (6, "\x00b" * 30)]


def letters(rng, n):
    return "".join(chr(int(c)) for c in rng.integers(97, 123, n))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    shared = letters(rng, 600) + "é" * 40 + letters(rng, 600)
    made = list(ODD)
    for i in range(70):
        parts = [shared[a:a + int(rng.integers(0, 150))] if rng.random() < 0.6 else letters(rng, 50)
                 for a in rng.integers(0, 1100, int(rng.integers(1, 5))).tolist()]
        made.append((10 + i, "".join(parts)))
    return made


def without_repeats(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(x[i:i + length] for x in texts for i in range(len(x) - length + 1))
    for (key, _), x in zip(rows, texts):
        gone = {i + k for i in range(len(x) - length + 1) if seen[x[i:i + length]] > 1 for k in range(length)}
        yield key, len(x), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(x) if i not in gone)


@pytest.mark.parametrize("length, group", [(40, 4_000), (40, 1), (61, 3)])
def test_repeated_strings_match_a_dictionary_of_all_strings(spark, rows, length, group):
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, row int")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in overlaps.without_overlaps(df, length=length, group_segments=group).collect()]
    assert sorted(got, key=str) == sorted(without_repeats(rows, length), key=str)


def test_intervals_part_strings_at_the_length_asked_for():
    rng = np.random.default_rng(2)
    for length in (9, 12, 16, 31):
        parts = [rng.integers(97, 99, int(n)).astype(np.uint8).tobytes() for n in rng.integers(0, 60, 12)]
        data = b"\xff".join([*parts, *parts[:3], b""])
        whole = [i for i in range(len(data) - length + 1) if b"\xff" not in data[i:i + length]]
        seen = Counter(data[i:i + length] for i in whole)
        found = overlaps.repeated_starts(np.frombuffer(data, dtype=np.uint8), length)
        assert [bool(found[i]) for i in whole] == [seen[data[i:i + length]] > 1 for i in whole]


def test_draws_follow_the_weights_of_hashed_word_runs(spark):
    rng = np.random.default_rng(3)
    texts = ODD + [(10 + i, " ".join(f"W{int(x)}é-b" for x in rng.integers(0, 30, int(rng.integers(5, 40))))) for i in range(150)]
    target = ["w3é b w4é b", None, "W3é", "w5é"]

    def runs(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in some for b in runs(x)[1]) for some in ([x for _, x in texts], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for key, text in texts:
        n, found = runs(text)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    fits = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fits[:len(fits) * 5 // 100]):
        row[4] = rank + 1
    docs = spark.createDataFrame([(k, x, 0) for k, x in texts], "doc_id long, text string, weight int")
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(r[:5]) for r in want), key=str)


def test_variants_match_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(4)
    stems = [letters(rng, int(n)) for n in rng.integers(5, 12, 40)] + ["ananan", "aaaaaa", "aaaaa", "Ünität", "élève"]
    texts = list(ODD)
    for i in range(300):
        words = []
        for stem in rng.choice(stems, 30, p=np.arange(45, 0, -1) / 1035):
            at, way = int(rng.integers(0, len(stem) + 1)), rng.random()
            words.append(stem if way < 0.7 else stem[:at] + "xy"[int(rng.integers(2))] * (way < 0.9) + stem[at + (way > 0.8):])
        texts.append((100 + i, " ".join(words).upper() if i % 9 == 0 else "1".join(words)))
    counts = Counter()
    for key, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            at = h % len(word)
            counts[word if h % 7 else word[:at] + word[at + 1:]] += 1
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    partners = defaultdict(list, {w: [x for x in known if near(w, x)] for w in known})
    best = {w: min(found, key=lambda x: (-known[x], x)) for w, found in partners.items() if found}
    form = {w: f for w, f in best.items() if known[f] >= 2 * known[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = {(w, form.get(w), root(w), n, len(partners[w]), known.get(form.get(w))) for w, n in known.items()}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert len(form) > 50 and {tuple(r) for r in spellings.spelling_variants(docs, slip_every=7).collect()} == want
    # Short lists make most grams as long as they may be.
    words = spark.createDataFrame([(w,) for w in known], "word string")
    assert {tuple(r) for r in spellings.near_words(words, list_size=1).collect()} == {(w, x) for w, found in partners.items() for x in found}


def test_empty_tables_give_empty_results(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for query in (queries.documents_without_overlaps, queries.benchmark_like_documents, queries.spelling_variants):
        assert query(spark, scratch).count() == 0
