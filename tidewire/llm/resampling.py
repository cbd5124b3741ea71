"""Drawing documents whose wording is close to that of a target set.

Every text is reduced to hashed runs of one to three words.  A bucket of such
features that is more frequent in the target than in the documents speaks for
the texts that hold it; the gains of all features add up to a text's weight.
The draw takes the highest weights after adding Gumbel noise, which is a
weighted sample without replacement.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A-Z lower-cased.  One byte table does both on the UTF-8 bytes, and the CRC-32 of
a longer run continues that of the run one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, islice
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.components import stored
from tidewire.llm.rows import with_computed
from tidewire.operators.rankings import with_positions

BUCKETS = 10_000
RUN_LENGTH = 3
WORD_BYTES = bytes(b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def features(words: list[bytes], longest: int = RUN_LENGTH) -> Iterator[int]:
    """CRC-32 of every run of one to ``longest`` words, joined by single spaces."""
    runs = [crc32(w) for w in words]
    found = [runs]
    later = [b" " + w for w in words]
    for size in range(1, longest):
        runs = list(map(crc32, islice(later, size, None), runs))
        found.append(runs)
    return chain.from_iterable(found)


def bucket_counts(words: list[bytes], buckets: int = BUCKETS) -> Counter:
    """How many features of a text fall into each bucket."""
    return Counter(map(buckets.__rmod__, features(words)))


def corpus_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> dict[int, int]:
    """Features of all texts by bucket; each task sends one row per bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for value in batch["text"]:
                total.update(bucket_counts(text_words(value), buckets))
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """A thousand times the log ratio of each bucket's share in the target and in the source, one added to all counts."""
    s, t = float(sum(source.values()) + buckets), float(sum(target.values()) + buckets)
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * s / ((source.get(b, 0) + 1) * t))) for b in range(buckets)]


def noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the key and the seed alone."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             min_words: int = 20, seed: int = 42) -> DataFrame:
    """``(key, n_features, weight, score, rank)`` for every row of ``docs``.

    ``rank`` numbers the documents drawn, ``percent`` of those with at least
    ``min_words`` words, from the highest score on; ties go to the smaller key, then to
    the larger weight.  It is null for all others.  A null or empty text has no
    features and weight 0, and no row is left out: rows without a key share
    one noise value and come last among equal scores, and rows that share a key are
    drawn one by one.  Without a target text all features count as absent there.
    """
    gains = bucket_gains(corpus_counts(docs, text), corpus_counts(target, text))
    fields = [T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType()), T.StructField("fits", T.BooleanType())]

    def start() -> Callable:
        def compute(column: pa.Array) -> list[pa.Array]:
            rows = []
            for value in column.to_pylist():
                words = text_words(value)
                found = bucket_counts(words)
                rows.append((found.total(), sum(gains[b] * n for b, n in found.items()), len(words) >= min_words))
            return [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.bool_()))]
        return compute

    # Sorting reads its input twice, so the weights are stored first.
    weighed = stored(with_computed(docs.select(key, text), text, fields, start, [key]), "weights")
    placed = with_positions(weighed.withColumn("score", F.col("weight") + noise(key, seed)), "fits", [F.desc("score"), F.asc_nulls_last(key), F.desc("weight")], "place")
    drawn = placed.where("fits").count() * percent // 100
    return placed.select(key, "n_features", "weight", "score", F.when(F.col("fits") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
