"""Toxicity scores from a sparse linear model over hashed words.

Features of a text are its distinct words, word pairs and pairs with one word
between them, each hashed to one of ``2 ** BITS`` coordinates.  A logistic
regression is fitted by follow-the-regularised-leader updates: every
coordinate has its own learning rate, and the L1 term leaves most weights at
exactly zero, so the model is small enough to send to every task.

Only the bounded labelled sample is gathered in one task for fitting; scoring
passes over all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.rows import with_computed
from tidewire.llm.words import Texts, find_words, mix

BITS = 20
# Every ASCII byte but letters and digits ends a word here, so that punctuation
# beside a word does not hide it.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, coordinate)`` pairs of a batch, ordered by row."""
    words, rows = texts.hashes(fold_case=True), texts.row_of_words()
    found = [(rows, words)]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        found.append((rows[gap:][same], mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same]))
    keys = np.concatenate([(r.astype(np.uint64) << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)) for r, h in found])
    keys = np.unique(keys)
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int32)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, passes: int = 3, min_texts: int = 8,
                alpha: float = 2.0, beta: float = 1.0, l1: float = 2.0, l2: float = 0.0) -> np.ndarray:
    """Weights of the coordinates, the intercept last.

    ``z`` gathers gradients and ``n`` their squares; a weight is read off them
    whenever its coordinate occurs.  Coordinates seen in fewer than
    ``min_texts`` texts carry no evidence and keep weight zero.
    """
    seen = np.bincount(np.concatenate([*rows, np.empty(0, dtype=np.int64)]).astype(np.int64), minlength=1 << BITS)
    rows = [at[seen[at] >= min_texts] for at in rows]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 1 << BITS, 0.0, l1), 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], 1 << BITS)
            w = weights(at)
            slope = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30.0, 30.0))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(np.arange((1 << BITS) + 1))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = 20_000,
        key: str = "doc_id", label: str = "toxic", text: str = "text") -> np.ndarray:
    """Fit the model on at most ``sample`` labelled texts.

    The sample is the labelled keys of smallest hash for which ``usable``
    holds, so it does not depend on how the tables are laid out.  Labels other
    than 0 and 1 are left out; a key labelled twice is toxic if any label says
    so.  Without any labelled text all weights are zero and every score is 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = (known.groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def start() -> Callable:
        def coordinates(column: pa.Array) -> list[pa.Array]:
            found = find_words(column, NOT_ALPHANUMERIC)
            rows, at = features(found)
            ends = np.searchsorted(rows, np.arange(found.rows + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(at))]
        return coordinates

    rows = with_computed(texts, "_text", [T.StructField("at", T.ArrayType(T.IntegerType()))], start, ["_key", "_label"])

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"_key": [], "_label": [], "at": []}), *frames]).sort_values("_key", kind="stable")
        w = fit_weights(list(found["at"]), found["_label"].to_numpy(dtype=float))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"at": at, "weight": w[at]})

    # A shuffle, so that only the sample's coordinates meet in one task, not the scan of all texts.
    model = np.zeros((1 << BITS) + 1)
    for row in rows.repartition(1).mapInPandas(learn, "at long, weight double").collect():
        model[row["at"]] = row["weight"]
    return model


def with_toxicity(docs: DataFrame, model: np.ndarray, text: str = "text", into: str = "toxicity",
                  carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability that each text is toxic.

    A null or empty text has no features and gets the model's intercept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def start() -> Callable:
        weights = sent.value

        def score(column: pa.Array) -> list[pa.Array]:
            found = find_words(column, NOT_ALPHANUMERIC)
            rows, at = features(found)
            total = np.bincount(rows, weights[at], minlength=found.rows) + float(weights[-1])
            return [pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -500, 500))))]
        return score

    return with_computed(docs, text, [T.StructField(into, T.DoubleType())], start, carry)
