"""Column functions against plain-Python statements of the same rules, on
generated texts (many per Spark job)."""

from __future__ import annotations

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewire.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from tidewire.functions.text import feed_tokens, kept_feed_tokens, letter_tokens, normalise_text, url_key

STOP = set(SPARK_ENGLISH_STOP_WORDS)
ALPHABET = st.sampled_from(list("abcXYZ019 '\"\n\t\r.,-üé中") + ["The", "it", "WHO", "don't"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=20, max_size=60)


def _feed(text):
    return [t for t in re.sub(r"[^A-Za-z0-9 ]", " ", text).split(" ") if t]


def _letters(text):
    return [t for t in re.sub(r"[^A-Za-z ]", "", text.replace("\n", " ")).split(" ") if t]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_tokenisers_match_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", feed_tokens("t").alias("f"), kept_feed_tokens("t").alias("k"),
                     letter_tokens("t").alias("l"), normalise_text("t").alias("n"),
                     url_key("t").alias("h")).collect()
    for r in rows:
        text = r["t"]
        assert r["f"] == _feed(text)
        assert r["k"] == [w for w in _feed(text) if w.lower() not in STOP]
        assert r["l"] == _letters(text)
        assert r["n"] == text.replace("\n", "").replace('"', "'")
        assert r["h"] == hashlib.md5(text.encode("utf-8")).hexdigest()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="0123456789 -+ab\t\x01", max_size=22), min_size=20, max_size=60))
def test_event_ids_read_as_trimmed_64_bit_integers(spark, ids):
    from tidewire.functions.times import event_id
    got = spark.createDataFrame([(i,) for i in ids], "i string").select("i", event_id("i").alias("v")).collect()
    for r in got:
        text = r["i"].strip()
        want = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None
        assert r["v"] == want, r["i"]
