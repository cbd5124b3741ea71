"""Word statistics over article texts: counts, top words and stop-word-free texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from tidewire.functions.text import feed_tokens, is_stop_word, kept_feed_tokens


def _kept_words(news: DataFrame, stop_words) -> DataFrame:
    words = (news.where(F.col("NewsText").isNotNull())
             .select(F.explode(feed_tokens("NewsText")).alias("word")))
    return words.where(~is_stop_word(F.col("word"), stop_words))


def word_counts(news: DataFrame, stop_words=SPARK_ENGLISH_STOP_WORDS) -> DataFrame:
    """``(word, count)`` over all texts; case kept, stop words dropped case-insensitively.

    Common words are hot keys; the partial aggregate collapses them per map
    task before the shuffle.
    """
    return _kept_words(news, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` words with the highest count, ties by word."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def text_without_stopwords(news: DataFrame, stop_words=SPARK_ENGLISH_STOP_WORDS) -> DataFrame:
    """Each non-null text rebuilt from its kept words, in order, single-spaced."""
    return (news.where(F.col("NewsText").isNotNull())
            .select("SOURCEURL", "SQLDATE", "batch_id",
                    F.array_join(kept_feed_tokens("NewsText", stop_words), " ").alias("clean_text")))


def approx_top_words(news: DataFrame, k: int = 200, candidates: int = 5_000, tracked: int = 50_000,
                     stop_words=SPARK_ENGLISH_STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words, counted exactly on a shortlist.

    A frequent-items sketch of ``tracked`` entries per task proposes the
    ``candidates`` likeliest words, which alone are then counted.  A word can
    be missed only if its share of all words is below about 3.5 / ``tracked``;
    no shuffle carries the whole vocabulary.
    """
    words = _kept_words(news, stop_words)
    likely = words.agg(F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"))
    counted = (words.join(F.broadcast(likely.select(F.explode("top.item").alias("word"))), "word", "left_semi")
               .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return top_words(counted, k).select("word", F.col("count").cast("double").alias("count"))
