"""Per-article views of the stored news: lookup, term frequencies and top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from tidewire.functions.text import counted, is_stop_word, letter_tokens, normalise_text

ARTICLE = ("HashURL", "SQLDATE")


def article_lookup(news: DataFrame, sqldate: int, hash_url: str) -> DataFrame:
    """All stored rows of one article, by event date and URL key (pushed to the scan)."""
    return news.where((F.col("SQLDATE") == F.lit(sqldate)) & (F.col("HashURL") == F.lit(hash_url)))


def article_texts(news: DataFrame) -> DataFrame:
    """One text per article ``(HashURL, SQLDATE)``: that of its newest batch.

    Only rows with a text take part; among rows of the newest batch the
    greatest text is taken, so the choice is deterministic.
    """
    rows = news.where(F.col("HashURL").isNotNull() & F.col("SQLDATE").isNotNull()
                      & F.col("NewsText").isNotNull())
    newest = F.max(F.struct(F.col("batch_id"), F.col("NewsText")))
    return (rows.groupBy(*ARTICLE).agg(newest.alias("_n"))
            .select(*ARTICLE, F.col("_n.NewsText").alias("NewsText")))


def article_terms(news: DataFrame, stop_words=SPARK_ENGLISH_STOP_WORDS) -> DataFrame:
    """``(HashURL, SQLDATE, rank, word, count)`` with letters-only tokens.

    Stop words are compared case-sensitively, so ``'the'`` goes and ``'The'``
    stays.  An article has one text, so its words are counted and ranked within
    its row, the most frequent first and ties by word, and a task holds the
    counts of one article at a time.
    """
    kept = F.filter(letter_tokens("NewsText"), lambda word: ~is_stop_word(word, stop_words, case_sensitive=True))
    ranked = F.array_sort(F.transform(counted(kept), lambda term: F.struct(
        F.negative(term["count"]).alias("fewer"), term["word"].alias("word"))))
    return article_texts(news).select(*ARTICLE, F.posexplode(ranked).alias("_at", "_term")).select(
        *ARTICLE, (F.col("_at") + 1).alias("rank"), "_term.word", F.negative("_term.fewer").alias("count"))


def article_top_terms(terms: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent terms of every article, by the ``rank`` that ``article_terms`` gives them."""
    return terms.where(F.col("rank") <= k).select(*ARTICLE, "rank", "word", "count")


def normalise_news(news: DataFrame) -> DataFrame:
    """News rows with their text in storage form (line feeds deleted, quotes single)."""
    return news.select("SOURCEURL", "SQLDATE", "batch_id",
                       normalise_text("NewsText").alias("NewsText"))
