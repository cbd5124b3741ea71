"""Column expressions for keys, article text and word tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.functions.stopwords import SPARK_ENGLISH_STOP_WORDS


def url_key(url: Column | str) -> Column:
    """Short join key of a URL: lower-case hex MD5 of its UTF-8 bytes; null stays null."""
    return F.md5(F.col(url) if isinstance(url, str) else url)


def normalise_text(text: Column | str, line_feed: str = "") -> Column:
    """Storage form of an article text: line feeds replaced (deleted by default),
    double quotes made single.

    ``'end\\nStart'`` becomes ``'endStart'`` by default, which the word counts
    depend on; carriage returns and other white space are kept.
    """
    col = F.col(text) if isinstance(text, str) else text
    if line_feed == "":
        # translate deletes characters that have no counterpart.
        return F.translate(col, '"\n', "'")
    return F.replace(F.translate(col, '"', "'"), F.lit("\n"), F.lit(line_feed))


def feed_tokens(text: Column | str) -> Column:
    """Words of a text as the feed statistics see them.

    Every character other than an ASCII letter, digit or space separates words
    and empty tokens are dropped, so the tokens are the maximal runs of
    ``[A-Za-z0-9]``: ``'für'`` gives ``'f'`` and ``'r'``; case is kept.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit("[A-Za-z0-9]+"), 0)


def letter_tokens(text: Column | str) -> Column:
    """Letters-only tokens of one article, as used for per-article terms.

    Line feeds become spaces; every other character that is not an ASCII letter
    or a space is deleted (``"don't"`` gives ``'dont'``, digits vanish); the
    text is then split on spaces with empty tokens dropped.
    """
    col = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(col, "\n", " ")
    letters = F.regexp_replace(spaced, "[^A-Za-z ]", "")
    return F.regexp_extract_all(letters, F.lit("[A-Za-z]+"), 0)


def counted(words: Column) -> Column:
    """The distinct words of an array, each with its ``count``: sorted, equal words are neighbours."""
    def runs(ranked: Column) -> Column:
        starts = F.filter(F.transform(ranked, lambda word, i: F.when((i == 0) | (word != F.get(ranked, i - 1)), i)), lambda i: i.isNotNull())
        # A lambda's argument is worked out once, a column named twice may be worked out for every element.
        return F.transform(F.array(starts), lambda at: F.transform(at, lambda start, i: F.struct(
            F.get(ranked, start).alias("word"),
            (F.coalesce(F.get(at, i + 1), F.size(ranked)) - start).cast("bigint").alias("count"))))
    return F.flatten(F.flatten(F.transform(F.array(F.array_sort(words)), runs)))


def is_stop_word(word: Column, words=SPARK_ENGLISH_STOP_WORDS, case_sensitive: bool = False) -> Column:
    """True when the word is in the stop list (compared on its lower-case form by default)."""
    target = word if case_sensitive else F.lower(word)
    return target.isin(list(words))


def kept_feed_tokens(text: Column | str, words=SPARK_ENGLISH_STOP_WORDS) -> Column:
    """``feed_tokens`` without stop words (case-insensitive), in text order."""
    return F.filter(feed_tokens(text), lambda w: ~is_stop_word(w, words))
