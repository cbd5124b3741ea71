"""Tokenisers, text normalisation and story extraction on small built rows."""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F
from tidewire.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from tidewire.functions.text import counted, feed_tokens, kept_feed_tokens, letter_tokens, normalise_text, url_key
from tidewire.operators import articles


def test_stop_words_equal_spark_default(spark):
    assert list(SPARK_ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_feed_tokens_keep_case_digits_and_split_non_ascii(spark):
    assert _one(spark, "Cat cat, für 2019 don't", feed_tokens) == ["Cat", "cat", "f", "r", "2019", "don", "t"]
    assert _one(spark, "The IT team WHO said  x", kept_feed_tokens) == ["team", "said", "x"]
    assert _one(spark, None, feed_tokens) is None


def test_letter_tokens_delete_non_letters_and_keep_case(spark):
    assert _one(spark, "don't für 42x\nnext", letter_tokens) == ["dont", "fr", "x", "next"]
    assert _one(spark, "a\tb", letter_tokens) == ["ab"]


def test_normalise_text(spark):
    assert _one(spark, 'end\nStart "q"\r\n', normalise_text) == "endStart 'q'\r"
    assert _one(spark, None, normalise_text) is None


def test_url_key_is_md5_hex(spark):
    import hashlib
    url = "https://x.example/a?b=ü"
    assert _one(spark, url, url_key) == hashlib.md5(url.encode("utf-8")).hexdigest()
    assert _one(spark, None, url_key) is None


# Made-up pages for the test: scripts holding markup, navigation, comments,
# entities, a page without </body> and one whose story sits in a div.
PAGE_ARTICLE = (
    '<html><head><script>var t="</p><p>tracking";</script><style>p{x:1}</style></head>'
    '<body><!-- ad slot --><nav>Home World</nav><header><h2>Masthead</h2></header>'
    '<article><h1>Court rules</h1><p>First &amp; second said &quot;yes&quot;.</p>'
    '<p>Line\nbreak here &lt;ok&gt; it&#39;s&nbsp;fine</p><aside>Related stuff</aside></article>'
    '<footer>Copyright footer</footer></body></html>'
)
PAGE_DIV_NO_BODY_END = (
    '<html><body><nav>Menu</nav><div class="story"><p>Alpha beta</p><p>Gamma delta</p></div>'
    '<footer>Foot words</footer>'
)
PAGE_EMPTY = "<html><body><nav>Only nav</nav><script>x()</script></body></html>"


def test_stamps_read_in_utc_whatever_the_session_zone(spark):
    from tidewire.functions.times import batch_parts, stamp_to_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20190601000000",), ("201906010000",), ("20190230000000",),
                                    ("20190601000060",), ("2019060100000x",)], "s string")
        parts = batch_parts("s")
        rows = df.select("s", F.unix_timestamp(parts["instant"]).alias("epoch"), parts["hour"].alias("h"),
                         F.unix_timestamp(stamp_to_timestamp("s")).alias("full")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = {r["s"]: (r["epoch"], r["h"], r["full"]) for r in rows}
    assert got["20190601000000"] == (1559347200, 0, 1559347200)
    assert got["201906010000"] == (1559347200, 0, None)
    assert got["20190230000000"] == (None, None, None)
    assert got["20190601000060"] == (1559347200, 0, None)
    assert got["2019060100000x"] == (1559347200, 0, None)


def test_normalise_text_line_feed_replacement(spark):
    assert _one(spark, 'a\nb "c"', lambda c: normalise_text(c, line_feed=" ")) == "a b 'c'"


def test_counted_words_of_an_array(spark):
    rows = spark.createDataFrame([(["b", "a", "b", "B"],), ([],), (None,), (["a"],)], "words array<string>")
    got = [r[0] and [tuple(c) for c in r[0]] for r in rows.select(counted(F.col("words"))).collect()]
    assert got == [[("B", 1), ("a", 1), ("b", 2)], [], None, [("a", 1)]]


def test_terms_are_counted_within_an_article(spark):
    news = spark.createDataFrame([("k", 1, "Sea the sea sea", "b")], "HashURL string, SQLDATE int, NewsText string, batch_id string")
    terms = articles.article_terms(news)
    for found in (terms, articles.article_top_terms(terms)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Aggregate") == 1, "only the choice of each article's text groups rows"
    assert sorted(tuple(r) for r in terms.select("word", "count").collect()) == [("Sea", 1), ("sea", 2)]


def test_top_terms_rank_ties_by_word(spark):
    news = spark.createDataFrame([("k", 1, "b a b c a d", "b")], "HashURL string, SQLDATE int, NewsText string, batch_id string")
    top = articles.article_top_terms(articles.article_terms(news, stop_words=["d"]), 2)
    assert sorted(tuple(r) for r in top.select("rank", "word", "count").collect()) == [(1, "a", 2), (2, "b", 2)]


def test_top_terms_sort_no_rows(spark):
    """Terms are ranked within their article, so a task never sorts the terms of all its articles."""
    news = spark.createDataFrame([("k", 1, "b a b", "b")], "HashURL string, SQLDATE int, NewsText string, batch_id string")
    plan = articles.article_top_terms(articles.article_terms(news))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Sort " not in plan
