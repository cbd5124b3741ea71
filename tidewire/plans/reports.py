"""Dashboard and analysis reports over the landed feed tables.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame.  Each ``*_SQL`` constant states the same report in
plain SQL over tables of the same names (join first, then count), as an
independent statement of what the report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.stopwords import sql_list
from tidewire.plans.serving import check_serving, serving_projection, write_sources
from tidewire.schemas import SERVING_TABLES
from tidewire.operators import articles, categories, channels, countries, links, mentions, monitoring, rankings, themes, words
from tidewire.session import checkpoint_dir
from tidewire.sources.tables import read_table

# ---------------------------------------------------------------- countries


def country_role_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per country in each actor role."""
    return countries.country_role_counts(read_table(spark, base, "feed_events"))


COUNTRY_ROLE_COUNTS_SQL = """
WITH a AS (SELECT Actor1CountryCode AS c, count(*) AS n FROM feed_events
           WHERE Actor1CountryCode IS NOT NULL GROUP BY 1),
     b AS (SELECT Actor2CountryCode AS c, count(*) AS n FROM feed_events
           WHERE Actor2CountryCode IS NOT NULL GROUP BY 1)
SELECT coalesce(a.c, b.c) AS country_code,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_actor1,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_actor2
FROM a FULL OUTER JOIN b ON a.c = b.c
"""


def _served(result: DataFrame, store, table: str, **write_options) -> DataFrame:
    """Write ``result`` as serving table ``table`` when a store is given, and
    return what the store now holds; otherwise return ``result`` itself."""
    if store is None:
        return result
    store.write(table, check_serving(table, result) if table in SERVING_TABLES else result, **write_options)
    return store.read(table)


def country_totals(spark: SparkSession, base: str, store=None) -> DataFrame:
    """Count as actor 1 plus count as actor 2, for countries seen in both roles.

    With a serving ``store`` the result is also written as ``top_events``.
    """
    return _served(countries.country_totals(read_table(spark, base, "feed_events")), store, "top_events")


COUNTRY_TOTALS_SQL = """
WITH a AS (SELECT Actor1CountryCode AS c, count(*) AS n FROM feed_events
           WHERE Actor1CountryCode IS NOT NULL GROUP BY 1),
     b AS (SELECT Actor2CountryCode AS c, count(*) AS n FROM feed_events
           WHERE Actor2CountryCode IS NOT NULL GROUP BY 1)
SELECT a.c AS country_code, CAST(a.n + b.n AS BIGINT) AS total
FROM a JOIN b ON a.c = b.c
"""


def top_countries(spark: SparkSession, base: str) -> DataFrame:
    """The ten countries most in the news."""
    return countries.top_countries(countries.country_totals(read_table(spark, base, "feed_events")))


TOP_COUNTRIES_SQL = f"""
SELECT * FROM ({COUNTRY_TOTALS_SQL}) t ORDER BY total DESC, country_code LIMIT 10
"""

# ---------------------------------------------------------------- mentions

# A mention id is its trimmed text when that is an optionally signed decimal integer.
_MENTION_ID_SQL = ("CASE WHEN regexp_full_match(trim(GLOBALEVENTID, ' \t\n\r'), '[+-]?[0-9]+') "
                   "THEN try_cast(trim(GLOBALEVENTID, ' \t\n\r') AS BIGINT) END")


def mentions_per_event(spark: SparkSession, base: str, store=None) -> DataFrame:
    """Mentions per event group, zero for events without mentions.

    With a serving ``store`` the rows are also written, in the serving types,
    as ``top_mentions`` partitioned by month (the returned rows stay as here).
    """
    result = mentions.mentions_per_event(read_table(spark, base, "feed_events"),
                                         read_table(spark, base, "feed_mentions"))
    if store is not None:
        checkpoint_dir(spark)
        result = result.checkpoint(eager=True)
        store.write("top_mentions", serving_projection(result), partition_by="year_month")
    return result


MENTIONS_PER_EVENT_SQL = f"""
WITH m AS (SELECT {_MENTION_ID_SQL} AS id FROM feed_mentions)
SELECT e.GLOBALEVENTID AS globaleventid,
       CAST(count(m.id) AS BIGINT) AS total,
       CAST(e.MonthYear AS VARCHAR) AS year_month,
       e.AvgTone AS avg_tone,
       e.EventCode AS event_code,
       e.MonthYear AS year_month_int
FROM feed_events e LEFT JOIN m ON e.GLOBALEVENTID = m.id
GROUP BY e.GLOBALEVENTID, e.MonthYear, e.AvgTone, e.EventCode
"""


def event_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Every event row joined to its mention rows, events without mentions kept."""
    return mentions.event_mentions(read_table(spark, base, "feed_events"),
                                   read_table(spark, base, "feed_mentions"))


EVENT_MENTIONS_SQL = f"""
SELECT e.GLOBALEVENTID, e.batch_id, m.MentionSourceName AS mention_source,
       m.MentionIdentifier AS mention_url, m.batch_id AS mention_batch_id
FROM feed_events e
LEFT JOIN (SELECT *, {_MENTION_ID_SQL} AS id FROM feed_mentions) m ON e.GLOBALEVENTID = m.id
"""


def top_mentioned_events(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-mentioned events."""
    return mentions.top_mentioned_events(mentions_per_event(spark, base))


TOP_MENTIONED_EVENTS_SQL = f"""
SELECT globaleventid AS val, total, year_month FROM ({MENTIONS_PER_EVENT_SQL}) t
ORDER BY total DESC, globaleventid, year_month, avg_tone, event_code LIMIT 10
"""


def monthly_tone(spark: SparkSession, base: str, store=None) -> DataFrame:
    """Average event tone per month, each event group once.

    With a serving ``store`` the result is also written as ``avg_tone_view``.
    """
    return _served(mentions.monthly_tone(read_table(spark, base, "feed_events")), store, "avg_tone_view")


MONTHLY_TONE_SQL = f"""
SELECT year_month, avg(avg_tone) AS tone FROM ({MENTIONS_PER_EVENT_SQL}) t GROUP BY year_month
"""

# ---------------------------------------------------------------- sources


def source_totals(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per source name: named rows and all rows."""
    return channels.source_totals(read_table(spark, base, "feed_mentions"))


SOURCE_TOTALS_SQL = """
SELECT MentionSourceName AS mention_source_name,
       CAST(count(MentionSourceName) AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS n_rows
FROM feed_mentions GROUP BY MentionSourceName
"""


def top_sources(spark: SparkSession, base: str, store=None) -> DataFrame:
    """The ten sources with the most mention rows, ranked.

    With a serving ``store`` the names and totals are also written as
    ``top_channels``.
    """
    ranked = channels.top_sources(channels.source_totals(read_table(spark, base, "feed_mentions")))
    if store is None:
        return ranked
    write_sources(store, ranked)
    return store.read("top_channels_view")


TOP_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, mention_source_name ASC NULLS LAST) AS INTEGER) AS rank,
       mention_source_name, total
FROM ({SOURCE_TOTALS_SQL}) t
ORDER BY n_rows DESC, mention_source_name ASC NULLS LAST LIMIT 10
"""


def top_sources_served(spark: SparkSession, base: str) -> DataFrame:
    """The three sources the dashboard shows."""
    return channels.top_sources_served(top_sources(spark, base))


TOP_SOURCES_SERVED_SQL = f"SELECT * FROM ({TOP_SOURCES_SQL}) t WHERE rank <= 3"

# ---------------------------------------------------------------- categories


def category_list(spark: SparkSession, base: str) -> DataFrame:
    """Event categories by code."""
    return categories.category_list(read_table(spark, base, "event_categories"))


CATEGORY_LIST_SQL = "SELECT code, description FROM event_categories ORDER BY code"


def subcategory_list(spark: SparkSession, base: str) -> DataFrame:
    """Event subcategories by code."""
    return categories.subcategory_list(read_table(spark, base, "event_subcategories"))


SUBCATEGORY_LIST_SQL = "SELECT code, description, category FROM event_subcategories ORDER BY code"


def category_trend(spark: SparkSession, base: str, year: str = "2019") -> DataFrame:
    """Mentions per category and month within one year."""
    per_event = mentions.mentions_per_event(read_table(spark, base, "feed_events"),
                                            read_table(spark, base, "feed_mentions"))
    return categories.category_trend(per_event, read_table(spark, base, "event_categories"), year)


CATEGORY_TREND_SQL = f"""
SELECT c.description, CAST(sum(t.total) AS BIGINT) AS total,
       lower(strftime(make_date(CAST(substr(t.year_month, 1, 4) AS INTEGER),
                                CAST(substr(t.year_month, 5, 2) AS INTEGER), 1), '%b')) AS m
FROM ({MENTIONS_PER_EVENT_SQL}) t
JOIN event_categories c ON substr(t.event_code, 1, 2) = c.code
WHERE t.year_month LIKE '2019%'
GROUP BY c.description, t.year_month
"""

# ---------------------------------------------------------------- words

# The feed tokens of a text: maximal runs of ASCII letters and digits.
_FEED_TOKENS_SQL = "unnest(regexp_extract_all(NewsText, '[A-Za-z0-9]+'))"


def word_counts(spark: SparkSession, base: str, batch_id: str | None = None, store=None) -> DataFrame:
    """Word counts over all article texts (or one batch's).

    With a serving ``store`` the result is also written as ``news_to_show``.
    """
    news = read_table(spark, base, "feed_news")
    if batch_id is not None:
        news = news.where(news["batch_id"] == batch_id)
    return _served(words.word_counts(news), store, "news_to_show")


def word_counts_sql(condition: str = "TRUE") -> str:
    """Word counts over the news rows meeting ``condition``."""
    return f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_FEED_TOKENS_SQL} AS word FROM feed_news WHERE NewsText IS NOT NULL AND ({condition})) t
WHERE lower(word) NOT IN {sql_list()}
GROUP BY word
"""


WORD_COUNTS_SQL = word_counts_sql()


def top_words(spark: SparkSession, base: str, store=None) -> DataFrame:
    """The 200 most frequent words.

    With a serving ``store`` the result is also written as ``news_to_show_view``.
    """
    return _served(words.top_words(word_counts(spark, base)), store, "news_to_show_view")


TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) t ORDER BY count DESC, word LIMIT 200"


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 200 most frequent words, counted on a shortlist."""
    return words.approx_top_words(read_table(spark, base, "feed_news"))


def text_without_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Each article text rebuilt from its kept words."""
    return words.text_without_stopwords(read_table(spark, base, "feed_news"))


TEXT_WITHOUT_STOPWORDS_SQL = f"""
SELECT SOURCEURL, SQLDATE, batch_id,
       array_to_string(list_filter(regexp_extract_all(NewsText, '[A-Za-z0-9]+'),
                                   lambda w: lower(w) NOT IN {sql_list()}), ' ') AS clean_text
FROM feed_news WHERE NewsText IS NOT NULL
"""

# ---------------------------------------------------------------- articles


def article_lookup(spark: SparkSession, base: str, sqldate: int | None = None,
                   hash_url: str | None = None) -> DataFrame:
    """Stored rows of one article.  Without arguments, the article of the
    greatest event date and key among stored rows is looked up."""
    news = read_table(spark, base, "feed_news")
    if sqldate is None or hash_url is None:
        key = (news.where(news["HashURL"].isNotNull())
               .orderBy(news["SQLDATE"].desc(), news["HashURL"].desc()).select("SQLDATE", "HashURL").first())
        if key is None:
            return news.limit(0)
        sqldate, hash_url = key["SQLDATE"], key["HashURL"]
    return articles.article_lookup(news, sqldate, hash_url)


ARTICLE_LOOKUP_SQL = """
SELECT n.* FROM feed_news n
JOIN (SELECT SQLDATE, HashURL FROM feed_news WHERE HashURL IS NOT NULL
      ORDER BY SQLDATE DESC, HashURL DESC LIMIT 1) k
  ON n.SQLDATE = k.SQLDATE AND n.HashURL = k.HashURL
"""


def article_terms(spark: SparkSession, base: str) -> DataFrame:
    """Term frequencies of every article."""
    return articles.article_terms(read_table(spark, base, "feed_news")).drop("rank")


_ARTICLE_TEXT_SQL = """
SELECT HashURL, SQLDATE, max(NewsText) AS NewsText FROM feed_news n
WHERE NewsText IS NOT NULL AND HashURL IS NOT NULL AND SQLDATE IS NOT NULL
  AND batch_id = (SELECT max(batch_id) FROM feed_news x
                  WHERE x.HashURL = n.HashURL AND x.SQLDATE = n.SQLDATE AND x.NewsText IS NOT NULL)
GROUP BY HashURL, SQLDATE
"""

ARTICLE_TERMS_SQL = f"""
SELECT HashURL, SQLDATE, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT HashURL, SQLDATE,
             unnest(regexp_extract_all(regexp_replace(replace(NewsText, chr(10), ' '), '[^A-Za-z ]', '', 'g'),
                                       '[A-Za-z]+')) AS word
      FROM ({_ARTICLE_TEXT_SQL}) a) t
WHERE word NOT IN {sql_list()}
GROUP BY HashURL, SQLDATE, word
"""


def article_top_terms(spark: SparkSession, base: str) -> DataFrame:
    """The 30 most frequent terms of every article."""
    return articles.article_top_terms(articles.article_terms(read_table(spark, base, "feed_news")))


ARTICLE_TOP_TERMS_SQL = f"""
SELECT HashURL, SQLDATE, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY HashURL, SQLDATE ORDER BY count DESC, word) AS rank
  FROM ({ARTICLE_TERMS_SQL}) t) r
WHERE rank <= 30
"""


def normalise_text(spark: SparkSession, base: str) -> DataFrame:
    """Article texts in storage form."""
    return articles.normalise_news(read_table(spark, base, "feed_news"))


NORMALISE_TEXT_SQL = """
SELECT SOURCEURL, SQLDATE, batch_id, replace(replace(NewsText, chr(10), ''), '"', '''') AS NewsText
FROM feed_news
"""

# ---------------------------------------------------------------- links


def url_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every event row with its URL key."""
    return links.url_keys(read_table(spark, base, "feed_events"))


URL_KEYS_SQL = "SELECT GLOBALEVENTID, batch_id, SOURCEURL, md5(SOURCEURL) AS HashURL FROM feed_events"


def distinct_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (batch, URL, event date) links to fetch."""
    return links.distinct_links(read_table(spark, base, "feed_events"))


DISTINCT_LINKS_SQL = """
SELECT batch_id, SOURCEURL, md5(SOURCEURL) AS HashURL, SQLDATE
FROM (SELECT DISTINCT batch_id, SOURCEURL, SQLDATE FROM feed_events) t
"""


def events_with_articles(spark: SparkSession, base: str) -> DataFrame:
    """Every event row with the stored article text it points to."""
    return links.events_with_articles(read_table(spark, base, "feed_events"),
                                      read_table(spark, base, "feed_news"))


EVENTS_WITH_ARTICLES_SQL = """
WITH n AS (
  SELECT batch_id, SQLDATE, HashURL, length(NewsText) AS len, md5(NewsText) AS h,
         row_number() OVER (PARTITION BY batch_id, SQLDATE, HashURL
                            ORDER BY length(NewsText) DESC, md5(NewsText)) AS r
  FROM feed_news WHERE NewsText IS NOT NULL)
SELECT e.GLOBALEVENTID, e.batch_id, e.SQLDATE, md5(e.SOURCEURL) AS HashURL,
       n.len IS NOT NULL AS has_text, CAST(n.len AS INTEGER) AS text_length, n.h AS text_md5
FROM feed_events e
LEFT JOIN n ON n.r = 1 AND n.batch_id = e.batch_id AND n.SQLDATE = e.SQLDATE
           AND n.HashURL = md5(e.SOURCEURL)
"""


def batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch counts of events, mentions and distinct links."""
    return links.batch_counts(read_table(spark, base, "feed_events"),
                              read_table(spark, base, "feed_mentions"))


BATCH_COUNTS_SQL = """
WITH b AS (SELECT batch_id FROM feed_events UNION SELECT batch_id FROM feed_mentions),
     e AS (SELECT batch_id, count(*) AS n FROM feed_events GROUP BY 1),
     l AS (SELECT batch_id, count(*) AS n
           FROM (SELECT DISTINCT batch_id, SOURCEURL, SQLDATE FROM feed_events) d GROUP BY 1),
     m AS (SELECT batch_id, count(*) AS n FROM feed_mentions GROUP BY 1)
SELECT b.batch_id, CAST(coalesce(e.n, 0) AS BIGINT) AS events,
       CAST(coalesce(m.n, 0) AS BIGINT) AS mentions, CAST(coalesce(l.n, 0) AS BIGINT) AS links
FROM b LEFT JOIN e ON b.batch_id = e.batch_id LEFT JOIN l ON b.batch_id = l.batch_id
       LEFT JOIN m ON b.batch_id = m.batch_id
"""


def approx_distinct_links(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct article URLs per batch."""
    return links.approx_distinct_links(read_table(spark, base, "feed_events"))


def batch_time_parts(spark: SparkSession, base: str) -> DataFrame:
    """Time parts of every batch id of events, mentions and news."""
    return links.batch_time_parts(*(read_table(spark, base, t)
                                    for t in ("feed_events", "feed_mentions", "feed_news")))


BATCH_TIME_PARTS_SQL = """
WITH b AS (SELECT batch_id FROM feed_events UNION SELECT batch_id FROM feed_mentions
           UNION SELECT batch_id FROM feed_news),
     t AS (SELECT batch_id,
                  CASE WHEN regexp_full_match(substr(batch_id, 1, 12), '[0-9]{12}')
                       THEN try_strptime(substr(batch_id, 1, 12), '%Y%m%d%H%M') END AS ts
           FROM b)
SELECT batch_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, ts AS batch_time
FROM t
"""


def extract_articles(spark: SparkSession, base: str) -> DataFrame:
    """Story text of every fetched page."""
    return links.extract_articles(read_table(spark, base, "fetched_pages"))


# ---------------------------------------------------------------- feed health


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per host: how the article fetches ended."""
    return monitoring.fetch_outcomes(read_table(spark, base, "fetched_pages"))


FETCH_OUTCOMES_SQL = """
WITH u AS (
  SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS host, url,
         count(*) AS n,
         count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok,
         count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS c4,
         count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS c5,
         count(*) FILTER (WHERE http_status IS NULL) AS na
  FROM fetched_pages GROUP BY 1, 2)
SELECT host, CAST(sum(n) AS BIGINT) AS attempts, CAST(count(*) AS BIGINT) AS urls,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS retried_urls, CAST(sum(ok) AS BIGINT) AS ok,
       CAST(sum(c4) AS BIGINT) AS client_error, CAST(sum(c5) AS BIGINT) AS server_error,
       CAST(sum(na) AS BIGINT) AS no_answer
FROM u GROUP BY host
"""


def mention_delays(spark: SparkSession, base: str) -> DataFrame:
    """Mentions per landing delay, in 15-minute batches."""
    return monitoring.mention_delays(read_table(spark, base, "feed_mentions"))


MENTION_DELAYS_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(MentionTimeDate, '[0-9]{14}')
              THEN try_strptime(MentionTimeDate, '%Y%m%d%H%M%S') END AS m,
         CASE WHEN regexp_full_match(substr(batch_id, 1, 12), '[0-9]{12}')
              THEN try_strptime(substr(batch_id, 1, 12), '%Y%m%d%H%M') END AS b
  FROM feed_mentions)
SELECT CAST(floor((epoch(b) - epoch(m)) / 900) AS INTEGER) AS delay, CAST(count(*) AS BIGINT) AS mentions
FROM t WHERE m IS NOT NULL AND b IS NOT NULL GROUP BY 1
"""


def country_monthly_tone(spark: SparkSession, base: str) -> DataFrame:
    """Events and mean tone per actor-1 country and month."""
    return countries.country_monthly_tone(read_table(spark, base, "feed_events"))


COUNTRY_MONTHLY_TONE_SQL = """
SELECT Actor1CountryCode AS country_code, CAST(MonthYear AS VARCHAR) AS year_month,
       CAST(count(*) AS BIGINT) AS events, avg(AvgTone) AS tone
FROM feed_events WHERE Actor1CountryCode IS NOT NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------- rankings, themes, category words


def full_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Every event by mentions, country by events and word by use, from first to last place."""
    def part(name: str, rows: DataFrame, item: str, total: str, number=F.lit(None)) -> DataFrame:
        return rows.select(F.lit(name).alias("ranking"), F.col(item).cast("string").alias("item"),
                           F.col(total).alias("total"), number.cast("long").alias("_number"))

    rows = (part("events", mentions_per_event(spark, base), "globaleventid", "total", F.col("globaleventid"))
            .unionByName(part("countries", country_totals(spark, base), "country_code", "total"))
            .unionByName(part("words", word_counts(spark, base), "word", "count")))
    placed = rankings.with_positions(rows, "ranking", [F.desc("total"), F.asc("_number"), F.asc("item")])
    return placed.select("ranking", "position", "item", "total")


FULL_RANKINGS_SQL = f"""
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY total DESC, number, item) AS position, item, total
FROM (SELECT 'events' AS ranking, CAST(globaleventid AS VARCHAR) AS item, total, globaleventid AS number
      FROM ({MENTIONS_PER_EVENT_SQL}) e
      UNION ALL SELECT 'countries', country_code, total, NULL FROM ({COUNTRY_TOTALS_SQL}) c
      UNION ALL SELECT 'words', word, count, NULL FROM ({WORD_COUNTS_SQL}) w) r
"""


def theme_trends(spark: SparkSession, base: str) -> DataFrame:
    """Documents, share of the day's news and mean tone per theme and day."""
    return themes.theme_trends(read_table(spark, base, "feed_gkg"))


THEME_TRENDS_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS doc, V1THEMES,
         CASE WHEN regexp_full_match(substr(V2_1DATE, 1, 8), '[0-9]{8}')
              THEN CAST(try_strptime(substr(V2_1DATE, 1, 8), '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(trim(split_part(V1_5TONE, ',', 1)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(split_part(V1_5TONE, ',', 1)) AS DOUBLE) END AS tone
  FROM feed_gkg),
 t AS (SELECT DISTINCT doc, day, tone, theme
       FROM (SELECT doc, day, tone, unnest(string_split(V1THEMES, ';')) AS theme FROM d WHERE day IS NOT NULL) u
       WHERE theme <> '')
SELECT day, theme, count(*) AS documents, count(*) / (SELECT count(*) FROM d WHERE d.day = t.day) AS share, avg(tone) AS tone
FROM t GROUP BY day, theme
"""


def category_words(spark: SparkSession, base: str) -> DataFrame:
    """Words that set the articles of each event category apart."""
    return categories.category_words(read_table(spark, base, "feed_events"), read_table(spark, base, "feed_news"),
                                     read_table(spark, base, "event_categories"))


CATEGORY_WORDS_SQL = f"""
WITH a AS (SELECT DISTINCT n.SOURCEURL AS url, c.code FROM feed_news n JOIN feed_events e ON e.SOURCEURL = n.SOURCEURL
           JOIN event_categories c ON c.code = substr(e.EventCode, 1, 2) WHERE n.NewsText IS NOT NULL),
     w AS (SELECT DISTINCT url, word FROM (SELECT SOURCEURL AS url, {_FEED_TOKENS_SQL} AS word FROM feed_news) t
           WHERE lower(word) NOT IN {sql_list()} AND url IN (SELECT url FROM a)),
     o AS (SELECT word, count(*) / (SELECT count(DISTINCT url) FROM a) AS share FROM w GROUP BY word),
     s AS (SELECT code, count(*) AS n FROM a GROUP BY code),
     h AS (SELECT a.code, w.word, count(*) AS articles FROM a JOIN w ON a.url = w.url GROUP BY a.code, w.word)
SELECT h.code, c.description, h.word, h.articles, h.articles / s.n AS share, h.articles / s.n / o.share AS lift
FROM h JOIN s ON h.code = s.code JOIN o ON h.word = o.word JOIN (SELECT DISTINCT code, description FROM event_categories) c ON h.code = c.code
"""
