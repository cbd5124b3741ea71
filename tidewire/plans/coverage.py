"""Reports on how the news covers events, and on holes in the landed feed.

As in ``reports``, each function takes a session and the folder holding the
tables, and each ``*_SQL`` constant states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions.stopwords import sql_list
from tidewire.operators import coverage, monitoring
from tidewire.plans.reports import _FEED_TOKENS_SQL
from tidewire.plans.runs import MANIFEST_SELECT_SQL, manifest_select
from tidewire.session import run_dir
from tidewire.sources.tables import read_table

_MENTION_ID_SQL = """CASE WHEN regexp_full_match(trim(GLOBALEVENTID, ' \t\n\r'), '[+-]?[0-9]+')
     THEN try_cast(trim(GLOBALEVENTID, ' \t\n\r') AS BIGINT) END"""
_MENTION_TIME_SQL = """CASE WHEN regexp_full_match(MentionTimeDate, '[0-9]{14}')
     THEN try_strptime(MentionTimeDate, '%Y%m%d%H%M%S') END"""


def source_leads(spark: SparkSession, base: str) -> DataFrame:
    """Which sources break the news: events reported, times first and median delay in minutes."""
    return coverage.source_leads(read_table(spark, base, "feed_events"), read_table(spark, base, "feed_mentions"))


SOURCE_LEADS_SQL = f"""
WITH m AS (SELECT {_MENTION_ID_SQL} AS id, MentionSourceName AS source, {_MENTION_TIME_SQL} AS t FROM feed_mentions),
     r AS (SELECT id, source, min(t) AS t FROM m WHERE source IS NOT NULL AND t IS NOT NULL
           AND id IN (SELECT GLOBALEVENTID FROM feed_events) GROUP BY id, source),
     b AS (SELECT *, min(t) OVER (PARTITION BY id) AS first, count(*) OVER (PARTITION BY id) AS n FROM r)
SELECT source AS mention_source_name, count(*) AS events, count(*) FILTER (WHERE t = first) AS firsts,
       median((epoch(t) - epoch(first)) / 60) AS median_delay
FROM b WHERE n > 1 GROUP BY source
"""


def event_dossiers(spark: SparkSession, base: str) -> DataFrame:
    """All that the feed knows of each event: documents, sources, times, best text and themes."""
    return coverage.event_dossiers(*(read_table(spark, base, t) for t in ("feed_events", "feed_mentions", "feed_news", "feed_gkg")))


EVENT_DOSSIERS_SQL = f"""
WITH ids AS (SELECT DISTINCT GLOBALEVENTID AS id FROM feed_events),
     m AS (SELECT {_MENTION_ID_SQL} AS id, MentionSourceName AS source, MentionIdentifier AS url, {_MENTION_TIME_SQL} AS t FROM feed_mentions),
     d AS (SELECT GLOBALEVENTID AS id, SOURCEURL AS url FROM feed_events WHERE SOURCEURL IS NOT NULL
           UNION SELECT id, url FROM m WHERE url IS NOT NULL),
     x AS (SELECT SOURCEURL AS url, max(length(NewsText)) AS n FROM feed_news WHERE NewsText IS NOT NULL GROUP BY 1),
     best AS (SELECT id, url, n FROM d JOIN x USING (url) QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, url) = 1),
     h AS (SELECT DISTINCT V2DOCUMENTIDENTIFIER AS url, unnest(string_split(V1THEMES, ';')) AS theme FROM feed_gkg),
     c AS (SELECT id, theme, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, theme) AS place
           FROM d JOIN h USING (url) WHERE theme <> '' GROUP BY id, theme)
SELECT ids.id AS GLOBALEVENTID, (SELECT count(*) FROM d WHERE d.id = ids.id) AS documents,
       (SELECT count(DISTINCT source) FROM m WHERE m.id = ids.id) AS sources,
       (SELECT min(t) FROM m WHERE m.id = ids.id) AS first_mention, (SELECT max(t) FROM m WHERE m.id = ids.id) AS last_mention,
       (SELECT count(*) FROM d JOIN x USING (url) WHERE d.id = ids.id) AS texts, best.url AS text_url, CAST(best.n AS INTEGER) AS text_length,
       (SELECT string_agg(theme, ';' ORDER BY place) FROM c WHERE c.id = ids.id AND place <= 5) AS themes
FROM ids LEFT JOIN best ON best.id = ids.id
"""


def news_surges(spark: SparkSession, base: str) -> DataFrame:
    """Countries, categories, themes and words per day, against the week before."""
    return coverage.news_surges(*(read_table(spark, base, t) for t in ("feed_events", "feed_gkg", "feed_news")))


_DAY_SQL = "CAST(try_strptime(substr(batch_id, 1, 8), '%Y%m%d') AS DATE) AS day"

NEWS_SURGES_SQL = f"""
WITH f AS (
  SELECT 'country' AS kind, unnest([Actor1CountryCode, Actor2CountryCode]) AS item, {_DAY_SQL}, SOURCEURL AS url FROM feed_events
  UNION SELECT 'category', EventRootCode, {_DAY_SQL}, SOURCEURL FROM feed_events
  UNION SELECT * FROM (SELECT 'theme', unnest(string_split(V1THEMES, ';')) AS item, {_DAY_SQL}, V2DOCUMENTIDENTIFIER FROM feed_gkg) t WHERE item <> ''
  UNION SELECT * FROM (SELECT 'word', {_FEED_TOKENS_SQL} AS item, {_DAY_SQL}, SOURCEURL FROM feed_news) w WHERE lower(item) NOT IN {sql_list()}),
 starts AS (SELECT unnest(['country', 'category']) AS kind, min(batch_id) AS b FROM feed_events
            UNION ALL SELECT 'theme', min(batch_id) FROM feed_gkg UNION ALL SELECT 'word', min(batch_id) FROM feed_news),
 c AS (SELECT kind, item, day, count(*) AS articles FROM f WHERE item IS NOT NULL AND url IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
 u AS (SELECT *, coalesce(sum(articles) OVER (PARTITION BY kind, item ORDER BY day
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7 AS usual FROM c)
SELECT u.kind, item, day, articles, usual, articles >= 5 AND articles >= 3 * usual AS surge
FROM u JOIN starts s ON s.kind = u.kind WHERE day >= strptime(substr(b, 1, 8), '%Y%m%d') + INTERVAL 7 DAY
"""


def feed_gaps(spark: SparkSession, base: str, first: str | None = None, last: str | None = None, out: str | None = None) -> DataFrame:
    """Runs of quarter hours that never landed, per archive kind, from ``first`` to ``last``.

    The manifest lines of the listed archives among them are written to
    ``<out>``, ready for a new download.
    """
    selected = manifest_select(spark, base)
    landed = {"export": "feed_events", "mentions": "feed_mentions", "gkg": "feed_gkg"}
    states = monitoring.slot_states(selected, {kind: read_table(spark, base, t) for kind, t in landed.items()}, first, last)
    monitoring.missing_lines(selected, states).write.text(f"{out or run_dir(spark, 'missing-archives')}")
    return monitoring.feed_gaps(states)


FEED_GAPS_SQL = f"""
WITH k AS (SELECT * FROM (VALUES ('export', '.export.CSV.zip'), ('mentions', '.mentions.CSV.zip'), ('gkg', '.gkg.csv.zip')) v(kind, suffix)),
     l AS (SELECT DISTINCT kind, try_strptime(batch_id, '%Y%m%d%H%M%S') AS t FROM ({MANIFEST_SELECT_SQL}) s JOIN k ON file_name = batch_id || suffix
           WHERE regexp_full_match(batch_id, '[0-9]{{10}}(00|15|30|45)00')),
     there AS (SELECT DISTINCT 'export' AS kind, batch_id FROM feed_events UNION SELECT 'mentions', batch_id FROM feed_mentions
               UNION SELECT 'gkg', batch_id FROM feed_gkg),
     slots AS (SELECT kind, unnest(generate_series((SELECT min(t) FROM l), (SELECT max(t) FROM l), INTERVAL 15 MINUTE)) AS t FROM k),
     miss AS (SELECT s.kind, s.t, l.t IS NOT NULL AS listed FROM slots s LEFT JOIN l ON l.kind = s.kind AND l.t = s.t
              WHERE (s.kind, strftime(s.t, '%Y%m%d%H%M%S')) NOT IN (SELECT (kind, batch_id) FROM there)),
     runs AS (SELECT *, t - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY kind, listed ORDER BY t) AS run FROM miss)
SELECT kind, strftime(min(t), '%Y%m%d%H%M%S') AS first_batch, strftime(max(t), '%Y%m%d%H%M%S') AS last_batch, listed, count(*) AS slots
FROM runs GROUP BY kind, listed, run
"""
