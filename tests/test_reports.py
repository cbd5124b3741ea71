"""Every report equals its plain-SQL statement, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_matches_sql
from tidewire.plans import coverage, reports, runs

CASES = [
    ("country_role_counts", reports.country_role_counts, reports.COUNTRY_ROLE_COUNTS_SQL),
    ("country_totals", reports.country_totals, reports.COUNTRY_TOTALS_SQL),
    ("top_countries", reports.top_countries, reports.TOP_COUNTRIES_SQL),
    ("mentions_per_event", reports.mentions_per_event, reports.MENTIONS_PER_EVENT_SQL),
    ("event_mentions", reports.event_mentions, reports.EVENT_MENTIONS_SQL),
    ("top_mentioned_events", reports.top_mentioned_events, reports.TOP_MENTIONED_EVENTS_SQL),
    ("monthly_tone", reports.monthly_tone, reports.MONTHLY_TONE_SQL),
    ("source_totals", reports.source_totals, reports.SOURCE_TOTALS_SQL),
    ("top_sources", reports.top_sources, reports.TOP_SOURCES_SQL),
    ("top_sources_served", reports.top_sources_served, reports.TOP_SOURCES_SERVED_SQL),
    ("category_list", reports.category_list, reports.CATEGORY_LIST_SQL),
    ("subcategory_list", reports.subcategory_list, reports.SUBCATEGORY_LIST_SQL),
    ("category_trend", reports.category_trend, reports.CATEGORY_TREND_SQL),
    ("word_counts", reports.word_counts, reports.WORD_COUNTS_SQL),
    ("top_words", reports.top_words, reports.TOP_WORDS_SQL),
    ("text_without_stopwords", reports.text_without_stopwords, reports.TEXT_WITHOUT_STOPWORDS_SQL),
    ("article_lookup", reports.article_lookup, reports.ARTICLE_LOOKUP_SQL),
    ("article_terms", reports.article_terms, reports.ARTICLE_TERMS_SQL),
    ("article_top_terms", reports.article_top_terms, reports.ARTICLE_TOP_TERMS_SQL),
    ("normalise_text", reports.normalise_text, reports.NORMALISE_TEXT_SQL),
    ("url_keys", reports.url_keys, reports.URL_KEYS_SQL),
    ("distinct_links", reports.distinct_links, reports.DISTINCT_LINKS_SQL),
    ("events_with_articles", reports.events_with_articles, reports.EVENTS_WITH_ARTICLES_SQL),
    ("batch_counts", reports.batch_counts, reports.BATCH_COUNTS_SQL),
    ("batch_time_parts", reports.batch_time_parts, reports.BATCH_TIME_PARTS_SQL),
    ("fetch_outcomes", reports.fetch_outcomes, reports.FETCH_OUTCOMES_SQL),
    ("mention_delays", reports.mention_delays, reports.MENTION_DELAYS_SQL),
    ("country_monthly_tone", reports.country_monthly_tone, reports.COUNTRY_MONTHLY_TONE_SQL),
    ("full_rankings", reports.full_rankings, reports.FULL_RANKINGS_SQL),
    ("theme_trends", reports.theme_trends, reports.THEME_TRENDS_SQL),
    ("category_words", reports.category_words, reports.CATEGORY_WORDS_SQL),
    ("source_leads", coverage.source_leads, coverage.SOURCE_LEADS_SQL),
    ("event_dossiers", coverage.event_dossiers, coverage.EVENT_DOSSIERS_SQL),
    ("news_surges", coverage.news_surges, coverage.NEWS_SURGES_SQL),
    ("feed_gaps", coverage.feed_gaps, coverage.FEED_GAPS_SQL),
    ("serving_query", runs.serving_query, runs.SERVING_QUERY_SQL),
    ("manifest_select", runs.manifest_select, runs.MANIFEST_SELECT_SQL),
    ("latest_batch", runs.latest_batch, runs.LATEST_BATCH_SQL),
    ("validate_events", runs.validate_events, runs.VALIDATE_EVENTS_SQL),
    ("validate_mentions", runs.validate_mentions, runs.VALIDATE_MENTIONS_SQL),
    ("serving_projection", runs.serving_projection, runs.SERVING_PROJECTION_SQL),
    ("stats_job", runs.stats_job, runs.STATS_JOB_SQL),
    ("refresh_derived", runs.refresh_derived, runs.REFRESH_DERIVED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, query, sql):
    base = os.path.join(data_root, folder)
    assert_matches_sql(query(spark, base), base, sql)


def test_flagship_on_smallest_tables(spark, sf0001):
    df = reports.top_countries(spark, sf0001)
    assert df.columns == ["country_code", "total"]
    assert_matches_sql(df, sf0001, reports.TOP_COUNTRIES_SQL, ordered=True)
