"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from tidewire.plans import reports
from tidewire.schemas import NEWS
from tidewire.sources import batches


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_totals_scans_events_once_with_two_columns(spark, sf001):
    plan = _plan(reports.country_totals(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<Actor1CountryCode:string,Actor2CountryCode:string>" in scans[0]


@pytest.mark.parametrize("name", [
    "country_totals", "mentions_per_event", "event_mentions", "source_totals", "category_trend",
    "word_counts", "article_terms", "article_top_terms", "events_with_articles", "batch_counts",
    "extract_articles", "text_without_stopwords", "monthly_tone", "batch_time_parts",
])
def test_reports_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, name


def test_article_lookup_pushes_its_filter_to_the_scan(spark, sf001):
    plan = _plan(reports.article_lookup(spark, sf001, 20190601, "abc"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(SQLDATE,20190601)" in scan and "EqualTo(HashURL,abc)" in scan


def test_batch_reads_prune_folders(spark, scratch):
    df = spark.createDataFrame([("u", "h", 20190601, "t", "20190601000000"),
                                ("v", "k", 20190601, "s", "20190601001500")],
                               "SOURCEURL string, HashURL string, SQLDATE int, NewsText string, batch_id string")
    batches.write_batches(df, f"{scratch}/news")
    read = batches.read_batches(spark, f"{scratch}/news", NEWS, batch_ids=["20190601001500"])
    plan = _plan(read)
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "20190601001500" in plan
    assert read.count() == 1
