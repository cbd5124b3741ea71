"""Batch jobs: dashboard feeds, gather and the one-batch run."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from compare import duck
from tidewire.plans import jobs, reports, runs
from tidewire.sources.tables import read_table


def test_dashboard_feeds_are_the_reports_as_json(spark, sf001, scratch):
    feeds = runs.dashboard_feeds(spark, sf001, out=f"{scratch}/feeds").toPandas()
    by_feed = {name: [json.loads(r) for r in grp.sort_values("position").record]
               for name, grp in feeds.groupby("feed")}
    assert set(by_feed) == {"categories", "subcategories", "countries", "tone", "channels", "words"}
    expected = {
        "categories": duck(sf001, reports.CATEGORY_LIST_SQL),
        "subcategories": duck(sf001, reports.SUBCATEGORY_LIST_SQL),
        "countries": duck(sf001, reports.TOP_COUNTRIES_SQL),
        "tone": duck(sf001, reports.MONTHLY_TONE_SQL + " ORDER BY year_month"),
        "channels": duck(sf001, reports.TOP_SOURCES_SERVED_SQL + " ORDER BY rank"),
        "words": duck(sf001, reports.TOP_WORDS_SQL),
    }
    for name, frame in expected.items():
        want = [{k: (None if v != v else v) for k, v in rec.items()} for rec in frame.to_dict("records")]
        got = by_feed[name]
        assert len(got) == len(want), name
        for g, w in zip(got, want):
            assert set(g) == set(w), name
            for key in g:
                if isinstance(w[key], float):
                    assert abs(g[key] - w[key]) < 1e-9
                else:
                    assert g[key] == (int(w[key]) if hasattr(w[key], "item") else w[key]), (name, key)
    assert all(len(set(g)) > 0 for g in by_feed["channels"])
    written = spark.read.text(f"{scratch}/feeds").collect()
    assert len(written) == 6 and all(json.loads(r["value"]) for r in written)


def test_gather_keeps_every_link_and_lands_the_batch(spark, sf001, scratch):
    news = runs.gather_job(spark, sf001, out=scratch)
    batch = news.first()["batch_id"]
    links = duck(sf001, f"SELECT DISTINCT SOURCEURL, SQLDATE FROM feed_events WHERE batch_id = '{batch}'")
    assert news.count() == len(links)
    assert news.where(F.col("NewsText").contains("\n") | F.col("NewsText").contains('"')).count() == 0
    again = runs.gather_job(spark, sf001, batch_id=batch, out=scratch)
    assert again.count() == len(links)
    assert spark.read.parquet(f"{scratch}/events").where(F.col("batch_id") == batch).count() == \
        duck(sf001, f"SELECT count(*) AS n FROM feed_events WHERE batch_id = '{batch}'").n[0]


def test_gathering_a_batch_without_rows_counts_none(spark, sf0001, scratch):
    events, mentions = (read_table(spark, sf0001, t) for t in ("feed_events", "feed_mentions"))
    no_pages = lambda urls: urls.select(F.col("SOURCEURL").alias("url"), F.lit(None).cast("string").alias("text"))
    got = jobs.gather(spark, events, mentions, no_pages, "20990101000000", scratch)
    assert (got.events, got.mentions, got.links, got.texts, got.news.count()) == (0, 0, 0, 0, 0)


def test_batch_run_twice_replaces_outputs_and_adds_a_version(spark, sf001, scratch):
    first = runs.batch_run(spark, sf001, out=scratch).first()
    second = runs.batch_run(spark, sf001, out=scratch).first()
    assert first["version"] == 1 and second["version"] == 2
    for col in ("batch_id", "events", "mentions", "links", "texts"):
        assert first[col] == second[col]
    b = first["batch_id"]
    n = duck(sf001, f"SELECT count(*) AS n FROM feed_events WHERE batch_id = '{b}'").n[0]
    assert first["events"] == n
    assert spark.read.parquet(f"{scratch}/enriched/events").count() == n


def test_stored_feeds_equal_the_dashboard_feeds(spark, sf001, scratch):
    news = read_table(spark, sf001, "feed_news")
    newest = news.agg(F.max("batch_id")).first()[0]
    got = runs.serving_feeds_from_store(spark, sf001, out=scratch)
    want = jobs.dashboard_feeds(*(read_table(spark, sf001, t) for t in ("feed_events", "feed_mentions")),
                                news.where(F.col("batch_id") == newest),
                                *(read_table(spark, sf001, t) for t in ("event_categories", "event_subcategories")))

    def records(df):
        found = {(r.feed, r.position): json.loads(r.record) for r in df.collect()}
        return {k: {c: round(v, 6) if isinstance(v, float) else v for c, v in rec.items()} for k, rec in found.items()}

    assert records(got) == records(want)


def test_empty_feeds_are_written_as_empty_arrays(spark, scratch):
    jobs.write_feeds(spark.createDataFrame([("tone", 1, "{}")], "feed string, position int, record string"), scratch)
    assert {r.feed: r.value for r in spark.read.text(scratch).collect()} == {f: "[{}]" if f == "tone" else "[]" for f in jobs.FEEDS}


def test_repair_takes_texts_from_other_batches_before_fetching(spark, scratch):
    # The links and texts are made up for the test.
    from tidewire.plans.repair import repair_news
    from tidewire.schemas import NEWS, with_batch
    from tidewire.sources import batches
    link = "SOURCEURL string, SQLDATE int, batch_id string"
    events = spark.createDataFrame([("own", None, "B1"), ("lost", 1, "B1"), ("lost", 1, "B1"), ("lost", 2, "B2"), ("new", 1, "B2"),
                                    ("gone", 1, "B2"), (None, 1, "B2")], link)
    batches.write_batches(spark.createDataFrame([
        ("own", None, None, "b", "B1"), ("own", None, None, "a", "B1"), ("own", "k", None, None, "B1"), ("lost", None, 1, None, "B1"),
        ("lost", "k", 9, "short", "B3"), ("lost", "k", 8, "longer", "B3"), ("lost", "k", 8, "longest of all", "B0")], with_batch(NEWS)), f"{scratch}/news")
    asked = []

    def pages(urls):
        asked.append(sorted(r[0] for r in urls.collect()))
        return spark.createDataFrame([("new", "page")], "url string, text string")

    def run(name):
        got = repair_news(spark, events, f"{scratch}/news", pages, f"{scratch}/{name}")
        return sorted((r.batch_id, r.SOURCEURL, r.text_source, r.text_batch, r.NewsText) for r in got.collect())

    assert run("first") == [("B1", "lost", "reused", "B3", "longer"), ("B1", "own", "stored", "B1", "a"), ("B2", "gone", "missing", None, None),
                            ("B2", "lost", "reused", "B3", "longer"), ("B2", "new", "fetched", None, "page")]
    stored = batches.read_batches(spark, f"{scratch}/news", NEWS)
    assert stored.count() == 7 + 3 and stored.where("NewsText is null").count() == 2
    assert {(source, batch) for batch, _, source, _, _ in run("again")} == {("stored", "B1"), ("stored", "B2"), ("missing", "B2")}
    assert asked == [["gone", "new"], ["gone"]]
