"""Operators checked against brute force and their stated bounds."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, duck
from tidewire.operators import  mentions, words
from tidewire.operators.rankings import with_positions
from tidewire.plans import reports
from tidewire.plans.serving import serving_projection
from tidewire.sources.tables import read_table


def test_event_mentions_with_hot_ids_split(spark, sf001):
    df = mentions.event_mentions(read_table(spark, sf001, "feed_events"),
                                 read_table(spark, sf001, "feed_mentions"), hot_min_rows=20)
    assert_matches_sql(df, sf001, reports.EVENT_MENTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = {r["word"]: r["count"] for r in duck(base, reports.WORD_COUNTS_SQL).to_dict("records")}
    ranked = sorted(exact.values(), reverse=True)
    k_count = ranked[min(199, len(ranked) - 1)]
    got = {r["word"]: r["count"] for r in words.approx_top_words(read_table(spark, base, "feed_news")).collect()}
    assert len(got) <= 200
    for word, count in exact.items():
        if count >= 1.5 * k_count:
            assert word in got
    for word, count in got.items():
        assert exact[word] >= k_count / 2
        assert abs(count - exact[word]) <= 0.01 * exact[word]


def test_validated_mentions_land_typed_clean_rows(spark, sf001, scratch):
    from tidewire.operators import validate
    from tidewire.plans import runs
    quarantined = runs.validate_mentions(spark, sf001, out=scratch)
    clean = validate.clean_mentions(validate.read_outcome(spark, scratch, "clean"))
    total = read_table(spark, sf001, "feed_mentions").count()
    assert clean.count() + quarantined.count() == total
    types = dict(clean.dtypes)
    assert types["GLOBALEVENTID"] == "bigint" and types["MentionTimeDate"] == "timestamp"
    assert types["EventTimeDate"] == "timestamp"


def test_full_ranking_orders_every_row(spark, sf001):
    from tidewire.operators.rankings import full_ranking
    ranked = full_ranking(reports.country_totals(spark, sf001), "total", "country_code").collect()
    assert_matches_sql(spark.createDataFrame(ranked), sf001,
                       reports.COUNTRY_TOTALS_SQL + " ORDER BY total DESC, country_code", ordered=True)


def test_approx_top_words_stays_in_the_jvm(spark, sf001):
    plan = words.approx_top_words(read_table(spark, sf001, "feed_news"))._jdf.queryExecution().toString()
    assert "approx_top_k" in plan and "InPandas" not in plan and "Python" not in plan


def test_positions_have_no_gaps_over_many_tasks(spark):
    rows = spark.range(0, 5000, 1, 16).select((F.col("id") % 3).alias("kind"), (F.col("id") % 50).alias("n"), "id")
    got = with_positions(rows, "kind", [F.desc("n"), F.asc("id")]).collect()
    for kind in range(3):
        mine = sorted((r for r in got if r.kind == kind), key=lambda r: (-r.n, r.id))
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))


def test_landed_mentions_hold_typed_values(spark, sf001, scratch):
    from tidewire.plans import runs
    runs.validate_mentions(spark, sf001, out=scratch)
    landed = spark.read.parquet(f"{scratch}/outcome=clean")
    types = dict(landed.dtypes)
    assert [types[c] for c in ("GLOBALEVENTID", "EventTimeDate", "MentionTimeDate")] == ["bigint", "timestamp", "timestamp"]
    assert landed.where("raw_GLOBALEVENTID is not null").isEmpty()
