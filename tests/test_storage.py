"""Round trips and layouts: raw text files, per-batch storage, the versioned store."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewire.schemas import EVENT_COLUMNS, MENTION_COLUMNS, NEWS, with_batch
from tidewire.sources import archives, batches, raw
from tidewire.sources.manifest import read_manifest, select_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_raw_mentions_quote_short_and_long_lines(spark, scratch):
    # Made-up feed lines for the test: a field opening with a quote, a short
    # line, a line with extra fields and an id padded with spaces.
    full = ["5", "20190601000000", "20190601001500", "1", '"quoted start', "http://a/1", "1",
            "-1", "-1", "-1", "1", "100", "1200", "-1.5", "", "x"]
    short = ["7", "20190601000000"]
    extra = full + ["spill1", "spill2"]
    padded = [" 9 "] + full[1:]
    lines = ["\t".join(r) for r in (full, short, extra, padded)]
    _write(f"{scratch}/in/20190601001500.mentions.CSV", "\n".join(lines) + "\n")
    _write(f"{scratch}/in/20190601001500.export.CSV", "1\t20190601\n")
    rows = raw.read_raw(spark, f"{scratch}/in", "mentions").orderBy("SentenceID", "GLOBALEVENTID").collect()
    assert len(rows) == 4
    by_id = {r["GLOBALEVENTID"]: r for r in rows}
    assert by_id["5"]["MentionSourceName"] == '"quoted start'
    assert by_id["5"]["MentionIdentifier"] == "http://a/1"
    assert by_id["5"]["MentionDocTranslationInfo"] is None
    assert by_id["7"]["MentionTimeDate"] is None and by_id["7"]["EventTimeDate"] == "20190601000000"
    assert by_id[" 9 "]["Extras"] == "x"
    assert all(r["batch_id"] == "20190601001500" for r in rows)
    assert len(rows[0].asDict()) == len(MENTION_COLUMNS) + 1


def test_raw_events_keep_long_ids_leading_zeros_and_doubles(spark, scratch):
    # A made-up event line for the test.
    fields = [""] * len(EVENT_COLUMNS)
    idx = {c: i for i, c in enumerate(EVENT_COLUMNS)}
    fields[idx["GLOBALEVENTID"]] = "8589934593"
    fields[idx["EventCode"]] = "0151"
    fields[idx["AvgTone"]] = "-3.1415926535897931"
    fields[idx["ActionGeo_Lat"]] = "0.000012345678901234"
    _write(f"{scratch}/a/20190602101500.export.CSV", "\t".join(fields) + "\n")
    _write(f"{scratch}/b/20190602103000.export.CSV", "\t".join(fields) + "\n")
    df = raw.read_raw(spark, scratch, "export")
    rows = df.select("GLOBALEVENTID", "EventCode", "AvgTone", "ActionGeo_Lat", "batch_id").collect()
    assert sorted(r["batch_id"] for r in rows) == ["20190602101500", "20190602103000"]
    r = rows[0]
    assert r["GLOBALEVENTID"] == 8589934593 and r["EventCode"] == "0151"
    assert r["AvgTone"] == -3.1415926535897931 and r["ActionGeo_Lat"] == 0.000012345678901234


# Made-up texts for the test, built to trip a naive text format.
TRICKY = [
    ("u1", "h1", 20190601, 'commas, "quotes", and\nline feeds', "20190601000000"),
    ("u2", "h2", 20190601, "back\\slash \\N not null", "20190601000000"),
    ("u3", None, 20190602, "  edge spaces  ", "20190601001500"),
    ("u4", "h4", None, "", "20190601001500"),
    ("u5", "h5", 20190603, None, "20190601001500"),
    ("u5", "h5", 20190603, None, "20190601001500"),
    ("u6", "h6", 20190604, "gone later", "20190601003000"),
]


def test_text_batches_round_trip_and_empty_rewrite(spark, scratch):
    df = spark.createDataFrame(TRICKY, with_batch(NEWS))
    base = f"{scratch}/news"
    batches.write_batches(df, base, fmt="csv")
    back = batches.read_batches(spark, base, NEWS, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(TRICKY, key=repr)
    batches.write_batch(df.limit(0), base, "20190601003000", fmt="csv")
    after = sorted(map(tuple, batches.read_batches(spark, base, NEWS, fmt="csv").collect()), key=repr)
    assert after == sorted([r for r in TRICKY if r[4] != "20190601003000"], key=repr)
    pruned = batches.read_batches(spark, base, NEWS, fmt="csv", batch_ids=["20190601000000"])
    assert pruned.count() == 2


def test_append_batch_replaces_only_its_batch(spark, scratch):
    df = spark.createDataFrame(TRICKY, with_batch(NEWS))
    base = f"{scratch}/hist"
    batches.write_batches(df, base)
    newer = df.where(F.col("batch_id") == "20190601001500").limit(1)
    batches.append_batch(newer, base, "20190601001500")
    back = batches.read_batches(spark, base, NEWS)
    assert back.where(F.col("batch_id") == "20190601001500").count() == 1
    assert back.count() == 2 + 1 + 1


def _tables(spark, rows_by_batch):
    events = spark.createDataFrame(
        [(i, b) for b, n in rows_by_batch.items() for i in range(n)], "GLOBALEVENTID long, batch_id string")
    mentions = spark.createDataFrame([("1", b) for b in rows_by_batch], "GLOBALEVENTID string, batch_id string")
    news = spark.createDataFrame([("u", b) for b in rows_by_batch] + [("orphan", "B9")],
                                 "SOURCEURL string, batch_id string")
    return {"events": events, "mentions": mentions, "news": news}


def test_reading_some_batches_skips_those_never_written(spark, scratch):
    batches.write_batches(spark.createDataFrame(TRICKY, with_batch(NEWS)), scratch)
    read = lambda *ids: batches.read_batches(spark, scratch, NEWS, batch_ids=list(ids)).count()
    assert (read("20190601000000"), read("20190601000000", "20200101000000"), read("20200101000000"), read()) == (2, 2, 0, 0)


def test_manifest_one_or_three_columns(spark, scratch):
    # Made-up manifest lines for the test.
    _write(f"{scratch}/m.txt", "\n".join([
        "10 abc http://h/v2/20190101000000.export.CSV.zip",
        "11 abd http://h/v2/20190102000000.export.CSV.zip",
        "http://h/v2/20190103001500.mentions.CSV.zip",
        "12 abe http://h/v2/md5sums",
        "13 abf http://h/v2/20190230000000.gkg.csv.zip",
    ]) + "\n")
    m = read_manifest(spark, f"{scratch}/m.txt")
    got = sorted((r["batch_id"], r["id"]) for r in select_files(m).collect())
    assert got == [("20190102000000", "11"), ("20190103001500", None)]


def test_manifest_fields_keep_their_places(spark, scratch):
    # Made-up manifest lines: missing first and last fields, and a line cut short.
    _write(f"{scratch}/three.txt", "007 ab http://h/a\n ab http://h/b\n1 ab \n2 ab\n\n")
    _write(f"{scratch}/one.txt", "http://h/a\nhttp://h/b c\n")
    read = lambda name, n: sorted((tuple(r) for r in read_manifest(spark, f"{scratch}/{name}.txt", n).collect()), key=str)
    assert read("three", 3) == sorted([("007", "ab", "http://h/a"), (None, "ab", "http://h/b"), ("1", "ab", None), ("2", "ab", None)], key=str)
    assert read("one", 1) == [(None, None, "http://h/a"), (None, None, "http://h/b c")]


def test_text_batches_with_backslash_escape(spark, scratch):
    # Made-up text batch in the backslash-escaped convention.
    _write(f"{scratch}/bs/batch_id=20190601000000/part-0.csv",
           'SOURCEURL,HashURL,SQLDATE,NewsText\nu1,h1,20190601,"say \\"hi\\", then\nleave"\n')
    rows = batches.read_batches(spark, f"{scratch}/bs", NEWS, fmt="csv",
                                csv_options={"escape": "\\", "nullValue": ""}).collect()
    assert [tuple(r) for r in rows] == [("u1", "h1", 20190601, 'say "hi", then\nleave', "20190601000000")]


def test_texts_like_the_null_mark_survive_text_batches(spark, scratch):
    rows = [("\\N", None, 20190601, "\\\\N", "20190601000000"), ("u", "N", 20190601, "\\N\n", "20190601000000")]
    batches.write_batches(spark.createDataFrame(rows, with_batch(NEWS)), scratch, fmt="csv")
    assert sorted(map(tuple, batches.read_batches(spark, scratch, NEWS, fmt="csv").collect()), key=repr) == sorted(rows, key=repr)


def test_archives_land_their_first_member_and_a_report(spark, scratch):
    # Archives made up for the test: lines, nothing, and a file that is no archive.
    def zipped(name, text):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as archive:
            archive.writestr(name, text)
            archive.writestr("second", "not landed")
        return bytearray(data.getvalue())

    export, empty, broken = "20190601000000.export.CSV.zip", "20190601001500.gkg.csv.zip", "20190601000000.mentions.CSV.zip"
    rows = spark.createDataFrame([(export, zipped("e", "1\ta\r\n\n2\t\u00fc\n")), (empty, zipped("g", "")), (broken, bytearray(b"PK"))],
                                 "archive string, content binary")

    def land(some):
        return sorted((r.archive, r.member, r.batch_id, r.lines, (r.error or "")[:10]) for r in archives.land(spark, some, scratch).collect())

    want = [(export, "e", "20190601000000", 3, ""), (broken, None, "20190601000000", 0, "BadZipFile"), (empty, "g", "20190601001500", 0, "")]
    assert land(rows) == want and land(rows.where(F.col("archive") == empty)) == want[2:] and land(rows.limit(0)) == []
    assert [r.value for r in spark.read.text(f"{scratch}/kind=export/batch_id=20190601000000").collect()] == ["1\ta", "", "2\t\u00fc"]
    assert sorted(n for n in os.listdir(scratch) if n.startswith("kind=")) == ["kind=export", "kind=report"]


def test_archives_are_unpacked_in_pieces():
    # An archive made up for the test: 60 MB of equal lines.
    data, name = io.BytesIO(), "20190601000000.export.CSV.zip"
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("e", (b"x" * 999 + b"\n") * 60_000)
    stored = pa.RecordBatch.from_pydict({"archive": [name], "content": [data.getvalue()]})
    tracemalloc.start()
    try:
        landed = sum(part.num_rows for part in archives._unpacker("run")(iter([stored])))
        assert landed == 60_001 and tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()
