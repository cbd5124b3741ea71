"""WARC archives that store each payload once.

Headers are grouped by payload digest.  In each group the record with the
largest id keeps its payload as a ``response``; the others become ``revisit``
records that refer to it.  Archives are written by Spark's text writer, whose
line ends complete the blank lines after each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1, 40 bits (eight characters) at a time."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _DIGITS, BASE32)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row below ``path``, gzipped.

    Payloads of fewer than ``min_bytes`` bytes are always stored.  A null
    payload is empty, a null url is left out of the header, and control
    characters in a url are written as spaces.  Rows without a key are left out.
    """
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.regexp_replace(url, r"[\x00-\x1F\x7F]", " ").alias("url"),
        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    large = F.octet_length("payload") >= min_bytes
    kept = rows.where(large).groupBy("digest").agg(F.max("id").alias("original"))
    rows = rows.join(kept, "digest", "left")
    revisit = large & (F.col("id") != F.col("original"))
    line = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts], F.lit("\r\n"))
    http = F.when(revisit, "").otherwise(F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID: <urn:page:", F.col("id"), ">"), line("WARC-Date: " + date),
        F.coalesce(line("WARC-Target-URI: ", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To: <urn:page:", F.col("original"), ">"), line("WARC-Profile: " + PROFILE))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length: ", F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("payload"))),
        F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(id, record_type, refers_to, payload_digest, payload_bytes, payload)`` of every record.

    Digest and size of a response come from the payload that was read; those
    of a revisit come from its header and from the response it refers to.  Its
    payload is null.
    """
    schema = "id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip
        import hashlib
        from base64 import b32encode
        from io import BytesIO

        names = ["id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def number(uri: bytes) -> int:
            return int(uri.strip(b"<>").rpartition(b":")[2])

        def records(archive: gzip.GzipFile) -> Iterator[tuple]:
            while first := archive.readline():
                if not first.strip():
                    continue
                fields = {}
                while (line := archive.readline().strip()):
                    name, _, value = line.partition(b": ")
                    fields[name] = value
                _, _, payload = archive.read(int(fields[b"Content-Length"])).partition(b"\r\n\r\n")
                kind = fields[b"WARC-Type"].decode()
                if kind == "revisit":
                    yield number(fields[b"WARC-Record-ID"]), kind, number(fields[b"WARC-Refers-To"]), fields[b"WARC-Payload-Digest"][5:].decode(), None, None
                else:
                    yield number(fields[b"WARC-Record-ID"]), kind, None, b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), payload

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in records(gzip.GzipFile(fileobj=BytesIO(content.as_buffer()))):
                    rows.append(row)
                    size += row[4] or 0
                    if len(rows) == 5000 or size > 8 << 20:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def with_original_size(records: DataFrame) -> DataFrame:
    """``records`` without payloads, where revisits have their response's payload size."""
    headers = records.drop("payload")
    originals = headers.where("record_type = 'response'").select(F.col("id").alias("_id"), F.col("payload_bytes").alias("_bytes")).distinct()
    joined = headers.join(originals, F.col("refers_to") == F.col("_id"), "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_id", "_bytes")
