"""Feed archives: downloading them, unpacking them and landing their raw lines.

Spark has no HTTP or zip source, so these are the places where Python runs
inside tasks: over archive rows, spread over tasks by hash.
Each archive is one row (a 15-minute feed archive is a few megabytes); its
first member is landed line by line and the rest of the work is Spark's.
A corrupt or missing archive becomes a row with an error and does not stop
the run.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.schemas import FEED_SCHEMAS, KIND_SUFFIXES, with_batch
from tidewire.sources.files import exists
from tidewire.sources.pages import spread_urls

UNPACKED = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("line", T.StringType()),
])
REPORT = "archive string, member string, batch_id string, lines bigint, error string"
FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

# Bytes of a member that are read at once.
_PIECE = 4_000_000


def archive_kind(name: F.Column) -> F.Column:
    """The kind of an archive from its file name, or null."""
    out = F.lit(None).cast("string")
    for suffix, kind in reversed(KIND_SUFFIXES):
        out = F.when(name.endswith(suffix), F.lit(kind)).otherwise(out)
    return out


def _unpacker(run: str):
    """The per-task unzip step, built as a closure so that it ships to the
    workers by value and needs no import of this package there.

    A member is read twice, in pieces: to its checksum, so that a broken one
    lands no line, and then for its lines."""
    suffixes = KIND_SUFFIXES
    size = _PIECE
    text = pa.schema([(name, pa.string()) for name in UNPACKED.fieldNames()])

    def unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        def rows(kind, batch_id, lines):
            return pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in (
                [kind] * len(lines), [batch_id] * len(lines), lines)], schema=text)

        for batch in batches:
            for name, content in zip(batch.column("archive"), batch.column("content")):
                name = name.as_py()
                batch_id = name[:14] if name else None
                kind = next((k for s, k in suffixes if name and name.endswith(s)), None)
                report = {"archive": name, "batch_id": batch_id, "lines": 0}
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content.as_py()))
                    first = zf.infolist()[0]
                    with zf.open(first) as member:
                        while member.read(size):
                            pass
                except Exception as err:
                    report["error"] = f"{type(err).__name__}: {err}"
                else:
                    report["member"] = first.filename
                    with io.TextIOWrapper(zf.open(first), "utf-8", errors="replace", newline="\n") as lines:
                        while part := lines.readlines(size):
                            report["lines"] += len(part)
                            yield rows(kind, batch_id, [ln.removesuffix("\n").removesuffix("\r") for ln in part])
                yield rows("report", run, [json.dumps(report)])
    return unpack_archives


def stored_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive, content)`` for every ``*.zip`` below ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").load(folder)
            .select(F.substring_index("path", "/", -1).alias("archive"), "content"))


def land(spark: SparkSession, archives: DataFrame, raw: str) -> DataFrame:
    """Unpack archives and land each first member under ``raw/kind=<k>/batch_id=<b>``.

    A broken archive lands no line.  The same write puts what became of every archive into
    ``raw/kind=report``, in a folder of this run, so archives are read and lines written once.
    Returns that report, one row per archive: ``(archive, member, batch_id, lines, error)``.
    """
    run = uuid.uuid4().hex
    (archives.repartition(F.xxhash64("archive")).mapInArrow(_unpacker(run), schema=UNPACKED)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "batch_id").text(raw))
    path = f"{raw.rstrip('/')}/kind=report/batch_id={run}"
    if not exists(spark, path):
        return spark.createDataFrame([], REPORT)
    report = spark.read.text(path).select(F.from_json("value", REPORT).alias("_r")).select("_r.*")
    return (report.groupBy("archive")
            .agg(F.first("member", ignorenulls=True).alias("member"), F.first("batch_id").alias("batch_id"),
                 F.sum("lines").alias("lines"), F.first("error", ignorenulls=True).alias("error")))


def read_landed(spark: SparkSession, raw: str, kind: str) -> DataFrame:
    """Every landed batch of one kind, typed with its fixed schema; ``batch_id`` from the folder."""
    schema = with_batch(FEED_SCHEMAS[kind])
    return (spark.read.schema(schema).option("sep", "\t").option("quote", "")
            .option("mode", "PERMISSIVE").option("basePath", f"{raw.rstrip('/')}/kind={kind}")
            .csv(f"{raw.rstrip('/')}/kind={kind}"))


ARCHIVES_PER_TASK = 200

FetchBytes = Callable[[str], tuple[bytes | None, str | None]]


def http_fetch_bytes(timeout: float = 60.0, max_bytes: int = 2_000_000_000) -> FetchBytes:
    """A downloader of archives over HTTP(S), returning bytes or an error.

    Built as a closure so that it ships to the workers by value.
    """
    def fetch(url: str) -> tuple[bytes | None, str | None]:
        import urllib.request

        if not url or not url.lower().startswith(("http://", "https://")):
            return None, "unsupported URL"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                body = resp.read(max_bytes + 1)
            if len(body) > max_bytes:
                return None, "archive too large"
            return body, None
        except Exception as err:
            return None, f"{type(err).__name__}: {err}"
    return fetch


def _fetch_rows(fetch: FetchBytes):
    columns = FETCHED.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url, name in zip(pdf["url"], pdf["file_name"]):
                yield pd.DataFrame([(url, name, *fetch(url))], columns=columns)
    return run


def fetch_archives(selected: DataFrame, store: str, fetch: FetchBytes | None = None) -> None:
    """Download every selected archive once and store ``(url, file_name, content, error)``.

    Repeated manifest lines are fetched once; the downloads are spread by hash
    of the URL over as many tasks as their number asks for.  ``fetch`` (default: HTTP) runs inside tasks and
    must be self-contained: a closure or a function of an installed module.
    """
    fetch = fetch or http_fetch_bytes()
    urls = selected.select("url", "file_name").where(F.col("url").isNotNull()).distinct()
    (spread_urls(urls, ARCHIVES_PER_TASK).mapInPandas(_fetch_rows(fetch), schema=FETCHED)
     .write.mode("overwrite").parquet(store))


def read_fetched(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(FETCHED).parquet(store)


def fetched_as_archives(fetched: DataFrame) -> DataFrame:
    """Successful downloads as ``(archive, content)`` rows for ``land``."""
    return (fetched.where(F.col("error").isNull())
            .select(F.col("file_name").alias("archive"), "content"))


def download(spark: SparkSession, selected: DataFrame, work: str, fetch: FetchBytes | None = None) -> DataFrame:
    """Fetch the selected archives, unpack and land them; one report row per archive.

    Failed downloads are reported with their error next to the unpacked ones.
    """
    fetch_archives(selected, f"{work}/archives", fetch)
    fetched = read_fetched(spark, f"{work}/archives")
    landed = land(spark, fetched_as_archives(fetched), f"{work}/raw")
    failed = fetched.where(F.col("error").isNotNull()).select(
        F.col("file_name").alias("archive"), F.lit(None).cast("string").alias("member"),
        F.substring("file_name", 1, 14).alias("batch_id"), F.lit(0).cast("long").alias("lines"), "error")
    return landed.unionByName(failed)

