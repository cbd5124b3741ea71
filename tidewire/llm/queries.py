"""The corpus operations over a folder of tables, with their usual parameters.

Every function takes a session and the folder and returns one row per
document, page, piece or pair.  Where an operation yields texts or ids, the
function reports their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import (hosts, language_model, overlaps, packing, pieces, repetition, resampling, simhash, spellings, substrings,
                          topk, toxicity, warc)
from tidewire.llm.components import stored
from tidewire.session import run_dir
from tidewire.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SEQUENCE_LENGTH = 2048


def _fold(key: str, folds: int) -> Column:
    """A stable fold number of each key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_scores(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return repetition.with_quality(read_table(spark, base, "documents"), carry=["doc_id"])


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = read_table(spark, base, "documents"), _fold("doc_id", 5) == 0
    model = toxicity.fit(docs, read_table(spark, base, "labels"), usable=~held_out)
    return toxicity.with_toxicity(docs, model, into="score", carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_digests(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, and what they decode to, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.with_decoded(pieces.with_piece_ids(read_table(spark, base, "documents"), model, carry=["doc_id"]), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page judged by rules, else by its host's record of low-quality pages.

    Outcomes are the quality labels of documents; the number in a page's path
    is the id of the document taken from it.
    """
    pages = read_table(spark, base, "pages").select("page_id", "url")
    host, path = hosts.url_parts(F.col("url"))
    taken = pages.select(host.alias("host"), F.regexp_extract(path, r"/(\d{1,18})(?:\D|$)", 1).try_cast("long").alias("doc_id"))
    labels = read_table(spark, base, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    judged = hosts.judge_urls(pages, URL_RULES, hosts.reputation(taken.join(labels, "doc_id")))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back, repeated payloads as revisits."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, base, "pages"), path)
    records = warc.with_original_size(warc.read_archives(spark, path))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces with their places in training sequences, ids as a checksum."""
    packed = pack_documents(read_table(spark, base, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of at most ``SEQUENCE_LENGTH`` ids, as little-endian 32-bit integers, and their places."""
    ids = packing.with_token_ids(docs, _tokenizer("byte_bpe_50k.tiktoken"), end_id=0, special={"<|endoftext|>": 50256}, carry=["doc_id"])
    cut = packing.cut_pieces(ids, SEQUENCE_LENGTH).select("doc_id", "piece", "start", "length", "ids")
    return packing.pack(stored(cut, "pieces"), SEQUENCE_LENGTH, ["doc_id", "piece", "ids"])


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier one has, as a digest."""
    kept = substrings.without_repeats(read_table(spark, base, "documents"), carry=["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document, from a model of six sevenths of them.

    Base scores divide by all tokens plus all distinct words plus one.
    """
    docs, held_out = read_table(spark, base, "documents"), _fold("doc_id", 7) == 2
    model = language_model.fit(docs.where(~held_out))
    scored = language_model.with_log_probability(docs, model, carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the strings of 400 bytes that also start elsewhere, as a digest."""
    kept = overlaps.without_overlaps(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight towards the wording of the benchmark, and the twentieth that is drawn by it."""
    return resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the documents with the more frequent form that it may be a variant of."""
    return spellings.spelling_variants(read_table(spark, base, "documents"))
