"""From raw documents to packed training sequences.

Toxic and low-quality documents go, one document of each group of near
duplicates stays, passages that an earlier document has are cut, and what is
left is packed.  Every stage works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import repetition, simhash, substrings, toxicity
from tidewire.llm.components import stored
from tidewire.llm.queries import pack_documents
from tidewire.sources.tables import read_table


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns renamed, so that none clashes with a computed one."""
    return docs.toDF(*(f"own_{c}" for c in docs.columns))


def _back(judged: DataFrame, docs: DataFrame) -> DataFrame:
    return judged.select(*(F.col(f"own_{c}").alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` set aside, with a ``row`` number that tells rows apart and follows the order of ``doc_id``.

    That is the id itself, unless rows share one or have none: then all rows are
    numbered, those without an id last.
    """
    aside = _aside(docs)
    rows, ids = aside.agg(F.count("*"), F.count_distinct("own_doc_id")).first()
    if rows == ids:
        return aside.withColumn("row", F.col("own_doc_id"))
    ordered = aside.orderBy(F.col("own_doc_id").asc_nulls_last(), F.xxhash64("own_text"))
    return stored(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic.

    Without any labelled text nothing speaks against a document, and all stay.
    """
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    if not model.any():
        return docs
    return _back(toxicity.with_toxicity(_aside(docs), model, text="own_text").where("toxicity < 0.5"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return _back(repetition.with_quality(_aside(docs), text="own_text").where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, with the smallest id there is."""
    rows = _numbered(docs)
    first = simhash.near_duplicates(rows, key="row", text="own_text").where("row = component").select("row")
    return _back(rows.join(first, "row", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one has.

    Texts without such a passage stay as they are; a document that had nothing
    else stays with an empty text.
    """
    cut = substrings.without_repeats(_numbered(docs), key="row", text="own_text", tidy=False)
    return _back(cut.withColumn("own_n_chars", F.length("own_text").cast("long")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop low quality", drop_low_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
