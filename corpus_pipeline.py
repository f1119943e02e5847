"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written as Parquet
before the next one reads it. ``run`` does that for a whole landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import line_dedup, packing, quality_rules, secret_ledger, simhash
from careledger.llm.queries import word_tokenizer
from careledger.llm.tables import read, stored, whole_text


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and menus and notices from the rest.

    Private keys are hidden first: cleaning would remove the lines by which the
    secret scan knows them.
    """
    return quality_rules.clean_documents(docs.withColumn("text", secret_ledger.hide_private_keys(F.col("text"))))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated or nearly repeated line."""
    return line_dedup.dedup_lines(docs).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind."""
    ledger = stored(secret_ledger.scan_new_blobs(docs), "secret_ledger")
    found = secret_ledger.secrets_by_path(docs, ledger)
    clean = found.withColumn("text", secret_ledger.redact(whole_text(found), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4,096."""
    return packing.pack_pieces(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("simhash near-dedup", near_duplicates),
    ("secret scans", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a landing folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
