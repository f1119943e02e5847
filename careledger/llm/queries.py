"""Named reports of the text operators: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import (byte_bpe, filter_audit, interpolated_lm, jaccard_join, line_dedup, order_minhash, packing,
                            quality_rules, resampling, secret_ledger, simhash, url_filter)
from careledger.llm.tables import read, stored
from careledger.llm.url_filter import UrlRule

URL_RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fuzzy_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    return line_dedup.dedup_lines(read(spark, base_dir, "documents")).select("doc_id", "text", "n_removed")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per basic kind and all spans."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_ledger.secrets_by_path(docs, stored(secret_ledger.scan_new_blobs(docs), "secret_ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (three-word shingles, three bits)."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(read(spark, base_dir, "documents"), word_tokenizer())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules.judge_documents(read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return url_filter.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order MinHash fingerprint of every document, its edited copy and how alike they are."""
    found = order_minhash.compare_with_edits(read(spark, base_dir, "documents"))
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.lower(F.hex("mark")).alias("fingerprint"), F.lower(F.hex("edited_mark")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def byte_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_documents(read(spark, base_dir, "documents"), ranks, decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(
        F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under single-word frequencies and the interpolated model."""
    return interpolated_lm.score_documents(read(spark, base_dir, "documents"))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the rank of those drawn for it."""
    return resampling.resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes at its place in every order, per language."""
    return filter_audit.audit_filters(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share 85% of their four-word shingles, by component."""
    return jaccard_join.similar_documents(read(spark, base_dir, "documents"), ngram=4, percent=85)
