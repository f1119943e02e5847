"""The stages of the corpus pipeline, each on what the one before it kept."""

import random

import pytest

import corpus_pipeline
from careledger.llm.line_dedup import dedup_lines
from careledger.llm.secret_ledger import scan_new_blobs, secrets_by_path
from careledger.llm.simhash import drop_near_duplicates

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return "\n".join(" ".join(f"{rng.getrandbits(30):x}" for _ in range(12)) for _ in range(n // 12))


def run(spark, docs, last):
    for name, stage in corpus_pipeline.STAGES:
        if name == last:
            break
        docs = stage(spark, docs, "")
    return docs


def test_no_line_of_a_private_key_is_left(spark):
    # Made up for the test: lines of letters in the layout of a private key.
    def key(letter):
        lines = [f"MII{letter}{i:02}" + letter * 58 for i in range(24)]
        return "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"])
    texts = [f"{prose(1, 600)}\n{key('a')}", f"{prose(2, 600)}\n{key('b')}\n{prose(3)}\n{key('c')}", f"{prose(4, 600)}\npassword = hunter22222"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r.text for r in run(spark, docs, "packing").collect()}
    assert len(got) == 3 and not any("MII" in t or "hunter" in t for t in got.values())
    assert "[pem]" in got[0] and "[assign]" in got[2] and prose(3) in got[1]


def test_clean_documents_stay_and_copies_go(spark):
    texts = [prose(i) for i in range(8)] + [prose(0), None, "", "short"]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in enumerate(texts)], COLUMNS)
    left = run(spark, docs, "packing")
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.filter("text != ''").collect()} == dict(enumerate(texts[:8]))


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage):
    none = spark.createDataFrame([], COLUMNS)
    assert dict(corpus_pipeline.STAGES)[stage](spark, none, "").count() == 0


def test_columns_may_have_any_names(spark):
    names = ["_id", "_row", "_drops", "_blob", "_hash", "row", "id", "own", "hash", "blob", "drops", "extra", "doc"]
    docs = spark.createDataFrame([(1, "one line", *names)], ["doc_id", "text", *names])
    for out in (dedup_lines(docs).drop("n_removed"), drop_near_duplicates(docs),
                secrets_by_path(docs, scan_new_blobs(docs)).drop("spans")):
        assert [tuple(r) for r in out.select(docs.columns).collect()] == [(1, "one line", *names)]
