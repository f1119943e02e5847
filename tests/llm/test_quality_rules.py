import re
from collections import Counter

from pyspark.sql import functions as F

from careledger.llm.quality_rules import clean_documents, judge_documents

PROSE = " ".join(f"word{i} and{i * 7 % 31}" for i in range(40)) + "."
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\t ", "a b c a b c", "x y x y x y x", "one\none\n \n\none", "naïve ☃ text joined", PROSE,
         PROSE + "\nAll rights reserved.", "| a | b | c |\n" * 30 + PROSE[:60], "so it goes " * 30, PROSE, "#$ <b> * & |"]


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_loop(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("kept", F.lit("mine"))
    rows = judge_documents(docs).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [counts(t) for t in TEXTS]
    assert [r.doc_id for r in rows if r.kept] == [7, 8, 11]


def test_notices_go_and_prose_stays(spark):
    docs = spark.createDataFrame([(8, TEXTS[8], "mine"), (9, TEXTS[9], "x")], "doc_id long, text string, kept string")
    rows = clean_documents(docs).collect()
    assert [(r.doc_id, r.text, r.kept) for r in rows] == [(8, PROSE, "mine")]


def test_no_documents(spark):
    assert clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
