import random

import numpy as np
import pandas as pd

from careledger.llm import line_dedup
from careledger.llm.line_dedup import dedup_lines, edit_distance

LONG = " ".join(f"term{i * i}" for i in range(200))


def test_edit_distance_counts_changes():
    assert edit_distance("kitten", "sitting") == 3
    assert edit_distance("", "abc") == 3
    assert edit_distance("same", "same") == 0


def test_edit_distance_gives_up_only_above_the_limit():
    rng = random.Random(5)
    for _ in range(300):
        a = "".join(rng.choices("abcd", k=rng.randint(1, 150)))
        b = list(a)
        for _ in range(rng.randint(0, 60)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choice(("", "x", "b", "ab"))
        whole = edit_distance(a, "".join(b))
        for most in (whole - 1, whole, whole + 5):
            assert edit_distance(a, "".join(b), most) == (whole if whole <= most else float("inf"))


def test_one_occurrence_of_each_line_stays(spark):
    near = LONG.replace("term100 ", "TERM-100 other ")
    rows = [(1, f"first own line\n{LONG}\n---\n---"), (2, f"{LONG}\nsecond own line"), (3, f"{near}\nthird OWN line"),
            (4, "First  own, line!"), (5, None), (6, ""), (6, ""), (None, LONG), (7, "again\nagain\nagain")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    got = sorted(((r.doc_id or 0, r.text, r.n_removed, r.line) for r in dedup_lines(docs).collect()))
    assert got == [(0, "", 1, "x"), (1, f"first own line\n{LONG}\n---\n---", 0, "x"), (2, "second own line", 1, "x"),
                   (3, "third OWN line", 1, "x"), (4, "", 1, "x"), (5, "", 0, "x"), (6, "", 0, "x"), (6, "", 0, "x"),
                   (7, "again", 2, "x")]


def test_large_groups_split_over_tasks_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CELL", 3)
    docs = spark.createDataFrame([(i, f"{LONG} {i}") for i in range(25)], "doc_id long, text string")
    assert dedup_lines(docs, max_bits=12, least=0.9).filter("text != ''").count() == 1


def test_no_documents(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_lines_of_all_lengths_are_found(spark):
    rng = random.Random(3)
    rows = []
    for size in (5, 10, 20, 50, 100):
        for share in (0.05, 0.1, 0.2):
            for _ in range(20):
                words = [f"{rng.getrandbits(24):06x}" for _ in range(size)]
                copy = list(words)
                for i in rng.sample(range(size), max(1, int(share * size) - (size > 5 and share == 0.2))):
                    copy[i] = f"{rng.getrandbits(24):06x}"
                rows += [" ".join(words), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    removed = {r.doc_id for r in dedup_lines(docs).filter("n_removed > 0").collect()}
    assert all(i % 2 for i in removed) and len(removed) > 0.97 * len(rows) / 2


def test_groups_are_those_of_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEADERS", 2)
    monkeypatch.setattr(line_dedup, "CELL", 7)
    rng = random.Random(9)
    base = [f"{rng.getrandbits(24):06x}" for _ in range(40)]
    lines = []
    for _ in range(80):  # chains of copies: many are similar to few others only
        words = list(rng.choice(lines).split()) if lines and rng.random() < 0.7 else list(base)
        for i in rng.sample(range(40), rng.randint(1, 9)):
            words[i] = f"{rng.getrandbits(24):06x}"
        lines.append(" ".join(words))
    kept = []
    group = {i: {i} for i in range(len(lines))}
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] is not group[j] and line_dedup.edit_distance(a, b) <= 0.2 * max(len(a), len(b)):
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    kept = sorted({min(g) for g in group.values()})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = sorted(r.doc_id for r in dedup_lines(docs).filter("n_removed = 0").collect())
    assert set(kept) <= set(got) and len(got) <= len(kept) + 2  # a pair without a common sample may stay apart
    assert 1 < len(kept) < 70


def test_shared_runs_never_rule_out_similar_texts():
    rng = random.Random(2)
    texts = ["", "a", "ab", "naïve 😀 text"] + ["".join(rng.choice("abcd é") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    copies = []
    for text in texts:
        signs = list(text)
        for _ in range(len(signs) // 5):
            at = rng.randrange(len(signs))
            signs[at:at + rng.randint(0, 1)] = rng.choice(("", "x", "b"))
        copies.append("".join(signs))
    maybe = line_dedup.may_be_similar(texts, copies, 0.8)
    assert all(maybe[i] for i, (a, b) in enumerate(zip(texts, copies)) if line_dedup.similar(a, b, 0.8))
    assert not line_dedup.may_be_similar(["the quick brown fox jumps over it"], ["a lazy dog sleeps under that tree"], 0.8)[0]


def _changed(rng, text, edits):
    signs = list(text)
    for _ in range(edits):
        at = rng.randrange(len(signs) + 1)
        signs[at:at + rng.randint(0, 3)] = rng.choice(("", "x", "b", "ab", "xyz"))
    return "".join(signs)


def test_quick_comparisons_agree_with_the_distance():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abé ", k=rng.randint(128, 400))) for _ in range(200)]
    copies = [_changed(rng, t, rng.randint(0, 60)) + "x" * 128 for t in texts]
    whole = [edit_distance(a, b) for a, b in zip(texts, copies)]
    assert (line_dedup.least_distances(texts, copies, 2) <= whole).all()
    starts = [t[:128] for t in texts], [t[:128] for t in copies]
    assert line_dedup.least_distances(*starts, 2).tolist() == [edit_distance(a, b) for a, b in zip(*starts)]
    assert not any(line_dedup.few_edits(a, b, n - 1) for a, b, n in zip(texts, copies, whole))


def test_only_texts_that_may_be_similar_are_compared_whole():
    rng = random.Random(8)
    # Unlike texts made of the same few syllables share most short runs of characters.
    texts = ["".join(rng.choices(("an", "the", "er ", "ti", "on ", "in"), k=k)) for k in (20, 40, 150, 400) for _ in range(50)]
    others = ["".join(rng.sample(t, len(t))) for t in texts[:100]] + [t[len(t) // 2:] + t[:len(t) // 2] for t in texts[100:]]
    assert line_dedup.may_be_similar(texts, others, 0.8).mean() < 0.05
    near = [_changed(rng, t, len(t) // 20) for t in texts]
    maybe = line_dedup.may_be_similar(texts, near, 0.8)
    assert all(m or not line_dedup.similar(a, b, 0.8) for m, a, b in zip(maybe, texts, near))


def test_lines_under_one_key_leave_a_task_only_if_they_are_similar():
    rng = random.Random(4)
    texts = [" ".join(f"{rng.getrandbits(24):06x}" for _ in range(20)) for _ in range(60)]
    texts += [t[:-6] + "change" for t in texts[:3]]
    n = len(texts)
    rows = pd.DataFrame({"id": range(n), "key": 7, "team": range(n), "fp": 0, "samples": [np.array([7] + [0] * 11)] * n,
                         "text": texts, "cell": 0, "cell_a": 0, "cell_b": 0})
    found = pd.concat(line_dedup._in_cells(iter([rows[:40], rows[40:]]), 24, 0.8))
    assert sorted(found.itertuples(index=False, name=None)) == [(0, 60), (1, 61), (2, 62)]


def test_frequent_words_of_every_document_are_delayed(spark):
    words = [f"common{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, f"{w} " * 2000) for i, w in enumerate(words)], "doc_id long, text string")
    delays = line_dedup.word_delays(line_dedup._keyed(docs))
    slots = line_dedup.word_hashes(" ".join(words))[0] >> np.uint64(48)
    assert (delays[slots.astype(int)] > 1).all()
