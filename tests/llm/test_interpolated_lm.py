import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from careledger.llm.interpolated_lm import learn_mixture, score_documents


def test_scores_of_documents(spark):
    rng = random.Random(7)
    # Words come in fixed pairs, which only a model of pairs can use.
    texts = {i: " ".join(f"A{k} b{k}" for k in rng.choices(range(30), k=40)) for i in range(60)}
    texts |= {60: None, 61: "", 62: "Never seen \x00 é"}
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in texts.items()], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in score_documents(docs.union(docs.filter("doc_id = 3"))).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""] for i, t in texts.items()}
    seen = Counter(w for i, ws in words.items() if not held[i] for w in ws * (1 + (i == 3)))
    total = sum(seen.values())
    for i, ws in words.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in ws)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            held[i], len(ws), sum(seen[w] > 0 for w in ws), total)
    tests = [rows[i] for i in range(60) if held[i]]
    assert sum(r.score for r in tests) > 0.75 * sum(r.base_score for r in tests)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(8)
    rest, held = rng.poisson(1.0, (2, 5, 40)) * rng.integers(0, 2, (2, 5, 1))
    assert np.allclose((10.0 ** learn_mixture(rest, held)).sum(axis=1)[rest.sum(axis=1) + held.sum(axis=1) > 0], 1, atol=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs).count() == 0


def test_pairs_of_rare_words_count_on_their_own(spark):
    # 9,000 words, each always followed by the same other one; no word is more frequent than another.
    words = [f"w{i}" for i in range(9000)]
    follows = dict(zip(words, random.Random(3).sample(words, len(words))))
    texts = [" ".join(f"{a} {follows[a]}" for a in words[i::30]) for i in range(30)] * 8
    shuffled = " ".join(f"{a} {b}" for a, b in zip(words[::30], words[1::30]))
    training = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 != 1][:len(texts)]
    true, false = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    docs = spark.createDataFrame([*zip(training, texts), (true, texts[0]), (false, shuffled)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(docs).collect()}
    assert rows[true].held_out and rows[true].n_known == rows[true].n_tokens == rows[false].n_tokens
    # All 600 words can be told from the one before, if its pairs aren't mixed with those of other words.
    assert rows[true].score > -600 * 0.5 > rows[false].score
