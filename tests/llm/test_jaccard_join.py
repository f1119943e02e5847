import random
import re

import numpy as np

from careledger.llm import jaccard_join
from careledger.llm.jaccard_join import NgramOrder, similar_documents


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def expected(docs):
    """Components over all pairs."""
    sets, parent = [shingles(t) for _, t in docs], list(range(len(docs)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                parent[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            ids[find(i)] = min(ids.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), ids.get(find(i))) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def made_up_documents(rng):
    """Near copies at all distances around the limit, shared passages, short and odd texts."""
    def words(n):
        return [f"{rng.getrandbits(16):x}" for _ in range(n)]
    docs, passage = [], words(60)
    for size in (7, 9, 10, 12, 30, 100, 400):
        for _ in range(6):
            base = words(size)
            docs.append(base)
            for _ in range(rng.randint(1, 5)):
                copy = list(rng.choice(docs[-3:]))
                for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                    copy[rng.randrange(len(copy))] = words(1)[0]
                docs.append(copy + words(rng.choice((0, 0, 1, 2))))
    docs += [words(rng.randint(0, 20)) + passage + words(rng.randint(0, 20)) for _ in range(60)]
    texts = [" ".join(d) for d in docs]
    texts += ["", None, " \n", "one", "ONE", "one two three", "one two\tthree ", "one two three four", texts[0].upper(), "a\0 b c d e"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (None, "one"), (None, "own text of nobody"), (1000, " ".join(words(30000)))]


def test_components_match_all_pairs(spark):
    docs = made_up_documents(random.Random(5))
    got = similar_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, row string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_every_link_is_found_without_random_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 3)
    docs = made_up_documents(random.Random(6))
    stars = jaccard_join.star_pairs
    monkeypatch.setattr(jaccard_join, "star_pairs", lambda keyed: stars(keyed).limit(0))
    assert sorted(map(tuple, similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()),
                  key=str) == expected(docs)


def test_fragments_hold_equal_shares():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 100_000, dtype=np.uint64) * np.uint64(2)
    order = NgramOrder(np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=1 << 16))
    sizes = np.diff(np.r_[0, np.searchsorted(order.places(hashes), order.cuts), len(hashes)])
    assert sizes.min() > 0.9 * len(hashes) / jaccard_join.FRAGMENTS


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
