import random

import numpy as np
import pandas as pd

from careledger.llm.components import connected_components
from careledger.llm.simhash import (close_share, drop_near_duplicates, fingerprint, key_masks, near_duplicates,
                                    near_fingerprints, plan_search)


def components(values, linked):
    """Smallest member of each value's component, by comparing all pairs."""
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {v: find(v) for v in values}


def test_fingerprints_match_spark_hashes(spark):
    text = "The quick  brown\tFOX jumps over Élan the quick brown fox"
    words = text.lower().replace("é", "É").split()
    shingles = [(" ".join(words[i:i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").selectExpr("xxhash64(s)").collect()]
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert fingerprint(text, 3) == sum(1 << b for b, one in enumerate(bits) if one)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("one two", 3) != 0


def test_every_plan_lets_close_fingerprints_meet():
    rng = random.Random(1)
    both = np.full((64, 64), 0.25)
    np.fill_diagonal(both, 0.5)
    for n in (10, 10 ** 6, 10 ** 9, 10 ** 11):
        masks = key_masks(plan_search(n, both * n, 3))
        for _ in range(300):
            flips = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not flips & m for m in masks)
    assert np.allclose(close_share(10, both * 10, [0, 1], 2), [0.25, 0.75, 1.0])


def test_links_find_the_components_of_all_pairs(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    center = rng.getrandbits(64)  # a large group of near copies, some linked through others only
    values |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(300)}
    signed = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 3)
    assert links.count() < 5 * len(values)
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(signed, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)
    assert {v: got.get(v, v) for v in signed} == expected


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(100)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).toPandas()
    assert got.set_index("node")["component"].to_dict() == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_documents_with_odd_rows(spark):
    copy = " ".join(f"w{i}" for i in range(300))
    rows = [(5, copy), (3, copy), (3, copy), (9, None), (8, "  "), (1, "something else entirely here"), (None, copy)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = near_duplicates(docs).toPandas()
    assert sorted(zip(got.doc_id.fillna(-1), got.component_id)) == [
        (-1, 3), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3, 8]
    assert isinstance(got, pd.DataFrame) and near_duplicates(docs.limit(0)).count() == 0


def test_only_near_copies_replace_each_other(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(300)) for c in "abcd")
    rows = [(None, one), (None, two), (None, two), (None, three), (1, one), (7, three), (7, four), (2, f"{four} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in drop_near_duplicates(docs, max_bits=8).collect()]
    assert sorted(got, key=str) == sorted([(None, two), (1, one), (7, three), (2, f"{four} end")], key=str)
