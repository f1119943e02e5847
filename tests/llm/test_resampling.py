import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from careledger.llm import resampling
from careledger.llm.resampling import resample


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10000 for r in runs)


def expected(docs, target):
    """The same draw, one feature at a time."""
    s, t = Counter(), Counter()
    for _, text in docs:
        s += buckets(text)[1]
    for text in target:
        t += buckets(text)[1]
    out, long = [], []
    for doc_id, text in docs:
        n, own = buckets(text)
        weight = sum(k * math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                     for b, k in own.items())
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, own.total(), weight, score))
        if n >= 20:
            long.append((-score, math.inf if doc_id is None else doc_id))
    ranks = {key: i for i, key in enumerate(sorted(long)[:5 * len(long) // 100], 1)}
    return [(*r, ranks.get((-r[3], math.inf if r[0] is None else r[0]))) for r in out]


def test_scores_and_ranks_match_counting_each_feature(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_CHARS_AT_ONCE", 3000)
    rng = random.Random(4)
    common = [f"word{i}" for i in range(20)] + ["Größe", "don't", "x1", "the", "THE"]

    def text(n):
        return "".join(rng.choice(common) + rng.choice((" ", "  ", ". ", "\n", "-")) if rng.random() < 0.8
                       else f"{rng.getrandbits(20):x} " for _ in range(n))
    docs = [(i, text(rng.randint(15, 90))) for i in range(230)]
    docs += [(500, None), (501, ""), (502, " ."), (503, "one"), (504, "one two"), (505, text(4000)), (None, text(30))]
    target = [text(50), None, "the x1 don't", "word1 word2 word3 " * 30]
    got = resample(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
                   spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(docs, target), key=str)
    assert got.filter("rank is not null").count() >= 10


def test_ranks_run_through_all_ranges(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat('same old words ', 10) text")
    got = resample(docs.repartition(7), docs.limit(0)).filter("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 101))
    assert [(-r.score, r.doc_id) for r in got] == sorted((-r.score, r.doc_id) for r in got)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
