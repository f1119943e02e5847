import random
from collections import Counter

from careledger.llm.order_minhash import KMER, SLOTS, compare_with_edits, edited, likeness, signature


def test_likeness_follows_the_edit_distance():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    text = " ".join(words)
    assert likeness(signature(text), signature(text)) == 1
    one = likeness(signature(text), signature(text.replace(words[7], "other")))
    moved = likeness(signature(text), signature(" ".join(words[200:] + words[:200])))
    shuffled = likeness(signature(text), signature(" ".join(rng.sample(words, 400))))
    assert one > 0.85 and one > moved > shuffled
    assert len(signature("x" * 100_000)) == SLOTS and not signature(None).any()
    assert likeness(signature("ab"), signature("abc")) < 1


def test_each_document_meets_the_next_one(spark):
    rng = random.Random(5)
    texts = {i: "".join(rng.choices("abc é🙂", k=rng.randint(0, 50))) for i in range(40)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, _part string")
    got = {r.doc_id: r.edited for r in compare_with_edits(docs).collect()}
    assert got == {i: edited(t, texts[(i - 1) % 40]) for i, t in texts.items()}


def test_odd_rows(spark):
    rows = [(3, "abcdef"), (3, "abcdef"), (None, None), (None, "xyz"), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert compare_with_edits(docs).count() == 5
    alone = compare_with_edits(docs.filter("doc_id = 1")).collect()
    assert [(r.edited, r.near_next) for r in alone] == [("", 1.0)]
    assert compare_with_edits(docs.limit(0)).count() == 0


def numbered_kmers(text):
    """K-mers with their occurrence numbers, in the order of the text."""
    seen = Counter()
    for i in range(len(text) - KMER + 1):
        kmer = text[i:i + KMER]
        seen[kmer] += 1
        yield kmer, seen[kmer]


def test_slots_agree_as_often_as_random_orders_over_plain_kmers():
    rng = random.Random(11)
    text = "".join(rng.choices("abcd ", k=600)) + "ab" * 20
    for share in (3, 6, 12):
        other = edited(text, "".join(rng.choices("abcd ", k=600))[:len(text) // share])
        a, b, agree = list(numbered_kmers(text)), list(numbered_kmers(other)), 0
        for _ in range(400):
            order = {k: rng.random() for k in {*a, *b}}
            picks = [sorted(sorted(t, key=order.get)[:2], key=t.index) for t in (a, b)]
            agree += picks[0] == picks[1]
        assert abs(likeness(signature(text), signature(other)) - agree / 400) < 0.25
