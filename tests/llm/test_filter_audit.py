import itertools
import re

from careledger.llm.filter_audit import audit_filters

WORD = re.compile("[^\x20\x09-\x0D]+")


def failures(rows, row):
    doc_id, text, _ = row
    text = text or ""
    words = WORD.findall(text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)}


def expected(rows, labels):
    """Every order applied filter by filter."""
    failed = [failures(rows, r) for r in rows]
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in own) - len(gone),
                    sum(failed[i][f] and sum(failed[i].values()) == 1 for i in own),
                    *(sum((rows[i][0], name) in labels for i in gone) for name in ("quality", "toxic"))]
    for (part, order, step), row in out.items():
        f = order[step - 1]
        row.append(sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == f))
    return out


def test_every_order_matches_filtering_one_by_one(spark):
    prose = [" ".join(f"w{i}{j}" for i in range(n)) for j, n in enumerate((100, 99, 150))]
    texts = [*prose, "a " * 120, prose[0] + " $", "LOUD " * 30, prose[2].upper(), "", None, "é" * 9 + "A", "x y " * 200 + "|"]
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    rows += [(20 + i, t, "en") for i, t in enumerate(texts)] + [(20, prose[0], "en"), (None, prose[1], ""), (None, "own", "en")]
    rows += [(0, prose[0], "en"), (0, prose[0], "fr")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(25)] + [(1, 0, 1), (None, 1, 1), (99, 1, 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, mask int")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    marked = {(i, name) for i, *own in labels if i is not None for name, v in zip(("quality", "toxic"), own) if v}
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected(rows, marked)
    assert len(got) == 600 * 4


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
