from pyspark.sql import functions as F

from careledger.llm.secret_ledger import find_secrets, redact, scan_new_blobs, secrets_by_path

# Credentials below are made up for the tests.
KEY = "AKIA" + "Q" * 16
TEXTS = {
    1: f"é Password = 'abc123' then {KEY} and token:ab token=abcdef",
    2: "0123456789abcdef0123456789",
    3: None,
    4: f"{KEY}{KEY} secret==x-y_z.1",
    5: "api_key: 0123456789abcdef01234567",
    6: "secret=token: abcdef",
}


def spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}


def test_spans_in_code_points(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = spans(docs.select("doc_id", find_secrets(F.coalesce("text", F.lit(""))).alias("spans")).collect())
    assert got == {1: [("assign", 2, 20), ("access", 27, 47), ("assign", 61, 73)], 2: [("hex", 0, 26)], 3: [],
                   4: [("access", 0, 40), ("assign", 41, 56)], 5: [("assign", 0, 33), ("hex", 9, 33)], 6: []}


def test_only_unseen_blobs_are_scanned_and_all_paths_get_the_findings(spark):
    first = spark.createDataFrame([(1, TEXTS[1], "a"), (2, TEXTS[1], "b")], "doc_id long, text string, blob string")
    ledger = scan_new_blobs(first)
    assert ledger.count() == 1
    second = first.unionByName(spark.createDataFrame([(3, TEXTS[2], "a"), (3, TEXTS[2], "a"), (4, None, "")], first.schema))
    new = scan_new_blobs(second, ledger)
    assert new.count() == 2
    assert scan_new_blobs(second, ledger, rules_version="next").count() == 3
    got = secrets_by_path(second, ledger.unionByName(new))
    assert got.count() == 5 and got.filter("size(spans) > 0").count() == 4


def test_redaction_hides_every_secret(spark):
    docs = spark.createDataFrame([(5, TEXTS[5] + " end"), (1, TEXTS[1]), (6, "clean")], "doc_id long, text string")
    got = dict(docs.select("doc_id", redact(F.col("text"), find_secrets(F.col("text")))).collect())
    assert got == {5: "[assign] end", 1: "é [assign]' then [access] and token:ab [assign]", 6: "clean"}


def test_private_keys_are_hidden_whole(spark):
    # Made up for the test: lines of letters in the layout of a private key.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = [*["MIIq+/9" * 9 + "Z"] * 30, "QqZ9=="]
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123ABCD\n\n"
    keys = [sep.join([begin, *lines, end]) for sep in ("\n", "\r\n", "\n    ", "\\n", " ")]
    keys += [f"{begin}\n{fields}" + "\n".join([*lines, end]), "\n".join([begin, *lines]), begin]
    docs = spark.createDataFrame([(i, f"see {k}\nand then more") for i, k in enumerate(keys)], "doc_id long, text string")
    got = dict(docs.select("doc_id", redact(F.col("text"), find_secrets(F.col("text")))).collect())
    assert got == dict.fromkeys(range(len(keys)), "see [pem]\nand then more")
    long = spark.createDataFrame([(begin + "\n" + "\n".join(lines * 3000),)], "text string")
    assert long.select(redact(F.col("text"), find_secrets(F.col("text")))).first()[0] == "[pem]"
