import random

from careledger.llm.url_filter import SUFFIXES, UrlRule, blocked_shares, judge_urls, with_parts

RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "bad.org", "/"), UrlRule("allow", "bad.org", "/ok/"))


def test_parts_of_odd_urls(spark):
    urls = [None, "", "no scheme/x", "HTTP://A.Ex.ORG", "x://h.org/p/?q=1#f", "x://h.org?q=/a", "a://b://c/d"]
    got = [(r.host, r.path) for r in with_parts(spark.createDataFrame([(u,) for u in urls], "url string")).collect()]
    assert got == [("", ""), ("", ""), ("", ""), ("a.ex.org", ""), ("h.org", "/p/"), ("h.org", ""), ("b:", "//c/d")]


def test_rules_decide_and_trees_learn_from_them(spark):
    rng = random.Random(6)
    good = [f"https://site{rng.randint(0, 99)}.org/page/{rng.randint(0, 9)}" for _ in range(150)]
    bad = [f"http://x{rng.randint(10 ** 8, 10 ** 9)}.bad.org/{rng.randint(10 ** 8, 10 ** 9)}?a=1&b=2" for _ in range(150)]
    fresh = ["https://site7.net/page/3", f"http://x123456789.worse.net/987654321?a=1&b=2", "http://bad.org/ok/1", None]
    urls = spark.createDataFrame([(u, "x") for u in good + bad + fresh], "url string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(urls, RULES).collect()}
    assert {got[u] for u in good} == {("org/", "allow")} and {got[u] for u in bad} == {("bad.org/", "block")}
    assert [got[u] for u in fresh[:3]] == [(None, "allow"), (None, "block"), ("bad.org/ok/", "allow")]
    assert got[None][1] in ("allow", "block")


def test_nothing_to_learn_from(spark):
    urls = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [r.verdict for r in judge_urls(urls, RULES).collect()] == ["allow"]
    assert judge_urls(urls.limit(0), RULES).count() == 0


def test_every_ending_has_its_own_share(spark):
    hosts = [(i % 2, f"h{i // 4}.net") for i in range(8000)] + [(1, "bad.net")] * 3
    labelled = spark.createDataFrame([(b, "net", h, "/", "") for b, h in hosts], ["block", *SUFFIXES])
    got = {r.ending: r.share for r in blocked_shares(labelled, 0.5).filter("suffix = 'domain'").collect()}
    assert len(got) == 2001 and got.pop("bad.net") == 5.5 / 8 and set(got.values()) == {4.5 / 9}


def test_columns_with_any_name_and_long_urls(spark):
    long = "http://" + "a1." * 50_000 + "net/" + "x" * 100_000
    rows = [("http://a.org/", 1, 2, 3), ("http://bad.org/", 1, 2, 3), (long, 4, 5, 6), (long, 4, 5, 6)]
    got = judge_urls(spark.createDataFrame(rows, "url string, domain int, features int, row int"), RULES).collect()
    assert sorted((r.domain, r.features, r.row) for r in got) == [(1, 2, 3)] * 2 + [(4, 5, 6)] * 2
