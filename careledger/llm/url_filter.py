"""URL filter: fixed rules first, gradient-boosted trees on lexical features for the rest.

The trees learn from the URLs that the rules decide. Features are taken from the
text of the URL alone: lengths, depth, shares of digits, entropy, parameters,
and how often URLs with the same host or path endings were blocked. Every ending
has its own counts, in a table that grows with the URLs and is joined to them.
Everything is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import LOWER, UPPER, stored

# Trees are fitted on at most about this many labelled URLs, chosen by hash.
MAX_TRAINING_URLS = 200_000
SUFFIXES = ("top_domain", "domain", "path_head", "path_tail")


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains if the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def rule_for(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(text, c)))
    share = F.transform(counts, lambda n: n / F.length(text))
    bits = F.aggregate(share, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.when(F.length(text) > 0, bits).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Features of ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    return {
        "url_chars": F.length(url), "host_chars": F.length("host"), "path_chars": F.length("path"),
        "host_depth": F.size(F.split("host", r"\.", -1)), "path_depth": F.size(F.split("path", "/", -1)),
        "digit_share": digits / F.greatest(F.length(url), F.lit(1)),
        "host_hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"))),
        "host_entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "secure": url.startswith("https://").cast("int"),
    }


def _endings() -> dict[str, Column]:
    """The endings whose share of blocked URLs is a feature."""
    return {"top_domain": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -3),
            "path_head": F.substring_index("path", "/", 2), "path_tail": F.regexp_extract("path", r"\.\w+$", 0)}


def blocked_shares(labelled: DataFrame, overall: float) -> DataFrame:
    """Share of blocked URLs per ``suffix`` and ``ending``, drawn towards the overall share where few were seen.

    ``labelled`` has ``block`` (0 or 1) and a column per suffix.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(s).alias("suffix"), F.col(s).alias("ending")) for s in SUFFIXES)))
    return labelled.select("block", pairs.alias("p")).groupBy("p.suffix", "p.ending").agg(
        ((F.sum("block") + 5 * overall) / (F.count("*") + 5)).alias("share"))


def judge_urls(urls: DataFrame, rules: tuple[UrlRule, ...], rounds: int = 10, depth: int = 4) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (null if a rule decides).

    ``verdict`` is ``allow`` or ``block``. Without both kinds among the URLs that
    rules decide there is nothing to learn, and the others get the one verdict
    seen, or ``allow``. A null or odd URL has an empty host and is judged by the
    trees. Columns named like a result are replaced, others stay.
    """
    names = ("host", "path", "rule", "verdict", "block_score")
    kept = [c for c in urls.columns if c not in names]
    # The row travels as one value, so its columns can't clash with those added here.
    rows = with_parts(urls.select(F.struct(*(urls[c] for c in kept)).alias("row"), "url"))
    rows = rows.withColumns({"fit": rule_for(rules)} | _endings())
    block = (F.col("fit.verdict") == "block").cast("int")
    labelled = rows.filter("fit is not null")
    n, blocked = labelled.agg(F.count("*"), F.sum(block)).first()
    if not n or blocked in (0, n):
        rest = F.struct(F.lit("block" if n and blocked == n else "allow").alias("verdict"), F.lit(None).cast("double").alias("score"))
    else:
        shares = stored(blocked_shares(labelled.select(block.alias("block"), *SUFFIXES), blocked / n), "url_endings")
        for s in SUFFIXES:  # Spark broadcasts a small table and splits frequent endings of a large one
            own = shares.filter(F.col("suffix") == s).select(F.col("ending").alias(s), F.col("share").alias(f"{s}_blocked"))
            rows = rows.join(own, s, "left")
        features = lexical_features() | {f"{s}_blocked": F.coalesce(f"{s}_blocked", F.lit(blocked / n)) for s in SUFFIXES}
        rows = rows.withColumns({f"x_{k}": v.cast("double") for k, v in features.items()})
        rows = VectorAssembler(inputCols=[f"x_{k}" for k in features], outputCol="features").transform(rows)
        chosen = rows.filter("fit is not null")
        if n > MAX_TRAINING_URLS:
            chosen = chosen.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1e6 * MAX_TRAINING_URLS / n))
        trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=1)
        model = trees.fit(stored(chosen.select("features", block.cast("double").alias("label")), "url_training"))
        rows = model.transform(rows)
        rest = F.struct(F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict"),
                        vector_to_array("probability")[1].alias("score"))
    return rows.select(*(F.col("row")[c].alias(c) for c in kept), "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", rest["verdict"]).alias("verdict"),
                       F.when(F.col("fit").isNull(), rest["score"]).alias("block_score"))
