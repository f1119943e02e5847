"""Incremental search for secrets in versioned texts, with built-in Spark functions.

Every text is addressed by its content: the blob is the SHA-256 of the bytes. A
ledger lists which blobs have been scanned under which version of the rules. A
run scans each blob without such an entry once, however many paths or versions
hold it, and joins the findings back to all of them.

Spans are ``kind:start:end`` in code points with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import let, whole_text


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates; at least ``min_chars`` of ``group`` make a secret.

    ``hint`` is a fixed text that every match holds, as a quick test; empty for none.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    hint: str = ""


# A private key from its BEGIN line over the base64 lines to the END line, if there is one. Line ends may be
# written out as \n, or be lost; then only long runs of base64 count, and what stands before the END line.
_GAP = r"(?:\s|\\[nr])"
_PEM = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        rf"(?:{_GAP}*+(?:Proc-Type|DEK-Info):\x20*+(?:(?!\\[nr])\S)++)*+"
        rf"(?:{_GAP}*+[A-Za-z0-9+/]{{40,}}+=*+|{_GAP}*+[A-Za-z0-9+/]++=*+(?={_GAP}*+-----END )"
        r"|[\x20\t\r]*+\n\s*+[A-Za-z0-9+/]++=*+(?=[\x20\t\r]*+(?:\n|\z))|\\n[A-Za-z0-9+/]++=*+(?=\\[nr]))*+"
        rf"(?:{_GAP}*+-----END [A-Z ]*PRIVATE KEY-----)?+")

# The order settles spans that start at the same place.
RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_chars=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20, hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}", min_chars=24),
    SecretRule("forge", r"gh[opsur]_[A-Za-z0-9]{36,}", hint="gh"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint="eyJ"),
    SecretRule("pem", _PEM, hint="-----BEGIN "),
)
RULES_VERSION = "2"
BLOB_LEDGER = "blob string, rules string, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """All secrets of one rule, left to right without overlap."""
    def found(parts: Column) -> Column:
        # The text between matches and the matches themselves add up to the places.
        def placed(values: Column) -> Column:
            begin = F.struct(F.lit(0).alias("at"), F.array().cast(
                "array<struct<start:int,rank:int,kind:string,end:int>>").alias("out"))

            def step(state: Column, k: Column) -> Column:
                start = state["at"] + F.length(F.get(parts, k))
                end = start + F.length(F.get(values, k))
                span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                                end.alias("end"))
                return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))
            return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), begin, step, lambda s: s["out"])
        return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), placed)

    spans = let(F.split(text, rule.pattern, -1), found)
    if rule.group:
        sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
        spans = let(sizes, lambda n: F.filter(spans, lambda s, k: F.get(n, k) >= rule.min_chars))
    else:
        spans = F.filter(spans, lambda s: s["end"] - s["start"] >= rule.min_chars)
    there = text.rlike(rule.pattern)
    return F.when((text.contains(rule.hint) & there) if rule.hint else there, spans)


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The spans of all rules by start, then in the order of the rules."""
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return F.sort_array(F.concat(*(F.coalesce(_spans(text, r, i), none) for i, r in enumerate(rules))))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES,
                   rules_version: str = RULES_VERSION) -> DataFrame:
    """Ledger rows (``blob``, ``rules``, ``spans``) for the texts not yet scanned under these rules.

    ``versions`` has a ``text`` per path and version. Append the result to the ledger.
    """
    text = whole_text(versions)
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if ledger is not None:
        blobs = blobs.join(ledger.filter(F.col("rules") == rules_version).select("blob"), "blob", "left_anti")
    return blobs.select("blob", F.lit(rules_version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans"))


def secrets_by_path(versions: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """``versions`` with the ``spans`` that the ledger holds for their texts (empty if none).

    A null text counts as empty; repeated rows each get the findings; a column
    named ``spans`` is replaced, all others stay.
    """
    found = (ledger.filter((F.col("rules") == rules_version) & (F.size("spans") > 0))
             .select("blob", "spans").dropDuplicates(["blob"]))
    # The row travels as one value, so its columns may have any names.
    row = F.struct(*(F.col(f"`{c}`") for c in versions.columns if c != "spans")).alias("row")
    out = versions.select(row, F.sha2(whole_text(versions), 256).alias("blob")).join(found, "blob", "left")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return out.select("row.*", F.coalesce("spans", none).alias("spans"))


def hide_private_keys(text: Column) -> Column:
    """``text`` with each private key replaced by ``[pem]``.

    Do this before lines are removed: without its BEGIN line a key is no longer recognised.
    """
    return F.when(text.contains("-----BEGIN "), F.regexp_replace(text, _PEM, "[pem]")).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by ``[kind]``; of spans that overlap the first counts."""
    def step(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < state["at"], F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(piece)).alias("out")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    changed = F.aggregate(spans, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text) - s["at"])))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
