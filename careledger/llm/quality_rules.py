"""Line-first cleaning of documents with built-in Spark functions.

Each line is judged alone: lines that are mostly punctuation, menus and known
boilerplate are removed. A document is rejected if that takes too much of its
text, or if it is too short or repeats itself too much. Everything is one pass
over the documents without a shuffle.

Defined results for odd input: a null text counts as empty; an empty document
has zero counts and is rejected as too short; repeated rows are judged alike;
further columns are passed through, and a column named like a result is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.tables import SPACE_CLASS, let, split_words, whole_text

SYMBOLS = r"[#*$%&|<>]"
# Marks that stand between the entries of menus and breadcrumbs.
MENU_MARKS = r"[|»›•·]"
PUNCTUATION = r"[\p{P}\p{S}]"
# Phrases of page furniture and licence notices.
BOILERPLATE = (
    r"(?i)all rights reserved|licen[sc]ed under|released under the|terms of (?:use|service)|privacy policy"
    r"|accept (?:all )?cookies|uses cookies|enable javascript|subscribe to our|sign up for our|click here to"
    r"|share on (?:facebook|twitter)|lorem ipsum|skip to (?:main )?content|back to top")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are per cent. Longer lines than ``max_notice_chars`` are prose, not notices."""

    min_words: int = 50
    max_repeat_share: int = 50
    min_punctuation: int = 6
    max_punctuation_share: int = 20
    max_menu_marks: int = 3
    max_notice_chars: int = 200
    max_removed_share: int = 50


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Windows are compared by 64-bit hashes; sorting them happens only in
    documents that repeat one.
    """
    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            def twin(e, k):
                return ((k > 0) & (F.get(s, k - 1)["h"] == e["h"])) | (F.get(s, k + 1)["h"] == e["h"])
            return F.sort_array(F.transform(F.filter(s, lambda e, k: F.coalesce(twin(e, k), F.lit(False))),
                                            lambda e: e["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(let(order, repeated), start,
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"),
                                                 p.alias("last")),
                           lambda a: a["n"])

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    counted = let(words, lambda w: F.when(F.size(w) >= 3, let(
        windows(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)))))
    return F.coalesce(counted, F.lit(0)).cast("long")


def failing_line(line: Column, rules: QualityRules) -> Column:
    """True for a line of punctuation, a menu or boilerplate."""
    dense = let(F.regexp_count(line, F.lit(PUNCTUATION)), lambda n: (
        (n >= rules.min_punctuation) & (100 * n > rules.max_punctuation_share * F.length(line))))
    menu = F.regexp_count(line, F.lit(MENU_MARKS)) >= rules.max_menu_marks
    return dense | menu | ((F.length(line) <= rules.max_notice_chars) & line.rlike(BOILERPLATE))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with counts, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text``, ``kept``.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "clean_text", "removed_chars", "kept")
    out = docs.drop(*added)
    text = whole_text(out)
    worded = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{SPACE_CLASS}]"))
    out = out.withColumns({
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "_counts": let(split_words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("words"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            _repeat_words(w).alias("repeat"))),
        "clean_text": F.array_join(F.filter(F.split(text, "\n", -1),
                                            lambda x: ~failing_line(x, rules)), "\n"),
    })
    out = out.withColumns({
        "n_words": F.col("_counts.words"), "word_chars": F.col("_counts.chars"),
        "n_repeat_words": F.col("_counts.repeat")}).drop("_counts")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    lost = 100 * (F.length(text) - F.length("clean_text")) > rules.max_removed_share * F.length(text)
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~lost)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, without their failing lines; the columns of ``docs``."""
    # The row travels as one value, so a column of it may be named like a result.
    judged = judge_documents(docs.select("text", F.struct("*").alias("_doc")), rules)
    # Spark would move a filter below the cleaning and so do that twice; exploding keeps it in place.
    kept = judged.select("_doc", F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("clean_text"))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*(new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns))
