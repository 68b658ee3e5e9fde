"""Quality rules for texts, kept as a ledger of measurements and failure bits.

Every text is measured once, and every rule is evaluated once on these measurements.  The ledger stores
the measurements and, in ``failures``, one bit for each rule that the text fails.  A policy is a set of
rules; applying it, or asking what the corpus would be without one of its rules, is bit arithmetic on the
ledger and never reads a text again.

All steps are DataFrame operations.  A text is handled whole within its row, so memory grows with the
longest text.  Three-word windows are compared by 64-bit hashes: in a text of 20,000 words the chance that
two different windows are taken for equal is about one in a hundred thousand million.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import Store

_WHITE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """A named condition, as SQL over the measurements, that holds for texts that fail."""

    name: str
    fails: str


#: The place of a rule is its bit in stored ledgers: add new rules at the end, and never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 20 * n_words"),
    Rule("duplicate_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
BASE_RULES = ("few_words", "repeated_windows")
#: Policies by version.  A version never changes; a new decision is a new version.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "duplicate_lines", "word_length"),
}


def measured(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts for every text, with the id column; a null or empty text has zeros.

    ``n_words`` and ``word_chars`` count words (runs of other than ASCII white space) and their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with a word and ``n_dup_lines`` those
    equal to an earlier one, ``n_repeat_words`` the words within three-word windows that occur more than once.
    Write the result before filtering it: Spark would evaluate a filter's columns again from the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(line, F.lit(_WHITE))) > 0)
    split = documents.select(
        F.col(id_column).alias("id"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.array_remove(F.split(text, "[ \t-\r]+"), "").alias("words"),
        filled.alias("lines"),
    )
    hashed = split.select(
        "id",
        "n_symbols",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    windows = hashed.withColumn(
        "windows", F.transform(starts, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    ).drop("hashes")
    # Equal windows are neighbours once sorted.  Most texts repeat none, and are not sorted.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("place")))
    return windows.withColumn("placed", F.when(repeats, F.sort_array(placed))).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(_words_covered(F.col("placed")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def _words_covered(placed: Column) -> Column:
    """How many words lie in windows that have an equal neighbour."""

    def repeated(entry: Column, i: Column) -> Column:
        before, after = F.get(placed, i - 1)["window"], F.get(placed, i + 1)["window"]
        return entry["window"].eqNullSafe(before) | entry["window"].eqNullSafe(after)

    words = F.transform(F.filter(placed, repeated), lambda e: F.array(e["place"], e["place"] + 1, e["place"] + 2))
    return F.size(F.array_distinct(F.flatten(words)))


def rule_ledger(
    documents: DataFrame, store: Store, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The measurements of every text and ``failures``, the bits of the rules that it fails.

    The ledger is a stored table, so filters on it do not measure texts again.
    """
    bits = F.lit(0).cast("bigint")
    for place, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(0).cast("bigint"))
    return store.write(measured(documents, id_column, text_column).withColumn("failures", bits), "ledger")


def rule_bits(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def passes(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of the ledger fails none of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(names, rules)).cast("bigint")) == 0


def ablations(
    ledger: DataFrame, policies: dict[int, tuple[str, ...]] = POLICIES, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """What each rule of each policy does: ``policy, rule, failed, rejected_alone, kept, kept_without``.

    ``rejected_alone`` texts fail no other rule of the policy, so they would be kept without this one.  The
    ledger is reduced to one count for each set of failures first, so the policies cost nothing per text.
    An empty ledger has no rows.
    """
    entries = F.array(*[
        F.struct(
            F.lit(version).alias("policy"), F.lit(name).alias("rule"),
            F.lit(rule_bits((name,), rules)).cast("bigint").alias("bit"),
            F.lit(rule_bits(names, rules)).cast("bigint").alias("bits"),
        )
        for version, names in policies.items() for name in names
    ])
    sets = ledger.groupBy("failures").agg(F.count("*").alias("n")).select("failures", "n", F.inline(entries))
    within = F.col("failures").bitwiseAND(F.col("bits"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return sets.groupBy("policy", "rule").agg(
        total(within.bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(within == F.col("bit")).alias("rejected_alone"),
        total(within == 0).alias("kept"),
        total((within == 0) | (within == F.col("bit"))).alias("kept_without"),
    )
