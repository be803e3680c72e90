"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores the
measurements and a bitmask of the rules that failed; a policy is a named mask
of the rules it enforces. Applying another policy, or asking what a rule costs,
needs only the ledger, not the texts.

Null text has no words and fails as too short, like empty text. Whole texts are
measured. Rows that repeat an id are judged each. An empty table gives an empty
ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.text import SPACES, let, whole, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule's failure over the measurements; its place is its bit in the ledger.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Rules enforced by each policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "repeated_lines", "symbols", "word_length"),
}


def mask_of(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def words_in_repeats(hashes: Column) -> Column:
    """How many words lie in a window that occurs twice or more, from the hashes of all windows.

    Sorted with their places, equal windows are neighbours. Going through the
    places in order, each adds the words that the one before did not cover.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        placed,
        lambda p: F.filter(
            F.transform(
                p,
                lambda w, k: F.when(
                    (F.get(p, k - 1)["h"] == w["h"]) | (F.get(p, k + 1)["h"] == w["h"]), w["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        ),
    )
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.sort_array(repeated),
        start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
    )
    return covered["n"]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of its whole text."""
    text = whole("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    word_hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    windows = let(
        word_hashes,
        lambda h: F.transform(
            F.slice(h, WINDOW, F.size(h)),
            lambda last, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW - 1)], last),
        ),
    )
    counted = docs.select(
        "doc_id",
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.size(words(text)).cast("long").alias("n_words"),
        windows.alias("windows"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(words_in_repeats(F.col("windows")))
        .cast("long")
        .alias("n_repeat_words"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements with ``failed``, the mask of the rules that the document breaks."""
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", reduce(Column.bitwiseOR, bits))


def keeps(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that break it, and those that only it removes.

    Documents are first counted by mask, so at most ``2 ** len(RULES)`` rows remain.
    """
    masks = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("failed")).count()
    named = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]])
    each = masks.select("failed", "count", F.inline(named))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed") == F.col("bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )
