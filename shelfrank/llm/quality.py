"""Quality rules evaluated once, kept as bits, and judged by policies afterwards.

``rule_ledger`` measures every document and writes one bit for each rule that
it fails.  A policy is a named, versioned set of rules: a new one, or a study
of what each rule removes, reads the ledger's bits and never the texts again.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"

#: Each rule and when a document fails it. A rule's place is its bit: add new ones at the end.
RULES: dict[str, Column | str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "few_sentences": "n_words >= 50 and 200 * n_stops < n_words",
}
#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "symbols", "repeated_lines", "short_words", "long_words", "shouting"),
}


def _count(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _bit(place: Column) -> Column:
    """2 to the power of ``place``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once however often the body uses it.

    A column of its own would not do: the optimizer may write its expression
    into the functions that run for each element of an array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _windows(words: Column, bits: Column) -> Column:
    """For each three words in a row, a hash with the place of the first in its lowest ``bits`` bits."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(_bit(bits) - 1, lambda place: F.transform(
        starts, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))
        .bitwiseAND(F.bitwise_not(place)).bitwiseOR(at.cast("bigint"))))


def _repeated_words(words: Column) -> Column:
    """How many words are in windows of three that occur twice or more."""
    def covered(starts: Column) -> Column:
        # Each window covers three words, or as many as there are before the next one.
        none = F.lit(0).cast("bigint")
        return F.aggregate(
            starts, F.struct(none.alias("words"), none.alias("stop")),
            lambda sofar, start: F.struct(
                (sofar.words + start + 3 - F.greatest(start, sofar.stop)).alias("words"), (start + 3).alias("stop")),
            lambda end: end.words)

    def repeated(hashes: Column, bits: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", one, bits) == F.call_function("shiftright", other, bits),
                              F.lit(False))

        found = F.filter(hashes, lambda x, at: same(x, F.get(hashes, at + 1)) | same(x, F.get(hashes, at - 1)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(_bit(bits) - 1)))

    return _let(F.length(F.bin(F.size(words).cast("bigint"))), lambda bits: covered(
        _let(F.sort_array(_windows(words, bits)), lambda hashes: repeated(hashes, bits))))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, measurements) of every row; a null text counts as empty.

    n_repeat_words counts the words in windows of three that occur twice or
    more.  Windows are compared by a hash of 64 bits less those that number the
    text's words, sorted so that equal ones meet.
    """
    text = F.col("text")
    frame = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = _let(F.array_remove(F.split(text, _SPACES), ""), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    lines = _let(F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != ""), lambda lines: F.struct(
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines")))
    return frame.select("doc_id", "text", words.alias("by_word"), lines.alias("by_line")).select(
        "doc_id", "by_word.*", "by_line.*", F.length(F.translate(text, SPACE, "")).cast("bigint").alias("word_chars"),
        _count(text, "#*$%&|<>").alias("n_symbols"), _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _count(text, ".!?").alias("n_stops"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of a set of rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row and ``failed``, with one bit set for each rule of RULES it fails."""
    measured = measure(docs)
    bits = [F.when(F.expr(test), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, failing, only_failing, kept_without).

    ``failing`` documents break the rule, ``only_failing`` break no other rule
    of the policy, and ``kept_without`` would stay if the rule were dropped.
    """
    rules = POLICIES[policy]
    failed = F.col("failed").bitwiseAND(F.lit(mask(rules)))
    groups = ledger.groupBy(failed.alias("bits")).count()  # at most one row for each combination of rules
    each = groups.select("bits", "count", F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in rules))).alias("own"))
    bit, bits = F.col("own.bit"), F.col("bits")

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0))

    return each.groupBy("own.rule").agg(
        total(bits.bitwiseAND(bit) != 0).alias("failing"), total(bits == bit).alias("only_failing"),
        total(bits.bitwiseAND(F.bitwise_not(bit)) == 0).alias("kept_without"))
