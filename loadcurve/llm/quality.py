"""Quality rules: a threshold table compiled into one projection over the text column."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import whole_text

#: Words are runs of anything but these characters.
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Languages of the stop words; texts in others need none.
LANGUAGES = ("en", "fr", "de", "es")
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "on", "are", "this", "by",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "ein", "eine", "nicht", "für", "auf",
    "el", "los", "las", "y", "a", "se", "del", "con", "no", "una", "por", "su", "para", "es", "al", "lo",
)


class Rule(NamedTuple):
    """A document passes if ``least`` <= ``metric`` <= ``most``; None leaves a side open."""

    metric: str
    least: float | None = None
    most: float | None = None


#: Words, share of words in repeated passages, word length, symbols per word, distinct stop
#: words, share of repeated lines, and letters per word character.
RULES = (
    Rule("n_words", least=20),
    Rule("repeat_ratio", most=0.30),
    Rule("word_length", least=2, most=16),
    Rule("symbol_ratio", most=0.30),
    Rule("n_stop_words", least=2),
    Rule("dup_line_ratio", most=0.50),
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that stand twice or more in the text.

    Windows are told apart by 64-bit hashes within one text.
    """

    def positions(order: Column) -> Column:
        """Where repeated windows start, from (hash, position) pairs in hash order."""
        twice = F.filter(
            F.sequence(F.lit(0), F.size(order) - 1),
            lambda j: (F.get(order, j)["h"] == F.get(order, j + 1)["h"])
            | (F.when(j > 0, F.get(order, j - 1)["h"]) == F.get(order, j)["h"]))
        return F.sort_array(F.transform(twice, lambda j: F.get(order, j)["i"]))

    def covered(starts: Column) -> Column:
        """Words under windows that start at the given places."""
        steps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1),
                           lambda after, here: F.least(after - here, F.lit(width)))
        return F.aggregate(steps, F.lit(width), lambda total, step: total + step)

    def repeats(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bound(bound(order, positions), covered))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) <= width, 0).otherwise(bound(hashes, repeats))


def metrics(text: Column) -> Column:
    """A struct of all counts and ratios of one whole text."""

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
        counts = F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
            bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
            _repeated_words(words, WINDOW).cast("bigint").alias("n_repeat_words"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).cast("bigint").alias("n_stop_words"),
        )

        def ratios(c: Column) -> Column:
            per_word = F.greatest(c["n_words"], F.lit(1))
            return F.struct(
                *(c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")),
                c["lines"]["dup"].cast("bigint").alias("n_dup_lines"),
                (c["n_repeat_words"] / per_word).alias("repeat_ratio"),
                (c["word_chars"] / per_word).alias("word_length"),
                (c["n_symbols"] / per_word).alias("symbol_ratio"),
                (c["lines"]["dup"] / F.greatest(c["lines"]["n"], F.lit(1))).alias("dup_line_ratio"),
            )

        return bound(counts, ratios)

    return bound(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), of_words)


def failed_rules(m: Column, rules: Sequence[Rule]) -> Column:
    """The metrics of the rules that a document breaks, in the table's order."""
    broken = []
    for rule in rules:
        sides = [m[rule.metric] < rule.least] if rule.least is not None else []
        sides += [m[rule.metric] > rule.most] if rule.most is not None else []
        broken += [F.when(side, F.lit(rule.metric)) for side in sides]
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", output: str = "quality",
                lang: str = "lang") -> DataFrame:
    """Add the struct ``output``: every metric, ``failed`` (metrics of broken rules) and ``kept``.

    One row per input row, without a shuffle. NULL and empty texts have no words and fail
    any rule that asks for some. A column already named ``output`` is replaced. Stop words
    are asked of texts whose ``lang`` (a code such as 'en' or 'en-GB') they cover or that
    have none.
    """
    covered = F.lit(True)
    if lang in docs.columns:
        covered = F.coalesce(F.lower(F.substring(F.col(f"`{lang}`").cast("string"), 1, 2)).isin(*LANGUAGES), F.lit(True))
    measured = bound(metrics(whole_text(text)), lambda m: F.struct(
        m.alias("m"), F.filter(failed_rules(m, rules), lambda rule: covered | (rule != "n_stop_words")).alias("failed")))
    return docs.withColumn(output, measured).withColumn(output, F.struct(
        f"{output}.m.*", f"{output}.failed", (F.size(f"{output}.failed") == 0).alias("kept")))
