"""Threshold-based text quality rules, compiled into one projection of built-in functions.

Every metric is computed per row, so there is no shuffle and no risk of key skew.
The most expensive step sorts a text's hashed n-grams, which is O(n log n) for n words.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import WORD_PATTERN, with_struct_fields

_WINDOW_WORDS = 3
# Each n-gram is packed into one integer: its hash, then this many low bits for its start index.
_START_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """A text passes if ``measure``, divided by the metric ``per`` if given, is within bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self) -> Column:
        """Return whether the rule is violated, cross-multiplying to avoid division by zero."""
        value = F.col(self.measure)
        denominator = F.col(self.per) if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.at_least is None
            else value < denominator * self.at_least
        )
        too_high = (
            F.lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)

# Mostly based on Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.25),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for was on as by at this from are
    der die das und ein eine den mit auf nicht sich für des zu ist von im dem
    de la le les et un une du en est que pour dans sur par avec au qui
    el los las y una se por con no su para al lo del es
    """.split())


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, ``broken_rules`` (violated rule names) and ``kept`` (no violations).

    Words are runs of characters other than ASCII whitespace. Lines are split on line feeds and
    counted only if they contain a word. The metrics, all 0 for null or empty text, are:

    - ``n_words``, and ``word_chars``, their total length in code points;
    - ``n_symbols`` (``#*$%&|<>``), ``n_non_letters`` and ``n_capitals`` among those characters;
    - ``n_stop_words``, the words found in ``stop_words``, capitalized or not;
    - ``n_repeat_words``, the words covered by a trigram that occurs more than once in the text;
    - ``n_lines``, and among them ``n_dup_lines`` (repeats of an earlier line), ``n_bullet_lines``
      and ``n_ellipsis_lines``.

    Thresholds are inclusive. Duplicate rows get the same result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Wrapping the metrics in a generator evaluates them once, however many filters reference them.
    metrics = F.zip_with(
        F.array(words),
        F.array(lines),
        lambda w, ls: _compute_metrics(text, w, ls, stop_words),
    )
    rule_results = F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    violations = F.array_compact(rule_results.cast("array<string>"))
    result_columns = {"broken_rules": violations, "kept": F.size(violations) == 0}
    return with_struct_fields(docs, F.explode(metrics)).withColumns(result_columns)


def stop_word_forms(stop_words: Collection[str]) -> list[str]:
    """Return the original and capitalized forms of the stop words, sorted."""
    return sorted({form for word in stop_words for form in (word, word.capitalize())})


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda w: w.isin(stop_word_forms(stop_words)))
        ),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^[ \t]*[-*•‣◦]"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is far cheaper than sorting strings, so n-grams are prefiltered by hash.
    Those that share a hash are then compared by their words, which keeps the count exact.
    """

    def get_ngram_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return (
            F.shiftleft(F.hash(*get_ngram_words(start)).cast("bigint"), _START_BITS)
            + start
        )

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, non_overlapping_length),
            F.lit(0),
            lambda total, n: total + n,
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), pack_ngram
    )
    candidates = _items_with_duplicate_keys(
        ngrams, lambda ngram: F.shiftright(ngram, _START_BITS)
    )
    repeated = _items_with_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return _let(F.sort_array(repeated["start"]), count_covered_words)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``items`` whose ``key`` is not unique. Items must sort by that key first."""

    def filter_to_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, matches_neighbor)

    return _let(F.sort_array(items), filter_to_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)
