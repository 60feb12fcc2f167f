"""Rule-based quality filtering that compiles a table of thresholds into one Spark projection.

The metrics are similar to those in Rae et al., "Scaling language models" (2021), appendix A. They
use only built-in Spark functions and need no shuffle or Python worker.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.expressions import WORD_PATTERN, count_where, let, named_struct
from tillroll.llm.frames import text_or_empty, with_struct_fields
from tillroll.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]+"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦]\s"
REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """Bounds on a document's ``measure`` count, optionally divided by its ``per`` count.

    Bounds are inclusive, and a ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.3),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add text counts, ``failed_rules`` (in rule order) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and lines without words are ignored. The counts are:

    - ``n_words``, ``word_chars`` (in code points), ``n_symbols`` and ``n_stop_words``;
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence;
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
      ``n_ellipsis_lines``.

    All counts are 0 for a null or empty text, so it fails the length rule. Only ``text`` is read.
    """

    def evaluate_rules(counts: Column) -> Column:
        def add_result_fields(failed_rules: Column) -> Column:
            return counts.withField("failed_rules", failed_rules).withField(
                "kept", size(failed_rules) == 0
            )

        violations = [when(_violates_rule(rule, counts), rule.name) for rule in rules]
        return let(
            array_compact(F.array(*violations).cast("array<string>")), add_result_fields
        )

    return with_struct_fields(
        docs,
        let(
            let(text_or_empty(), lambda text: _compute_text_counts(text, stop_words)),
            evaluate_rules,
        ),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = try_divide(counts[rule.measure], counts[rule.per] if rule.per else lit(1))
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_stop_words": count_where(words, lambda word: word.isin(stop_word_forms)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_where(
                lines, lambda line: line.rlike(BULLET_LINE_PATTERN)
            ),
            "n_ellipsis_lines": count_where(lines, _ends_with_ellipsis),
        }
        return named_struct(**{name: n.cast("bigint") for name, n in counts.items()})

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(named_struct(words=words, lines=lines), build_counts)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows of ``REPEAT_WINDOW`` words.

    Most texts have no repeats, which a cheap hash check detects. The rest are compared exactly.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = _zip_with_offset(hashes, 1 << level, lambda a, b: xxhash64(a, b))

    def window_at(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return named_struct(window=window, start=start)

    def get_duplicate_starts(a: Column, b: Column) -> Column:
        start_pair = F.array(a["start"], b["start"])
        return when(a["window"] == b["window"], start_pair).otherwise(F.array())

    def count_covered_words(starts: Column) -> Column:
        increments = _zip_with_offset(
            starts, 1, lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        total = aggregate(increments, lit(REPEAT_WINDOW), lambda acc, x: acc + x)
        return when(size(starts) > 0, total).otherwise(0)

    windows = sort_array(transform(sequence(lit(1), n_windows), window_at))
    duplicate_starts = sort_array(
        flatten(_zip_with_offset(windows, 1, get_duplicate_starts))
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(duplicate_starts, count_covered_words))
    )


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the element ``offset`` positions after it."""

    def zip_shifted(array: Column) -> Column:
        n_pairs = size(array) - offset
        shifted = F.slice(array, offset + 1, n_pairs)
        return zip_with(F.slice(array, 1, n_pairs), shifted, combine)

    return let(values, zip_shifted)
