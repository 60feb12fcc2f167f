"""Column expression helpers for text operators, using only built-in Spark functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of every array function that uses it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes.

    Appending to an array copies it, so a single pass would take quadratic time.
    """

    def combine_shifted(acc: Column, shift: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - shift), zero))
        )

    def scan(values: Column) -> Column:
        levels = sequence(zero, floor(log2(size(values) + 1)))
        shifts = transform(levels, lambda level: F.pow(lit(2), level).cast("int"))
        return aggregate(shifts, values, combine_shifted)

    zero = lit(0)
    return let(numbers.cast("array<int>"), scan)


def drop_contained_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span, comparing ``end``. Input must be sorted by start."""

    def filter_spans(arr: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                arr, lambda span, i: (i == 0) | (span["end"] > get(max_ends, i - 1))
            )

        return let(prefix_scan(arr["end"], greatest), filter_by_end)

    return let(spans, filter_spans)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``value`` and ``end``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. They are computed from
    the lengths of the matches and the gaps between them. The pattern must not match an empty string.
    """

    def to_span(value: Column, end: Column) -> Column:
        return named_struct(start=end - length(value), value=value, end=end)

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        deltas = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = zip_with(values, prefix_scan(deltas, add), to_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition)).cast("bigint")


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
