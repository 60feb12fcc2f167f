"""Detect credentials in text by pattern and entropy, using only built-in Spark functions."""

import math
import re
import string
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tillroll.llm.expressions import (
    let,
    named_struct,
    drop_contained_spans,
    regex_matches,
)
from tillroll.llm.frames import text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"

# A maximal run of characters used in keys, followed by optional base64 padding.
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"


class CharacterClass(NamedTuple):
    """Flags a run of ``alphabet`` if any ``window`` reaches ``min_bits`` entropy per character."""

    alphabet: str
    window: int
    min_bits: float


# Hexadecimal, uppercase, lowercase and base64 keys. Each threshold is about two standard deviations
# below the entropy of a window of random characters.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 24, 3.1),
    CharacterClass(string.digits + string.ascii_uppercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_lowercase, 20, 3.5),
    CharacterClass(string.digits + string.ascii_letters + "+/_-", 20, 3.75),
)

# Candidates matching any of these patterns are ignored, regardless of entropy.
ALLOW_LIST = (
    # Words, numbers, and the paths and identifiers that are made of them.
    r"^(?:(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]*+(?:[+/_=-]++|$))++$",
    # UUIDs.
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Integrity hashes of packages and scripts.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and alphabets in documentation.
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}|abcdefgh|012345678",
)

# Sums of count * log2(count) use fixed-point arithmetic to avoid floating-point drift.
_FIXED_POINT_SCALE = 1 << 40


def scan_secrets(
    docs: DataFrame,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column of spans with ``kind``, ``start`` and exclusive ``end``.

    Three kinds are pattern-based and always reported: ``assign`` (a credential name through the end
    of a value of at least eight characters), ``access`` (an access key) and ``hex`` (a long hex
    string). A candidate not contained in one of those spans is reported as ``entropy`` if it meets
    the entropy threshold of any of ``classes`` and does not match ``allow_list``.

    Offsets are zero-based and count code points. Spans are sorted by start, then by kind in the
    order above. Null or empty text yields no spans. Only the ``text`` column is read.
    """

    def scan(text: Column) -> Column:
        def add_entropy_spans(pattern_spans: Column) -> Column:
            candidates = _drop_covered_candidates(
                regex_matches(text, CANDIDATE_PATTERN), pattern_spans
            )
            return concat(
                pattern_spans, _high_entropy_spans(candidates, classes, allow_list)
            )

        return transform(
            sort_array(let(_pattern_spans(text), add_entropy_spans)), _resolve_kind_name
        )

    return docs.withColumn("secrets", let(text_or_empty(), scan))


def max_window_entropy(
    run: Column, alphabet: str, window: int, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``run``.

    The window advances one character at a time, updating only the counts and entropy terms of the
    incoming and outgoing characters. Returns null if ``run`` is shorter than ``window``.
    Stops early once the entropy reaches ``stop_threshold``, which keeps long random runs cheap.
    """
    terms = [
        round(_FIXED_POINT_SCALE * n * math.log2(max(n, 1))) for n in range(window + 1)
    ]
    term_deltas = lit(np.diff(terms))

    def entropy(total: Column) -> Column:
        return math.log2(window) - total / float(_FIXED_POINT_SCALE * window)

    def find_min_window_total(chars: Column) -> Column:
        def get_symbol(index: Column) -> Column:
            return coalesce(position(get(chars, index), lit(alphabet)), lit(0))

        def advance_window(state: Column, index: Column) -> Column:
            incoming = get_symbol(index)
            outgoing = get_symbol(index - window)

            def add_incoming(counts: Column) -> Column:
                total = (
                    state["total"]
                    - term_deltas[counts[outgoing]]
                    + term_deltas[counts[incoming]]
                )
                min_total = when(index >= window - 1, least(state["least"], total))
                return named_struct(
                    counts=_add_at(counts, incoming, 1), total=total, least=min_total
                )

            next_state = let(_add_at(state["counts"], outgoing, -1), add_incoming)
            return when(entropy(state["least"]) >= stop_threshold, state).otherwise(
                next_state
            )

        # The window starts before the run, filled with the padding symbol 0.
        initial_state = named_struct(
            counts=lit([window] + [0] * len(alphabet)),
            total=lit(terms[window]).cast("bigint"),
            least=lit(None).cast("bigint"),
        )
        return aggregate(
            transform(chars, lambda _, index: index), initial_state, advance_window
        )["least"]

    return entropy(let(split(run, ""), find_min_window_total))


def _add_at(counts: Column, index: Column, amount: int) -> Column:
    def add(i: Column) -> Column:
        tail = F.slice(counts, i + 2, size(counts))
        return concat(F.slice(counts, 1, i), array(counts[i] + amount), tail)

    return let(index, add)


def _pattern_spans(text: Column) -> Column:
    def find_matches_if(may_match: Column, pattern: str) -> Column:
        return when(may_match, regex_matches(text, pattern)).otherwise(array())

    assignments = F.filter(
        find_matches_if(text.contains("=") | text.contains(":"), ASSIGNMENT_PATTERN),
        lambda match: length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    return concat(
        _spans(assignments, "assign"),
        _spans(find_matches_if(text.contains("AKIA"), ACCESS_KEY_PATTERN), "access"),
        _spans(regex_matches(text, HEX_KEY_PATTERN), "hex"),
    )


def _high_entropy_spans(
    candidates: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def meets_entropy_threshold(
        value: Column, alphabet: str, window: int, min_bits: float
    ) -> Column:
        runs = regexp_extract_all(
            value, lit(f"[{re.escape(alphabet)}]{{{window},}}"), 0
        )
        return exists(
            runs,
            lambda run: max_window_entropy(run, alphabet, window, min_bits) >= min_bits,
        )

    def is_secret(match: Column) -> Column:
        value = match["value"]
        is_allowed = reduce(or_, map(value.rlike, allow_list), lit(False))
        is_high_entropy = reduce(
            or_,
            (meets_entropy_threshold(value, *char_class) for char_class in classes),
            lit(False),
        )
        return ~is_allowed & is_high_entropy

    return _spans(F.filter(candidates, is_secret), "entropy")


def _drop_covered_candidates(candidates: Column, pattern_spans: Column) -> Column:
    """Return the ``candidates`` not contained in any of ``pattern_spans``."""

    def as_match(span: Column) -> Column:
        # The null value makes a pattern span sort before a candidate with the same start.
        return named_struct(
            start=span["start"], value=lit(None).cast("string"), end=span["end"]
        )

    def drop_covered(matches: Column) -> Column:
        outer_spans = drop_contained_spans(
            sort_array(concat(transform(pattern_spans, as_match), matches))
        )
        uncovered = F.filter(outer_spans, lambda match: match["value"].isNotNull())
        return when(
            (size(matches) > 0) & (size(pattern_spans) > 0), uncovered
        ).otherwise(matches)

    return let(candidates, drop_covered)


def _spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs that sort by start, then by kind."""
    kind_index = lit(KINDS.index(kind))
    return transform(
        matches,
        lambda match: named_struct(
            start=match["start"], kind_no=kind_index, end=match["end"]
        ),
    )


def _resolve_kind_name(span: Column) -> Column:
    kind = lit(list(KINDS))[span["kind_no"]]
    return named_struct(kind=kind, start=span["start"], end=span["end"])
