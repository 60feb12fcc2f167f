"""String expressions for receipt item descriptions and brand names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    trim,
    upper,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

# Whitespace sequences that need normalizing to a single space.
IRREGULAR_WHITESPACE = ("  ", *ASCII_WHITESPACE[1:])


def has_text(column: str) -> Column:
    """Check that a value contains more than ASCII whitespace, i.e. ``cleaned`` returns non-null."""
    return btrim(column, lit(ASCII_WHITESPACE)) != ""


def cleaned(column: str) -> Column:
    """Lowercase and trim text, collapsing each run of ASCII whitespace to a single space.

    Return null for blank text. Accents and punctuation are preserved.
    """
    # Most values need no replacement, and substring checks are much cheaper than regexp_replace.
    is_irregular = expr(
        " OR ".join(f"contains(`{column}`, '{s}')" for s in IRREGULAR_WHITESPACE)
    )
    collapsed = when(is_irregular, regexp_replace(column, r"\s+", " ")).otherwise(
        col(column)
    )
    return when(has_text(column), lower(trim(collapsed)))


def words(column: str) -> Column:
    """Split cleaned text into words."""
    return split(column, " ")


def leading_words(column: str, n_words: int) -> Column:
    """Return the first ``n_words`` words of cleaned text, or all of it if it has fewer."""
    return substring_index(column, " ", n_words)


def case_style(column: str) -> Column:
    """Classify the letter case of non-null text as upper, lower, mixed or letterless."""
    is_upper = col(column) == upper(column)
    is_lower = col(column) == lower(column)
    return when(is_upper, when(is_lower, "letterless").otherwise("upper")).otherwise(
        when(is_lower, "lower").otherwise("mixed")
    )
