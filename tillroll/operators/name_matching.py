"""Longest-prefix matching of text against a name dictionary, using equi-joins on leading words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    size,
)

from tillroll.functions.text import leading_words, words
from tillroll.operators.joins import salted_join
from tillroll.sizing import fits_broadcast
from tillroll.sources.scratch import materialize

MAX_NAME_WORDS = 3


def with_longest_prefix_match(
    df: DataFrame,
    text_col: str,
    names: DataFrame,
    output_col: str,
    max_words: int | None = MAX_NAME_WORDS,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the longest name that is a whole-word prefix of ``text_col``, or null.

    ``text_col`` must already be cleaned, and ``names`` must hold distinct cleaned values in
    ``name``. Names with more than ``max_words`` words never match; pass None for no limit. If the
    dictionary is too large to broadcast, it is matched against the distinct prefixes first, so
    ``df`` is shuffled once rather than once per prefix length. ``keys_from`` is an optional,
    cheaper DataFrame that also has ``text_col``, used to detect skewed prefixes in that shuffle.
    """
    if max_words is None:
        lengths = [n for (n,) in names.select(size(words("name"))).distinct().collect()]
    else:
        lengths = list(range(1, max_words + 1))
    prefix = leading_words(text_col, max(lengths, default=1))
    df = df.withColumn("_lead", prefix)
    if not lengths or can_broadcast_dictionary(names):
        return _match_prefixes(df, names, output_col, lengths).drop("_lead")
    prefixes = materialize(df.select("_lead").distinct(), "leading-words")
    matched = _find_longest_matches(prefixes, names, output_col, lengths)
    key_source = df if keys_from is None else keys_from.withColumn("_lead", prefix)
    return salted_join(df, matched, "_lead", "left", keys_from=key_source).drop("_lead")


def can_broadcast_dictionary(names: DataFrame) -> bool:
    """Return whether ``with_longest_prefix_match`` broadcasts ``names`` and so scans its input once."""
    return fits_broadcast(_build_lookup(names))


def _build_lookup(names: DataFrame) -> DataFrame:
    return names.select(col("name").alias("_words"), col("name").alias("_name"))


def _match_prefixes(
    df: DataFrame, names: DataFrame, output_col: str, lengths: list[int]
) -> DataFrame:
    lookup = _build_lookup(names)
    matched = df.withColumn(output_col, lit(None).cast("string"))
    for n_words in sorted(lengths, reverse=True):
        keyed = matched.withColumn("_words", leading_words("_lead", n_words))
        joined = keyed.join(lookup, "_words", "left")
        matched = joined.select(
            *df.columns, coalesce(output_col, "_name").alias(output_col)
        )
    return matched


def _find_longest_matches(
    prefixes: DataFrame, names: DataFrame, output_col: str, lengths: list[int]
) -> DataFrame:
    """Match all prefix lengths in one join. The longest match sorts last, so ``max`` selects it."""
    candidate_prefixes = array_distinct(
        array(*(leading_words("_lead", n) for n in lengths))
    )
    candidates = prefixes.withColumn("name", explode(candidate_prefixes))
    if not fits_broadcast(names):
        # A shuffled hash join holds one partition of names per task and avoids sorting the prefixes.
        names = names.hint("shuffle_hash")
    matched = salted_join(candidates, names, "name", "left_semi")
    return matched.groupBy("_lead").agg(F.max("name").alias(output_col))
