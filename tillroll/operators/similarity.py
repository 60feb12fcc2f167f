"""Near-duplicate text detection using the Jaccard similarity of character trigrams.

1. MinHash LSH banding (Broder, 1997) assigns similar texts to the same buckets.
2. Oversized buckets, such as those caused by a shared template, are split by prefix filtering on
   the rarest trigrams (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
3. Candidate pairs whose sizes or parity bits differ too much are pruned within the join. Longer
   texts have more parity bits, so few false positives are shuffled.
4. The exact similarity of each remaining pair is computed from the full texts.

Only the first step can produce false negatives, and only by chance. Neither bucket sizes nor the
number of matches per text are capped.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from tillroll.operators.joins import salted_join
from tillroll.operators.minhash import (
    SIGNATURE_SCHEMA,
    WIDE_PARITY_SPECS,
    compute_trigram_signatures,
    compute_trigram_similarities,
)
from tillroll.sizing import get_shuffle_partitions, repartition_if_small
from tillroll.sources.scratch import materialize, materialize_with_count

# For a pair exactly at the threshold: the approximate collision probability per band, and the
# maximum false negative rate across all bands. More similar pairs are missed far less often.
BAND_MATCH_RATE = 1 / 6
MISS_RATE = 0.002

# A bucket is oversized once it has about this many texts on each side, estimated from a sample.
MAX_BUCKET_SIZE = 100
SAMPLE_FRACTION = 0.1

# Columns included in every (text, bucket) row. Low-cardinality columns are adjacent to improve
# shuffle compression.
MEMBER_COLUMNS = ("parity", "id", "is_tagged", "size", *WIDE_PARITY_SPECS)

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


def find_near_duplicates(texts: DataFrame, threshold: float) -> DataFrame:
    """Pair each untagged text with every tagged text whose similarity is at least ``threshold``.

    ``texts`` must have distinct values in ``text``, and a ``tag`` that is null for untagged rows.
    Returns ``text``, ``tagged_text``, its ``tag`` and the exact ``similarity``. Texts shorter
    than three characters have no trigrams and never match.
    """
    signatures = with_signatures(texts, threshold)
    candidates = _find_candidate_pairs(
        assign_lsh_buckets(signatures, threshold), threshold
    )
    candidates = materialize(candidates, "candidates")

    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return compute_trigram_similarities(left.to_pylist(), right.to_pylist())

    # Join in the texts: they are much smaller than their trigram arrays, and the output needs them.
    untagged = signatures.where("NOT is_tagged").select("id", "text")
    tagged = signatures.where("is_tagged").selectExpr(
        "id AS tagged_id", "text AS tagged_text", "tag"
    )
    pairs = salted_join(repartition_if_small(candidates), untagged, "id")
    pairs = salted_join(pairs, tagged, "tagged_id", keys_from=candidates)
    # Mark the UDF nondeterministic so Spark doesn't evaluate it for both the filter and the output.
    similarity = similarity_udf.asNondeterministic()("text", "tagged_text")
    scored_pairs = pairs.select(
        "text", "tagged_text", "tag", similarity.alias("similarity")
    )
    return scored_pairs.where(col("similarity") >= threshold)


def with_signatures(texts: DataFrame, threshold: float) -> DataFrame:
    """Add ``id``, ``is_tagged`` and the ``compute_trigram_signatures`` columns, then materialize."""
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    band_size = max(1, round(math.log(BAND_MATCH_RATE) / math.log(threshold)))
    n_bands = math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**band_size)))

    @arrow_udf(SIGNATURE_SCHEMA)
    def signature_udf(batch: pa.Array) -> pa.Array:
        return compute_trigram_signatures(batch.to_pylist(), n_bands, band_size)

    # Repartition for full parallelism: hashing costs far more than Spark infers from the data size.
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text"
    )
    signatures = repartitioned.withColumn("signature", signature_udf("text"))
    # Sequential IDs compress better than hashes. Materialize them before use to keep them stable.
    signatures = signatures.withColumn("id", monotonically_increasing_id())
    columns = ("text", "tag", "id", "tag IS NOT NULL AS is_tagged", "signature.*")
    return materialize(signatures.selectExpr(*columns), "signatures")


def assign_lsh_buckets(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return one narrow row per text and ``bucket``, splitting oversized buckets."""
    members = _explode_bands(signatures)
    # Sampling only selects which buckets to split and does not affect the matches found.
    bucket_sizes = (
        _explode_bands(signatures.sample(SAMPLE_FRACTION, seed=0))
        .groupBy("bucket")
        .agg(expr("least(count_if(is_tagged), count_if(NOT is_tagged))").alias("n"))
    )
    oversized = bucket_sizes.where(
        col("n") >= MAX_BUCKET_SIZE * SAMPLE_FRACTION
    ).select("bucket")
    oversized, n_oversized = materialize_with_count(
        oversized, "crowded-buckets", count("*")
    )
    if n_oversized == 0:
        return members

    # Materialize each step so it runs once and joins are planned on its actual, usually small, size.
    oversized_members = salted_join(
        members.select("bucket", "id"), oversized, "bucket", "left_semi"
    )
    buckets_by_text = oversized_members.groupBy("id").agg(
        collect_list("bucket").alias("crowds")
    )
    texts = signatures.select(*MEMBER_COLUMNS, "grams").join(
        materialize(buckets_by_text, "crowds"), "id"
    )
    texts = materialize(texts, "crowded-texts")
    prefix_keys = materialize(
        _build_prefix_filter_keys(texts, threshold), "rare-trigrams"
    )
    split_members = (
        repartition_if_small(texts.drop("grams"))
        .join(prefix_keys, ["id", "is_tagged"])
        .withColumn("crowd", explode("crowds"))
        .withColumn("key", explode("keys"))
        .select(xxhash64("crowd", "key").alias("bucket"), *MEMBER_COLUMNS)
    )
    return salted_join(members, oversized, "bucket", "left_anti").unionByName(
        split_members
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    """Return one row per text and band, packing the band's key and index into ``bucket``."""
    bands = signatures.selectExpr(*MEMBER_COLUMNS, "posexplode(buckets) AS (band, key)")
    return bands.selectExpr(
        "shiftleft(bigint(key), 32) | band AS bucket", *MEMBER_COLUMNS
    )


def _build_prefix_filter_keys(texts: DataFrame, threshold: float) -> DataFrame:
    """Build prefix filter ``keys`` so that every similar untagged/tagged pair shares at least one.

    The threshold limits how many of a text's trigrams can be missing from a similar text, and the
    limit is tighter for the smaller of the two. The pair's rarest shared trigram must therefore be
    among the rarest few of each text. A key combines one of those trigrams with the side that is
    assumed to be smaller.
    """
    columns = ("id", "is_tagged", "size", explode("grams").alias("gram"))
    gram_counts = materialize(
        texts.select(*columns).groupBy("gram").count(), "trigram-counts"
    )
    # If the counts can be broadcast, repartitioning before the explode avoids shuffling trigram rows.
    grams = texts.repartition(get_shuffle_partitions(texts.sparkSession), "id").select(
        *columns
    )
    grams_with_counts = salted_join(
        grams, gram_counts, "gram", keys_from=texts.select(*columns)
    )
    frequency_window = Window.partitionBy("id", "is_tagged").orderBy("count", "gram")
    ranked = grams_with_counts.withColumn(
        "n_rarer", row_number().over(frequency_window) - 1
    )

    size = col("size")
    max_overlap = col("size") - col("n_rarer")
    key_if_larger = when(
        max_overlap / size >= threshold, xxhash64("gram", ~col("is_tagged"))
    )
    key_if_smaller = when(
        max_overlap / (2 * size - max_overlap) >= threshold,
        xxhash64("gram", "is_tagged"),
    )
    key = explode(array(key_if_larger, key_if_smaller)).alias("key")
    keyed = ranked.select("id", "is_tagged", key).where(isnotnull("key"))
    return keyed.groupBy("id", "is_tagged").agg(collect_list("key").alias("keys"))


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ID pairs that share a bucket, pruning those that can't reach the threshold.

    The size difference and the Hamming distance between parity bitmaps are both lower bounds on
    the symmetric difference of the trigram sets. This gives an upper bound on the similarity
    without reading either text.
    """
    tagged_columns = (f"{column} AS tagged_{column}" for column in MEMBER_COLUMNS)
    tagged = members.where("is_tagged").selectExpr("bucket", *tagged_columns)
    lower_bounds = ["abs(size - tagged_size)", "bit_count(parity ^ tagged_parity)"]
    for name, (n_words, _) in WIDE_PARITY_SPECS.items():
        hamming_exprs = (
            f"bit_count({name}[{n}] ^ tagged_{name}[{n}])" for n in range(n_words)
        )
        lower_bounds.append(f"coalesce({' + '.join(hamming_exprs)}, 0)")
    total_size = col("size") + col("tagged_size")
    max_symmetric_diff = total_size * (
        (1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE
    )
    candidates = salted_join(members.where("NOT is_tagged"), tagged, "bucket")
    for lower_bound in lower_bounds:
        candidates = candidates.where(expr(lower_bound) <= max_symmetric_diff)
    return candidates.select("id", "tagged_id").distinct()
