"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's rate is the expected number of copies per document needed to reach its target weight.
Each document's copy count is sampled from a Poisson distribution with that mean, by evaluating the
inverse CDF at a hash of the document. This is deterministic, so task retries and reruns produce
the same rows.
"""

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillroll.llm.expressions import let, named_struct
from tillroll.llm.frames import unique_column_name, with_struct_fields
from tillroll.operators.joins import salted_join
from tillroll.sizing import get_shuffle_partitions
from tillroll.sources.scratch import materialize_with_count

# Copies are generated in blocks. Above this rate, a source's blocks are repartitioned to avoid skew.
COPIES_PER_BLOCK = 64


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and sampling ``rate`` of each ``source``.

    ``weights`` are normalised to sum to 1 over the sources present, and unlisted sources get 0.
    By default, a source's weight is proportional to ``size ** (1 / temperature)``, which
    downweights large sources. The mixture is ``epochs`` times as large as the input. ``size`` is
    the size of a row, such as its token count, with null treated as 0; it defaults to 1 per row.
    Null is treated as a separate source.
    """
    if not all(
        math.isfinite(x) and x >= 0 for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError("epochs and weights must be finite and not negative")
    if not temperature >= 1:
        raise ValueError(f"temperature must be at least 1, not {temperature}")
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        pairs = (
            (_source_join_key(lit(name)), lit(float(w))) for name, w in weights.items()
        )
        weight_map = create_map(*chain.from_iterable(pairs)).cast("map<string, double>")
        weight = coalesce(
            try_element_at(weight_map, _source_join_key(col("source"))), lit(0.0)
        )

    row_size = lit(1) if size is None else greatest(size, lit(0))
    sizes = docs.groupBy("source").agg(F.sum(row_size).alias("size"))
    sizes = sizes.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    # Unlike a sum of doubles, a sum of decimals doesn't depend on row order.
    totals = struct(
        F.sum("size"), F.sum(col("weight").cast("decimal(38, 18)")).cast("double")
    )
    sizes, (total_size, total_weight) = materialize_with_count(
        sizes, "source-sizes", totals
    )
    target_weight = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(target_weight * epochs * float(total_size or 0), "size"), lit(0.0)
    )
    return sizes.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Poisson-resample each row at its source's rate and shuffle the resulting copies.

    ``rates`` comes from ``source_rates``; sources missing from it are dropped. ``annotate`` adds
    ``target_weight``, ``rate``, ``n_copies``, the zero-based ``copy`` index and ``shuffle_key``,
    which orders the result within and across partitions. Sampling depends on ``seed``, ``doc_id``
    and ``text``, null or not, so duplicate rows get the same copy count.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    source_key = _source_join_key(col("source")).alias("source")
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    keyed_docs = docs.select(source_key, doc_hash, struct("*").alias("row"))
    initial_pmf = _lower_bound_pmf(col("rate")).alias("mass")
    lookup = rates.select(source_key, "target_weight", "rate", initial_pmf)
    lookup, max_rate = materialize_with_count(lookup, "source-rates", F.max("rate"))
    n_copies = poisson_quantile(_hash_to_uniform(col("draw")), col("rate"), col("mass"))
    docs_with_counts = salted_join(keyed_docs, lookup, "source").withColumn(
        "n_copies", n_copies
    )

    blocks = docs_with_counts.withColumn(
        "first", explode(_range(0, col("n_copies"), COPIES_PER_BLOCK))
    )
    if (max_rate or 0) > COPIES_PER_BLOCK:
        is_high_rate = col("rate") > COPIES_PER_BLOCK
        repartitioned = blocks.where(is_high_rate).repartition(
            n_partitions, "draw", "first"
        )
        blocks = blocks.where(~is_high_rate).unionByName(repartitioned)
    block_end = least(col("first") + COPIES_PER_BLOCK, "n_copies")
    copies = blocks.withColumn("copy", explode(_range(col("first"), block_end)))
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("draw", "copy"))
    )

    # The keys are uniform, so partition bounds are known without the sampling pass of a global sort.
    partition_id = least(
        floor(col("shuffle_key") * n_partitions), lit(n_partitions - 1)
    ).cast("int")
    shuffled = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    if not annotate:
        return shuffled.select("row.*")
    temp_col = unique_column_name(docs, "notes")
    annotations = struct("target_weight", "rate", "n_copies", "copy", "shuffle_key")
    return with_struct_fields(
        shuffled.select("row.*", annotations.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def poisson_quantile(
    probability: Column, mean: Column, initial_pmf: Column | None = None
) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    ``initial_pmf`` is the probability of the lowest count considered. It can be precomputed when
    many rows share the same mean.
    """
    initial_pmf = _lower_bound_pmf(mean) if initial_pmf is None else initial_pmf

    def invert_cdf(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            cdf = acc["below"] + acc["mass"]
            return named_struct(
                mass=acc["mass"] * mean / count,
                below=cdf,
                count=when(cdf <= target, count).otherwise(acc["count"]),
            )

        initial_state = named_struct(
            mass=initial_pmf, below=lit(0.0), count=_poisson_lower_bound(mean)
        )
        return aggregate(_counts_above_lower_bound(mean), initial_state, step)["count"]

    return let(probability, invert_cdf)


def _poisson_lower_bound(mean: Column) -> Column:
    """Return the lowest count considered: ten standard deviations below the mean, or 0.

    The tail probability beyond that is negligible at double precision.
    """
    return greatest(floor(mean - 10 * sqrt(mean)), lit(0))


def _counts_above_lower_bound(mean: Column) -> Column:
    return sequence(_poisson_lower_bound(mean) + 1, ceil(mean + 10 * sqrt(mean)) + 10)


def _lower_bound_pmf(mean: Column) -> Column:
    """Compute the PMF at the lower bound by normalising, since ``exp(-mean)`` can underflow."""

    def step(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        return named_struct(mass=mass, total=acc["total"] + mass)

    initial_state = named_struct(mass=lit(1.0), total=lit(1.0))
    return 1 / aggregate(_counts_above_lower_bound(mean), initial_state, step)["total"]


def _source_join_key(source: Column) -> Column:
    """Build a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _range(start: Column | int, stop: Column, step: int = 1) -> Column:
    return when(stop > start, sequence(lit(start).cast("bigint"), stop - 1, lit(step)))
