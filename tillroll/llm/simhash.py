"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012). Fingerprints are split into segments, each with its own lookup table. Two
fingerprints with a small Hamming distance are closer still in at least one segment, so it suffices
to probe a small Hamming ball around each segment value and verify each candidate's full distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillroll.llm.frames import doc_id_sort_key, map_texts
from tillroll.operators.graphs import (
    EDGES_PER_PIECE,
    connected_components,
    find_min_reachable_nodes,
)
from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import materialize, materialize_with_count

SHINGLE_SEED = 42

# Skewed buckets are split into blocks of about this many fingerprints and spread across tasks.
BLOCK_SIZE = 1024

# Block pairs with at most this many candidate pairs are filtered out in the join unless at least
# one candidate pair is within the distance threshold.
SMALL_PAIR_COUNT_THRESHOLD = 256

# Above this many fingerprints, the 21-bit buckets of three segments saturate, and probing the
# larger Hamming balls of two 32-bit segments finds the same edges more cheaply.
MAX_FOR_THREE_SEGMENTS = 2**32

_SHINGLES_PER_CHUNK = 65_535

# Ids may not be unique, so rows are keyed by both id and text hash.
_ROW_KEY = ["id", "text_hash"]


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits of the segment value."""
        bit_combinations = (
            combinations(range(self.width), n) for n in range(self.radius + 1)
        )
        return [
            sum(1 << bit for bit in bits)
            for choices in bit_combinations
            for bits in choices
        ]


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the smallest id in the connected component. Null texts and texts with no words get fingerprint 0
    and are matched like any other. Rows with a null id are grouped as usual, and ``component_id``
    is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle_words)), "fingerprints"
    )
    representatives = _find_group_representatives(
        fingerprints, col("doc_id"), max_distance
    )
    grouped = salted_join(fingerprints, representatives, "fingerprint")
    return grouped.select("doc_id", "fingerprint", col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``simhash_groups`` group, keeping all columns.

    The row with the smallest id is kept. Ties are broken by content hashes, and exact duplicates
    are reduced to one row. All texts with no words belong to the same group.

    Only the keys of dropped rows are joined to the texts. The texts are not shuffled if those keys
    fit Spark's broadcast threshold and no row is duplicated; otherwise they are shuffled once.
    """
    key_columns = [doc_id_sort_key().alias("id"), xxhash64("text").alias("text_hash")]
    fingerprints = materialize(
        docs.select(*key_columns, fingerprint(shingle_words)), "fingerprints"
    )
    representatives = _find_group_representatives(
        fingerprints, struct(*_ROW_KEY), max_distance
    )
    duplicate_keys, n_repeated = materialize_with_count(
        _find_duplicate_keys(fingerprints, representatives),
        "surplus-keys",
        count_if("is_repeated"),
    )

    rows = docs.select(*key_columns, struct("*").alias("row"))
    if n_repeated:
        tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
        dedup_window = Window.partitionBy(*_ROW_KEY).orderBy(tiebreaker)
        # Each task deduplicates locally before the shuffle, and the join reuses that partitioning.
        rows = rows.withColumn("copy", row_number().over(dedup_window)).where(
            "copy = 1"
        )
    return (
        rows.join(duplicate_keys, _ROW_KEY, "left")
        .where("leads IS NOT FALSE")
        .select("row.*")
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces.
    Every occurrence of a shingle counts, and a shorter text forms one shingle. Tied bits are 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, dtype=np.int64))

    return map_texts(compute_fingerprints, "bigint").alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        repeat(SHINGLE_SEED),
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while len(
        chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), dtype=np.uint64)
    ):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the minimum ``sort_key`` in its group."""
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    distinct, n_fingerprints = materialize_with_count(
        distinct, "distinct-fingerprints", count("*")
    )
    n_segments = 3 if n_fingerprints <= MAX_FOR_THREE_SEGMENTS else 2
    edges = materialize(
        hamming_links(distinct, max_distance, n_segments), "hamming-links"
    )

    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    components = connected_components(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize(
        distinct.join(components, "fingerprint", "left"), "group-members"
    )
    grouped = members.where("component IS NOT NULL")
    singletons = members.where("component IS NULL")
    representatives = grouped.groupBy("component").agg(F.min("leader").alias("leader"))
    with_representatives = salted_join(
        grouped.drop("leader"), representatives, "component"
    )
    return with_representatives.unionByName(singletons).drop("component")


def _find_duplicate_keys(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return keys with rows to drop, flagged ``leads`` (representative) and ``is_repeated``."""
    members = fingerprints.select(*_ROW_KEY, lit(False).alias("leads"))
    flagged_keys = members.unionByName(
        representatives.select("leader.*", lit(True).alias("leads"))
    )
    keys = flagged_keys.groupBy(*_ROW_KEY).agg(
        bool_or("leads").alias("leads"),
        (count_if(~col("leads")) > 1).alias("is_repeated"),
    )
    return keys.where("is_repeated OR NOT leads")


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the near-duplicate graph.

    ``fingerprints`` must be unique on ``fingerprint``. Each task reduces its verified pairs to a
    spanning forest, so a dense group produces about as many edges as it has members.
    """
    segments = plan_segments(max_distance, n_segments)
    table = materialize(
        _build_segment_tables(fingerprints, segments, block_size), "segment-tables"
    )

    hamming_balls = array(
        *(lit(np.array(segment.ball(), dtype=np.int64)) for segment in segments)
    )
    flip_masks = explode(hamming_balls[shiftright("origin", 32).cast("int")])
    probes = table.toDF("origin", "probe_block", "probes").withColumn(
        "flip", flip_masks
    )
    probes = probes.withColumn("bucket", col("origin").bitwiseXOR(col("flip")))
    # Hamming distance is symmetric, so probe each pair of buckets or blocks in one direction only.
    probes = probes.where("bucket <= origin").drop("origin")
    candidates = probes.join(table, "bucket").where("flip <> 0 OR block <= probe_block")

    def is_within_distance(a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    has_match = exists(
        "probes", lambda a: exists("members", lambda b: is_within_distance(a, b))
    )
    return (
        candidates.where(
            (size("probes") * size("members") > SMALL_PAIR_COUNT_THRESHOLD) | has_match
        )
        .repartition("bucket", "block", "flip", "probe_block")
        .select("probes", "members")
        .mapInArrow(partial(_verify_blocks, max_distance), "a bigint, b bigint")
    )


def plan_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Split 64 bits into segments with the smallest search radii that give no false negatives.

    A pair outside every Hamming ball differs in at least ``radius + 1`` bits of each segment, and
    these add up to ``max_distance + 1``.
    """
    if not (0 <= max_distance < 64 and 2 <= n_segments <= 64):
        raise ValueError(
            "max_distance must be from 0 to 63, and n_segments from 2 to 64"
        )
    segments, shift = [], 0
    for n in range(min(n_segments, max_distance + 1)):
        width = len(range(n, 64, n_segments))
        segments.append(Segment(shift, width, (max_distance - n) // n_segments))
        shift += width
    return segments


def _build_segment_tables(
    fingerprints: DataFrame, segments: list[Segment], block_size: int
) -> DataFrame:
    """Group fingerprints into ``members`` by ``bucket`` (segment index and value) and ``block``."""
    buckets = [
        shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)
        + (n << 32)
        for n, (shift, width, _) in enumerate(segments)
    ]
    entries = fingerprints.select(
        explode(array(*buckets)).alias("bucket"), "fingerprint"
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    skewed_buckets = materialize(bucket_sizes.where("n_blocks > 1"), "crowded-buckets")
    block = pmod(xxhash64("fingerprint"), coalesce("n_blocks", lit(1)))
    return (
        salted_join(entries, skewed_buckets, "bucket", "left")
        .groupBy("bucket", block.alias("block"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _verify_blocks(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs, n_pairs = [], 0
    for batch in batches:
        for blocks in zip(batch["probes"], batch["members"]):
            probes, members = (block.values.to_numpy() for block in blocks)
            distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
            left, right = np.nonzero(distances <= max_distance)
            pairs.append(np.stack([probes[left], members[right]]))
            n_pairs += len(left) + 1
            if n_pairs >= EDGES_PER_PIECE:
                yield _spanning_forest(pairs)
                pairs, n_pairs = [], 0
    if pairs:
        yield _spanning_forest(pairs)


def _spanning_forest(pairs: list[np.ndarray]) -> pa.RecordBatch:
    endpoints = pa.array(np.concatenate(pairs, axis=1).ravel()).dictionary_encode()
    nodes, (
        a,
        b,
    ) = endpoints.dictionary.to_numpy(), endpoints.indices.to_numpy().astype(
        int
    ).reshape(
        2, -1
    )
    roots = nodes[find_min_reachable_nodes(a, b, len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
