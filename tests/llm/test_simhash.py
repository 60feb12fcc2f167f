import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import odd_rows, generate_text
from tests.support import NO_BROADCASTS, assert_rows_equal, physical_plan, read_rows
from tillroll.llm.jobs import near_duplicate_groups
from tillroll.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    plan_segments,
    simhash_groups,
)
from tillroll.session import session_settings
from tillroll.sources.warehouse import read_table

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1 if words else 0))]
    bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_groups(fingerprints, max_distance: int = 4) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) & UINT64_MASK).bit_count() <= max_distance),
    )


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = near_groups([value for _, value in fingerprints])
    canonical_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        canonical_ids.setdefault(components[value], doc_id)
    return [
        (doc_id, value, canonical_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(rows)
    )
    assert_rows_equal(near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(("max_distance", "n_segments"), [(4, 3), (4, 2), (7, 4)])
def test_hamming_links_connect_chains_and_skewed_buckets(
    spark, max_distance, n_segments
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            flipped_bits = rng.sample(
                range(64), rng.choice([max_distance] * 3 + [max_distance + 1])
            )
            fingerprints.add(value := value ^ sum(1 << bit for bit in flipped_bits))
    fingerprints |= {value ^ rng.getrandbits(20) << 44 for _ in range(400)}
    fingerprints = [value - 2**63 for value in fingerprints]

    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    with session_settings(spark, NO_BROADCASTS):
        edges = hamming_links(df, max_distance, n_segments, block_size=32).collect()
    assert reference_components(fingerprints, edges) == near_groups(
        fingerprints, max_distance
    )
    assert len(edges) < 8 * len(fingerprints)


@pytest.mark.parametrize("n_segments", range(2, 8))
@pytest.mark.parametrize("max_distance", range(9))
def test_segment_radii_cover_all_pairs_within_max_distance(max_distance, n_segments):
    segments = plan_segments(max_distance, n_segments)
    assert sum(segment.radius + 1 for segment in segments) == max_distance + 1
    assert segments[-1].shift + segments[-1].width <= 64


def test_edge_case_groups_match_reference(odd_docs):
    rows = simhash_groups(odd_docs).collect()
    actual = [
        (doc_id, value & UINT64_MASK, group_id) for doc_id, value, group_id in rows
    ]
    assert_rows_equal(actual, expected_groups(odd_rows()))


def test_dedup_keeps_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == odd_docs.columns and set(rows) <= set(
        odd_docs.collect()
    )
    assert_rows_equal(
        [(row.doc_id,) for row in rows], zip([1, 4, 5, 5, -7, None, 8, 9, 10])
    )
    assert [row.text for row in rows if row.doc_id is None] == [
        generate_text(90, seed=4)
    ]


def test_dedup_avoids_shuffling_text_when_duplicates_are_few(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    canonical_ids = {group_id for *_, group_id in expected_groups(rows)}
    expected = [row for row in rows if row[0] in canonical_ids]
    deduped_df = drop_near_duplicates(read_table(spark, sample_dir, "documents"))
    assert "Exchange hashpartitioning" not in physical_plan(deduped_df)
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
    with session_settings(spark, NO_BROADCASTS):
        assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert simhash_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []
