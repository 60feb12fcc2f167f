"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to scratch storage, so losing an executor requires recomputing at
most the current iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import salted_join
from tillroll.sources.scratch import materialize, materialize_with_count

# Number of edges a task buffers in memory before contracting them.
EDGES_PER_PIECE = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with a representative node of its connected ``component``.

    ``edges`` holds undirected edges between ``a`` and ``b``. Uses randomized contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each node
    merges into the neighbor with the smallest hash, which shrinks any graph by a constant factor
    per iteration. To reduce iterations, all nodes reachable within a partition count as neighbors.
    Edges are partitioned by both endpoints, so high-degree nodes do not cause skew.
    """
    mappings = [nodes.selectExpr("node", "node AS component")]
    while True:
        star_edges, n_rows = materialize_with_count(
            _build_star_edges(edges, len(mappings)), "stars", count("*")
        )
        if n_rows == 0:
            break
        mapping = star_edges.groupBy(col("a").alias("node")).agg(
            F.min(struct("draw", "b"))["b"].alias("component")
        )
        mappings.append(mapping)
        edges = _relabel(
            _relabel(star_edges.drop("draw"), "a", mapping),
            "b",
            mapping,
            keys_from=star_edges,
        )

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = materialize(
            _relabel(previous_mapping, "component", components), "components"
        )
    return components


def _build_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Per partition, link each node ``a`` to the reachable ``b`` with the lowest hash (``draw``)."""
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .withColumns(
            {
                f"draw_{endpoint}": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(_contract_partition, f"a {node_type}, b {node_type}, draw bigint")
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_PIECE:
            yield _contract_chunk(chunk)
            chunk = []
    if chunk:
        yield _contract_chunk(chunk)


def _contract_chunk(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in edges]
    ).dictionary_encode()
    node_ids = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(node_ids), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [batch[f"draw_{endpoint}"] for endpoint in "ab" for batch in edges]
    )

    # Index nodes in hash order so that each component's root is its smallest index.
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
    roots = hash_order[find_min_reachable_nodes(src, dst, len(node_ids))]
    return pa.record_batch(
        {
            "a": node_ids.take(hash_order),
            "b": node_ids.take(roots),
            "draw": hashes[roots],
        }
    )


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node of a zero-indexed, in-memory graph."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Replace nodes in ``column`` with their components, keeping those missing from ``mapping``."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    joined = salted_join(df, lookup, column, "left", keys_from=keys_from)
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following its single ``next`` pointer.

    Returns ``node``, the terminal node ``last`` and ``n_steps``. The last two are null if the
    chain is part of a cycle or leads into one. Each iteration doubles the distance covered
    (pointer jumping). As long as an unresolved chain has a terminal node, some node reaches it in
    the next iteration, so an iteration that resolves nothing means only cycles remain.
    """
    is_unresolved = col("is_open")
    chains = links.select(
        "node",
        col("next").alias("last"),
        lit(1).cast("bigint").alias("n_steps"),
        lit(True).alias("is_open"),
    )
    chains, n_unresolved = materialize_with_count(
        chains, "chains", count_if(is_unresolved)
    )
    prev_n_unresolved = None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        prev_n_unresolved = n_unresolved
        chains, n_unresolved = materialize_with_count(
            _extend_chains(chains), "chains", count_if(is_unresolved)
        )
    result_columns = (
        when(~is_unresolved, col(name)).alias(name) for name in ("last", "n_steps")
    )
    return chains.select("node", *result_columns)


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its last node."""
    successors = chains.toDF("last", "onward_last", "onward_steps", "onward_open")
    extended = salted_join(
        chains.where("is_open"), successors, "last", "left"
    ).selectExpr(
        "node",
        "coalesce(onward_last, last) AS last",
        "n_steps + coalesce(onward_steps, 0) AS n_steps",
        "coalesce(onward_open, false) AS is_open",
    )
    return extended.unionByName(chains.where("NOT is_open"))
