"""Connected components of graphs of any size and diameter.

Each iteration finds local components within bounded blocks of edges, then aggregates the results by node.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from aerolake.operators.frames import with_other_prefix
from aerolake.operators.joins import null_safe_join
from aerolake.session import materialize, stage_counting

BLOCK_EDGES = 500_000


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, which is the node itself if it has no edges."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return one ``(node, component)`` row per node of the undirected edges ``(node, other_node)``.

    The component ID is an arbitrary member node. Nodes with only self-loops are excluded.

    Each iteration contracts every node into the lowest-hash node it is connected to in any block. Even single-edge
    blocks shrink the graph by a constant factor, so a long chain takes a logarithmic number of iterations
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The first
    iteration does not repartition the edges, so it is most effective when adjacent edges are co-located.
    """
    contractions = []
    edges, edge_count = stage_counting(
        edges.select("node", "other_node").where("node != other_node")
    )
    while edge_count > max(1, block_edges // 10):
        roots = _block_roots(edges, block_edges, seed=len(contractions))
        parents = materialize(
            roots.groupBy("node").agg(min_by("root", "rank").alias("component"))
        )
        contractions.append(parents)
        relabelled = null_safe_join(
            null_safe_join(edges, parents, ["node"]),
            with_other_prefix(parents),
            ["other_node"],
        )
        edges, edge_count = stage_counting(
            _normalize_edges(relabelled.select("component", "other_component"))
        )

    # The remaining edges fill at most a tenth of a block, so a single task can process them.
    labels = _block_roots(edges.coalesce(1), block_edges, seed=0).selectExpr(
        "node", "root AS component"
    )
    for parents in reversed(contractions):
        joined = null_safe_join(
            parents, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    """Convert node pairs to deduplicated, undirected edges without self-loops."""
    edges = pairs.toDF("a", "b").where("a != b")
    return edges.selectExpr(
        "least(a, b) AS node", "greatest(a, b) AS other_node"
    ).distinct()


def _block_roots(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    """Return ``(node, root, rank)`` for each node in each block of ``edges``."""
    node_type = edges.schema["node"].dataType.simpleString()
    ranked = edges.selectExpr(
        "*",
        f"xxhash64({seed}, node) AS rank",
        f"xxhash64({seed}, other_node) AS other_rank",
    )
    return ranked.mapInPandas(
        lambda batches: map(_local_roots, _blocks(batches, block_edges)),
        f"node {node_type}, root {node_type}, rank bigint",
    )


def _blocks(
    batches: Iterator[pd.DataFrame], block_edges: int
) -> Iterator[pd.DataFrame]:
    """Concatenate a partition's batches into blocks of at least ``block_edges`` rows; the last may be smaller."""
    block, row_count = [], 0
    for batch in batches:
        block.append(batch)
        row_count += len(batch)
        if row_count >= block_edges:
            yield pd.concat(block)
            block, row_count = [], 0
    if row_count:
        yield pd.concat(block)


def _local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node of its connected component within ``edges``."""
    node_indices, nodes = pd.factorize(pd.concat([edges["node"], edges["other_node"]]))
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([edges["rank"], edges["other_rank"]])
    by_rank = np.argsort(ranks)
    src, dst = np.split(np.argsort(by_rank)[node_indices], 2)

    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return pd.DataFrame(
        {
            "node": nodes[by_rank],
            "root": nodes[by_rank[root]],
            "rank": ranks[by_rank[root]],
        }
    )
