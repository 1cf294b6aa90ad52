"""Multi-source shortest paths by hop count, where a hop connects any two points within a radius.

Points are partitioned along a space-filling curve into blocks of bounded size. Each task runs a breadth-first search
to completion within its block, directly on the coordinates, so edges in dense regions are never materialized. Spark
then propagates changed labels to the blocks within range. The number of iterations depends on how often a path
crosses a block boundary, not on its hop count.
"""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, struct

from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import number_rows
from aerolake.session import stage, stage_counting
from aerolake.spatial.curve import CURVE_ORDER, with_curve_order
from aerolake.spatial.grid import Grid
from aerolake.spatial.sphere import AXES, km_to_chord

BLOCK_POINTS = 100_000

_UNREACHED = 2**31 - 1
_FAN_OUT = 4
_PAIRS_PER_STEP = 2**15
# Multipliers that pack a cube's three indexes into one key. Key collisions only add candidate points.
_CUBE_KEY = np.array([2**42, 2**21, 1])
_CUBES_AROUND = np.array(list(product((-1, 0, 1), repeat=3))) @ _CUBE_KEY


def compute_hops_to_source(
    points: DataFrame, km: float, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return ``(node, hops, source)`` for each point ``(node, source, x, y, z)`` that can reach a non-null ``source``.

    Ties on hop count are broken by the minimum ``source``.
    """
    grid = Grid(km_to_chord(km))

    def relax_labels(block: pa.Table) -> pa.Table:
        return _relax_block_labels(grid.chord, block)

    ordered, _ = number_rows(with_curve_order(points), [*CURVE_ORDER, "node"], "place")
    initial_exprs = (
        f"(place - 1) div {block_points} AS block",
        f"nvl2(source, 0, {_UNREACHED}) AS hops",
    )
    labelled = ordered.selectExpr("node", "place", *AXES, *initial_exprs, "source")
    sources = labelled.filter("source IS NOT NULL")
    active = labelled.selectExpr(
        "*", "0L AS part", "true AS is_resident", "source IS NOT NULL AS spreads"
    )
    while True:
        relaxed = active.groupBy("block", "part").applyInArrow(
            relax_labels, "place bigint, hops int, source string"
        )
        best_labels = stage(
            relaxed.groupBy("place").agg(
                F.min(struct("hops", "source")).alias("better")
            )
        )
        updates = {
            name: coalesce(f"better.{name}", name) for name in ("hops", "source")
        }
        updated = stage(
            labelled.join(best_labels, "place", "left").withColumns(updates)
        )
        labelled = updated.drop("better")
        changed = updated.filter("better IS NOT NULL").drop("better")
        messages, message_count = stage_counting(
            _propagate_frontier(changed.unionByName(sources), labelled, grid)
        )
        if not message_count:
            return labelled.filter("source IS NOT NULL").select(
                "node", "hops", "source"
            )
        active = _build_active_blocks(labelled, messages, block_points)
        sources = sources.filter("false")


def _propagate_frontier(
    changed: DataFrame, labelled: DataFrame, grid: Grid
) -> DataFrame:
    """Replicate each changed point to every other ``block`` with a nearby point whose label it might improve."""
    worst = (
        grid.at_home(labelled)
        .groupBy("cell", "block")
        .agg(F.max(struct("hops", "source")).alias("worst"))
    )
    pairs = null_safe_join(
        grid.nearby(changed.withColumnRenamed("block", "own_block")),
        worst.hint("merge"),
        ["cell"],
    )
    messages = pairs.filter(
        "block != own_block AND struct(hops + 1 AS hops, source) < worst"
    )
    return messages.select(*labelled.columns).distinct()


def _build_active_blocks(
    labelled: DataFrame, messages: DataFrame, block_points: int
) -> DataFrame:
    """Union the messages with their target blocks' points. Blocks with many messages are salted into several parts."""
    part_counts = stage(
        messages.groupBy("block").agg(ceil(count("*") / block_points).alias("parts"))
    )
    local_points = null_safe_join(labelled, part_counts, ["block"]).selectExpr(
        "*",
        "explode(sequence(0L, parts - 1)) AS part",
        "true AS is_resident",
        "false AS spreads",
    )
    incoming_points = null_safe_join(messages, part_counts, ["block"]).selectExpr(
        "*",
        "pmod(xxhash64(place), parts) AS part",
        "false AS is_resident",
        "true AS spreads",
    )
    return local_points.unionByName(incoming_points)


def _relax_block_labels(chord: float, block: pa.Table) -> pa.Table:
    """Run a breadth-first search from the ``spreads`` points and return the local points whose labels improved."""
    block = block.sort_by("place")
    xyz = np.column_stack([block[axis] for axis in AXES])
    sources = block["source"].drop_null().unique().sort()
    labels = block["hops"], pc.index_in(block["source"], sources).fill_null(_UNREACHED)
    hops, rank = (column.to_numpy().copy() for column in labels)
    is_improved = np.zeros(len(block), bool)

    cube_keys = np.floor(xyz / (chord * (1 + 1e-9))).astype(np.int64) @ _CUBE_KEY
    local_idx = np.flatnonzero(block["is_resident"])
    local_idx = local_idx[np.argsort(cube_keys[local_idx])]
    local_cubes = cube_keys[local_idx]

    frontiers = defaultdict(list)
    seeds = np.flatnonzero(block["spreads"])
    for level in np.unique(hops[seeds]).tolist():
        frontiers[level].append(seeds[hops[seeds] == level])
    while frontiers:
        level = min(frontiers)
        frontier = np.sort(np.concatenate(frontiers.pop(level)))
        nearby_cubes = np.unique(
            np.unique(cube_keys[frontier])[:, None] + _CUBES_AROUND
        )
        start, end = (
            np.searchsorted(local_cubes, nearby_cubes, side)
            for side in ("left", "right")
        )
        candidates = local_idx[
            np.repeat(end - np.cumsum(end - start), end - start)
            + np.arange(np.sum(end - start))
        ]
        candidates = candidates[hops[candidates] > level]
        old_ranks = np.where(
            hops[candidates] == level + 1, rank[candidates], _UNREACHED
        )
        new_ranks = _min_rank_within(
            xyz[candidates], old_ranks, xyz[frontier], rank[frontier], chord
        )
        if len(reached := candidates[new_ranks < old_ranks]):
            hops[reached], rank[reached], is_improved[reached] = (
                level + 1,
                new_ranks[new_ranks < old_ranks],
                True,
            )
            frontiers[level + 1].append(reached)
    row_numbers = block["place"].filter(is_improved)
    return pa.table(
        {
            "place": row_numbers,
            "hops": hops[is_improved],
            "source": sources.take(rank[is_improved]),
        }
    )


def _min_rank_within(
    query_points: np.ndarray,
    current_ranks: np.ndarray,
    points: np.ndarray,
    ranks: np.ndarray,
    chord: float,
) -> np.ndarray:
    """Return the minimum of each query point's current rank and the ranks of the ``points`` within ``chord``.

    ``points`` should be in curve order. Consecutive points form a bounding box tree, in which each box is represented
    by its lowest-ranked point. A box is expanded only if it is within range, its representative is not, and the
    representative's rank would improve the result.
    """
    by_rank = np.argsort(ranks)
    levels = [(points, points, np.argsort(by_rank))]
    while len(levels[-1][0]) > 1:
        starts, reducers = np.arange(0, len(levels[-1][0]), _FAN_OUT), (
            np.minimum,
            np.maximum,
            np.minimum,
        )
        levels.append(
            tuple(
                reducer.reduceat(bound, starts)
                for reducer, bound in zip(reducers, levels[-1])
            )
        )

    min_ranks = current_ranks.copy()
    stack = [
        (
            len(levels) - 1,
            np.arange(len(query_points)),
            np.zeros(len(query_points), np.intp),
        )
    ]
    while stack:
        level, query_idx, box = stack.pop()
        low, high, rank_positions = levels[level]
        representative = by_rank[rank_positions[box]]
        query_xyz = query_points[query_idx]
        is_reached = (
            np.square(query_xyz - points[representative]).sum(axis=1) <= chord * chord
        )
        np.minimum.at(
            min_ranks, query_idx[is_reached], ranks[representative[is_reached]]
        )
        is_box_in_range = (
            np.square(query_xyz - query_xyz.clip(low[box], high[box])).sum(axis=1)
            <= chord * chord
        )
        to_expand = np.flatnonzero(
            is_box_in_range & (ranks[representative] < min_ranks[query_idx])
        )
        for start in range(0, len(to_expand) if level else 0, _PAIRS_PER_STEP):
            batch = to_expand[start : start + _PAIRS_PER_STEP]
            children = (box[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            exists = children < len(levels[level - 1][0])
            stack.append(
                (
                    level - 1,
                    np.repeat(query_idx[batch], _FAN_OUT)[exists],
                    children[exists],
                )
            )
    return min_ranks
