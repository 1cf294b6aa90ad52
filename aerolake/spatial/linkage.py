"""Spanning edges that preserve a radius graph's connected components without enumerating all of its pairs."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by, struct, when, xxhash64

from aerolake.operators.frames import with_other_prefix, union_all
from aerolake.operators.joins import null_safe_join
from aerolake.session import materialize, stage, stage_counting
from aerolake.spatial.boxes import (
    MIN_BOX_SIDE,
    assign_boxes,
    extent,
    parent_box,
    squared_box_distance,
)
from aerolake.spatial.grid import Grid
from aerolake.spatial.sphere import AXES, clique_side, is_within

PairFinder = Callable[[DataFrame, Grid], DataFrame]

_EDGE = ["node", "other_node"]
# Two boxes are compared point by point only if that takes at most this many comparisons.
_MAX_DIRECT_COMPARISONS = 4096


def near_pairs(points: DataFrame, grid: Grid) -> DataFrame:
    """Return the pairs of points within the grid's radius, with the smaller ``node`` first."""
    return grid.around(points, points).filter("node < other_node")


def find_spanning_edges(
    points: DataFrame,
    grid: Grid,
    labels: Sequence[str] = (),
    find_pairs: PairFinder = near_pairs,
) -> DataFrame:
    """Return edges ``(node, other_node)`` with the same connected components as ``find_pairs(points, grid)``.

    ``find_pairs`` may add conditions besides distance, but only on the ``labels`` columns, and must accept equal labels.
    For dense data, points with equal labels are grouped into boxes small enough to form cliques. Each point then
    needs one edge to its box's minimum node, and two boxes need one edge if any of their members are within range.
    """
    if not grid.is_crowded:
        return find_pairs(points, grid).select(*_EDGE)
    side = clique_side(grid.chord)
    members = assign_boxes(points, labels, side)
    boxes = materialize(_summarise_boxes(members))
    intra_box_edges = null_safe_join(
        members, boxes.selectExpr("box", "node AS other_node"), ["box"]
    ).select(*_EDGE)
    centre_exprs = (f"(low.{axis} + high.{axis}) / 2 AS {axis}" for axis in AXES)
    centres = boxes.selectExpr("*", *(f"box.{name}" for name in labels), *centre_exprs)
    box_pairs = find_pairs(centres, Grid.fit(centres, 2 * grid.chord))
    return union_all(
        [intra_box_edges, *_find_box_edges(box_pairs, points, labels, side, grid.chord)]
    )


def _find_box_edges(
    pairs: DataFrame,
    points: DataFrame,
    labels: Sequence[str],
    side: float,
    chord: float,
) -> Iterator[DataFrame]:
    """Yield edges for the box pairs that have a pair of members within ``chord``.

    Most pairs are resolved by their bounds or by one sample point per box, and small ones by comparing all members.
    The rest are subdivided into pairs of smaller boxes and tested again.
    """
    while True:
        candidates = pairs.filter(squared_box_distance() <= chord * chord)
        tagged = stage(
            candidates.select(
                *_EDGE, "box", "other_box", _classify_box_pair(side, chord)
            )
        )
        members = assign_boxes(points, labels, side).select("box", *AXES)
        expanded = (
            tagged.filter("verdict = 'compare'")
            .join(members, "box")
            .join(with_other_prefix(members), "other_box")
        )
        matches = (
            tagged.filter("verdict = 'touch'"),
            expanded.filter(is_within(chord)),
        )
        edges = stage(union_all(df.select(*_EDGE) for df in matches).distinct())
        yield edges

        unresolved, unresolved_count = stage_counting(
            tagged.filter("verdict = 'split'").join(edges, _EDGE, "left_anti")
        )
        if not unresolved_count:
            return
        side /= 2
        children = (
            _summarise_boxes(assign_boxes(points, labels, side))
            .drop("node")
            .withColumn("parent", parent_box(labels))
        )
        parents = unresolved.selectExpr(
            *_EDGE, "box AS parent", "other_box AS other_parent"
        )
        pairs = parents.join(children, "parent").join(
            with_other_prefix(children), "other_parent"
        )


def _classify_box_pair(side: float, chord: float) -> Column:
    is_small = (expr("double(size) * other_size") <= _MAX_DIRECT_COMPARISONS) | lit(
        side < MIN_BOX_SIDE
    )
    samples_in_range = is_within(chord, "sample.", "other_sample.")
    return (
        when(samples_in_range, "touch")
        .when(is_small, "compare")
        .otherwise("split")
        .alias("verdict")
    )


def _summarise_boxes(members: DataFrame) -> DataFrame:
    sample = min_by(struct(*AXES), xxhash64(*AXES)).alias("sample")
    return members.groupBy("box").agg(
        F.min("node").alias("node"), count("*").alias("size"), *extent(), sample
    )
