"""Find the closest pair of points between point sets without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from aerolake.operators.frames import with_other_prefix, union_all
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage, stage_counting
from aerolake.spatial.boxes import (
    MIN_BOX_SIDE,
    assign_boxes,
    extent,
    parent_box,
    squared_box_distance,
)
from aerolake.spatial.grid import Grid
from aerolake.spatial.linkage import PairFinder
from aerolake.spatial.sphere import (
    AXES,
    POSITION_COLUMNS,
    clique_side,
    distance_km,
    is_within,
    squared_chord,
)

_PAIR = ["node", "other_node"]
# Number of times the box side length is halved per iteration.
_HALVINGS = 2


def find_closest_pairs(
    points: DataFrame,
    chord: float,
    labels: Sequence[str],
    find_pairs: PairFinder,
    rank_col: str,
) -> DataFrame:
    """Return the best match within ``chord`` per node pair, if any, as ``(node, other_node, <rank_col>, distance_km)``.

    A node may have any number of points. ``find_pairs`` may add conditions besides distance, but only on ``node`` and
    the ``labels`` columns, and must add ``rank_col``. The best match has the lowest rank, then the shortest distance.

    Uses branch and bound: points with equal node and labels are grouped into boxes, and one sample per box gives an
    upper bound on the best match. Box pairs that could still improve on that bound are subdivided and tested again.
    """
    keys = ["node", *labels]
    side = clique_side(chord) / 2
    members = assign_boxes(points, keys, side)
    boxes = stage(_summarise_boxes(members))
    nearby_pairs = find_pairs(
        boxes.select("*", *(f"box.{key}" for key in keys)), Grid.fit(boxes, 2 * chord)
    )
    pairs = (
        nearby_pairs.drop("cell").distinct().withColumn("to_beat", lit(chord * chord))
    )
    match = struct(
        rank_col, squared_chord().alias("apart"), distance_km().alias("distance_km")
    )
    matches = []
    while True:
        scored = pairs.filter(squared_box_distance() <= col("to_beat")).select(
            *(*_PAIR, rank_col, "to_beat", "box", "other_box"),
            when(is_within(chord), match).alias("match"),
            when(
                squared_box_distance() < squared_chord(), squared_box_distance()
            ).alias("gap"),
        )
        scored, unresolved_count = stage_counting(scored, isnotnull("gap"))
        matches.append(scored.select(*_PAIR, "match"))
        best = (
            union_all(matches)
            .groupBy(*_PAIR)
            .agg(F.min("match").alias("best"))
            .filter("best IS NOT NULL")
        )
        if unresolved_count:
            candidates, unresolved_count = stage_counting(
                null_safe_join(scored.filter("gap IS NOT NULL"), best, _PAIR, "left")
                .filter(
                    f"best IS NULL OR struct({rank_col}, gap AS apart) < struct(best.{rank_col}, best.apart)"
                )
                .withColumn(
                    "to_beat",
                    expr(f"if({rank_col} = best.{rank_col}, best.apart, to_beat)"),
                )
                .selectExpr(
                    *_PAIR,
                    rank_col,
                    "to_beat",
                    "box AS parent",
                    "other_box AS other_parent",
                )
            )
        if not unresolved_count or side < MIN_BOX_SIDE:
            return best.select(*_PAIR, f"best.{rank_col}", "best.distance_km")

        boxes_to_split = candidates.selectExpr(
            "explode(array(parent, other_parent)) AS box"
        ).distinct()
        side /= 2**_HALVINGS
        members = stage(
            assign_boxes(
                null_safe_join(members, boxes_to_split, ["box"], "left_semi"),
                keys,
                side,
            )
        )
        child_boxes = stage(
            _summarise_boxes(members).withColumn("parent", parent_box(keys, _HALVINGS))
        )
        pairs = candidates.join(child_boxes, "parent").join(
            with_other_prefix(child_boxes), "other_parent"
        )


def _summarise_boxes(members: DataFrame) -> DataFrame:
    """Return one row per ``box`` with its extent and the position of one sample point."""
    sample = min_by(struct(*AXES, *POSITION_COLUMNS), xxhash64(*AXES)).alias("sample")
    return (
        members.groupBy("box")
        .agg(*extent(), sample)
        .select("box", "low", "high", "sample.*")
    )
