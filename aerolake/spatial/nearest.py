"""Exact k-nearest-neighbour search in a fixed number of passes, regardless of point density.

Points are sorted along a space-filling curve. Each point's neighbours on the curve give an upper bound on its search
radius. A single join then searches that radius on a grid whose resolution matches the local density. The bound is
from Connor and Kumar, "Fast Construction of k-Nearest Neighbor Graphs for Point Clouds", 2010.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit
from pyspark.sql.types import StructType

from aerolake.operators.keyed import top_per_key
from aerolake.schemas import DOUBLE, build_struct
from aerolake.session import materialize
from aerolake.spatial.curve import CURVE_ORDER, with_curve_order
from aerolake.spatial.grid import NARROWEST, Grid, explode_to_nearby_cells, assign_cell
from aerolake.spatial.sphere import (
    AXES,
    POSITION_COLUMNS,
    km_to_chord,
    distance_km,
    squared_chord,
    with_xyz,
)

# Ratio between the cell sizes of consecutive grid levels.
_REFINEMENT_FACTOR = 8
# Needing more grid levels than this indicates skewed density, so coarse cells may be hot.
_UNIFORM_GRID_LEVELS = 3
# For levels with at most this many query points, broadcast the queried cells to avoid shuffling the other cells.
_SMALL_QUERY_SET_SIZE = 20_000
# Added to every bound so that rounding error cannot exclude a neighbour. Less than 0.1 mm on the ground.
_EPSILON = 1e-11


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    max_km: float,
    value: str = "node",
    include_self: bool = False,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_km``, among points with a non-null ``value``.

    ``points`` needs a unique ``node`` and a position, and should be cheap to scan. Returns rows of
    ``(node, rank, neighbour, distance_km)``, where ``neighbour`` is the neighbour's value and also breaks ties.
    """
    chord = km_to_chord(max_km)
    xyz_df = with_xyz(points.selectExpr("node", *POSITION_COLUMNS, f"{value} AS value"))
    queries = materialize(_with_search_bounds(xyz_df, k, chord))
    # Safe to collect: there are fewer than a dozen grid levels between the whole globe and _EPSILON.
    query_counts_by_side = dict(queries.groupBy("side").count().collect())

    grid = Grid(chord, has_hot_cells=len(query_counts_by_side) > _UNIFORM_GRID_LEVELS)
    candidates = _assign_to_queried_cells(
        _select_candidates(queries, k), queries, query_counts_by_side
    )
    pairs = grid.join(explode_to_nearby_cells(queries, "side", "reach"), candidates)
    pairs_in_radius = pairs.filter(squared_chord() <= expr("reach * reach")).filter(
        f"{include_self} OR node != other_node"
    )
    distances = pairs_in_radius.select(
        "node",
        col("other_value").alias("neighbour"),
        distance_km().alias("distance_km"),
    )
    top_k = top_per_key(distances, ["node"], ["distance_km", "neighbour"], k)
    return top_k.select("node", "rank", "neighbour", "distance_km")


def _select_candidates(queries: DataFrame, k: int) -> DataFrame:
    """Select points with a non-null value, capping co-located points at k + 1 to allow for a self-match."""
    non_null_df = queries.filter("value IS NOT NULL")
    is_colocated = col("reach") == _EPSILON
    top_colocated = top_per_key(
        non_null_df.filter(is_colocated), AXES, ["value", "node"], k + 1
    ).drop("rank")
    return non_null_df.filter(~is_colocated).union(top_colocated).drop("reach", "side")


def _assign_to_queried_cells(
    candidates: DataFrame, queries: DataFrame, query_counts_by_side: dict[float, int]
) -> DataFrame:
    """Assign each candidate a ``cell`` at every grid level in use, pruning unqueried cells at levels with few queries."""
    is_small_level = col("side").isin(
        [
            side
            for side, count in query_counts_by_side.items()
            if count <= _SMALL_QUERY_SET_SIZE
        ]
    )
    queried_cells = explode_to_nearby_cells(
        queries.filter(is_small_level), "side", "reach"
    ).selectExpr("cell", "true AS visited")
    replicated = candidates.withColumn(
        "side", explode(lit(list(query_counts_by_side)).cast("array<double>"))
    )
    assigned = assign_cell(replicated, "side").join(
        broadcast(queried_cells.distinct()), "cell", "left"
    )
    return assigned.filter(col("visited") | ~is_small_level).select(
        *candidates.columns, "cell"
    )


def _with_search_bounds(points: DataFrame, k: int, chord: float) -> DataFrame:
    """Add the search radius (``reach``) covering each point's ``k`` nearest neighbours, and its cell size (``side``)."""
    schema = StructType([*points.schema, *build_struct(bound=DOUBLE, spacing=DOUBLE)])
    sorted_df = (
        with_curve_order(points).orderBy(*CURVE_ORDER, "node").drop(*CURVE_ORDER)
    )
    bounds_df = sorted_df.mapInArrow(partial(_measure_along_curve, k=k), schema)
    radius = f"least(bound, {chord}D) + {_EPSILON}D"
    # Factor in the wider spacing so that a chance cluster of k points does not create a finer grid level.
    level = f"greatest(int(log({_REFINEMENT_FACTOR}, {chord}D / greatest({radius}, spacing / 2))), 0)"
    side = f"{NARROWEST * chord}D / pow({_REFINEMENT_FACTOR}, {level})"
    return bounds_df.selectExpr(
        *points.columns, f"{radius} AS reach", f"{side} AS side"
    )


def _measure_along_curve(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Append the k-th and 4k-th smallest chord distances to the 4k preceding and 4k following points with a value."""
    offsets = np.arange(4 * k)
    padding = np.full((len(offsets), len(AXES)), np.inf)
    for batch in batches:
        xyz = np.column_stack([batch[axis] for axis in AXES])
        has_value = np.asarray(batch["value"].is_valid())
        padded_xyz = np.vstack([padding, xyz[has_value], padding])
        running_count = np.cumsum(has_value)
        window_idx = np.hstack(
            [
                (running_count - has_value)[:, None] + offsets,
                (running_count + len(offsets))[:, None] + offsets,
            ]
        )
        chords = np.sort(np.linalg.norm(padded_xyz[window_idx] - xyz[:, None], axis=2))
        bound = pa.array(chords[:, k - 1])
        spacing = pa.array(chords[:, len(offsets) - 1])
        yield batch.append_column("bound", bound).append_column("spacing", spacing)
