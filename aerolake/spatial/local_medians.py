"""Detect readings that deviate from the exact median of their neighbours.

Each task receives whole grid cells plus all readings within the search radius, and recursively bisects each cell's
query points. Candidates within the radius of an entire group are shared by all its members, and only their middle
values can affect the median. Only boundary candidates need per-point distance checks, and there are fewer of them as
groups shrink, which avoids all-pairs comparison in dense areas. :mod:`.crowd_medians` handles cells too large for a task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aerolake.operators.frames import union_all
from aerolake.operators.joins import null_safe_join
from aerolake.spatial.crowd_medians import compute_dense_medians
from aerolake.spatial.grid import Grid
from aerolake.spatial.sphere import AXES, km_to_chord, cube_indexes

MAX_POINTS_PER_CELL = 500_000
_READINGS_PER_TASK = 20_000
_PATCHES_PER_RADIUS = 8
# Stop splitting and use brute force once a group needs at most this many comparisons.
_MAX_DIRECT_COMPARISONS = 2**16
# Splitting a small group costs more than it saves, so small groups get a higher comparison limit.
_FEW_MEMBERS, _TESTS_FOR_FEW = 128, 2**22
# Safety margin for classifying boundary candidates, well above floating-point rounding error.
_EPSILON = 1e-12


def local_outliers(
    readings: DataFrame,
    km: float,
    tolerance: float,
    min_neighbours: int,
    most_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Return readings more than ``tolerance`` from the ``local_median`` of their ``neighbours`` within ``km``.

    ``readings`` needs a unique ``node``, a finite double ``value`` and ``x, y, z``, and should be cheap to scan.
    ``most_per_cell`` limits the data held by one task and does not affect the result.
    """
    grid = Grid.fit(readings, km_to_chord(km))
    cell_dfs, median_dfs = [grid.at_home(readings), grid.nearby(readings)], []
    if (hot_cells := grid.cells_above(cell_dfs[1], most_per_cell)) is not None:
        queries, candidates = (
            null_safe_join(df, hot_cells, ["cell"], "left_semi").drop("cell")
            for df in cell_dfs
        )
        medians = compute_dense_medians(candidates.distinct(), grid.chord, tolerance)
        median_dfs.append(null_safe_join(queries, medians, [*AXES, "value"]))
        cell_dfs = [
            null_safe_join(df, hot_cells, ["cell"], "left_anti") for df in cell_dfs
        ]
    if (skewed_cells := grid.cells_above(cell_dfs[0], _READINGS_PER_TASK)) is not None:
        cell_dfs = _split_hot_cells(
            *(null_safe_join(df, skewed_cells, ["cell"], "left") for df in cell_dfs),
            grid.chord,
        )
    median_dfs.append(_medians_by_cell(*cell_dfs, grid, tolerance))
    outliers = union_all(median_dfs).filter(
        f"neighbours >= {min_neighbours} AND abs(value - local_median) > {tolerance}"
    )
    return outliers.select("node", "value", "neighbours", "local_median")


def _split_hot_cells(
    queries: DataFrame, candidates: DataFrame, chord: float
) -> list[DataFrame]:
    """Salt the query points of skewed cells by spatial patch, and replicate the candidates for every salt value."""
    num_salts = coalesce(ceil(col("crowd") / _READINGS_PER_TASK), lit(1))
    query_salt = pmod(xxhash64(*cube_indexes(chord / _PATCHES_PER_RADIUS)), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_dfs = queries.withColumn("part", query_salt), candidates.withColumn(
        "part", all_salts
    )
    return [
        df.withColumn("cell", xxhash64("cell", "part")).drop("crowd", "part")
        for df in salted_dfs
    ]


def _medians_by_cell(
    queries: DataFrame, candidates: DataFrame, grid: Grid, tolerance: float
) -> DataFrame:
    """Return ``neighbours`` and ``local_median`` for each query point more than ``tolerance`` from that median."""

    def find_outliers(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("value", "ascending")])
        xyz = np.column_stack([table[axis] for axis in AXES])
        values = table["value"].to_numpy()
        is_query = table["node"].is_valid().to_numpy()
        neighbour_counts = np.zeros(len(table), np.int64)
        medians = values.copy()
        for cell_idx in np.split(
            np.arange(len(table)), np.flatnonzero(np.diff(table["cell"])) + 1
        ):
            split_idx = cell_idx[is_query[cell_idx]], cell_idx[~is_query[cell_idx]]
            for group_idx, *stats in _search_medians(
                xyz, values, *split_idx, grid.chord, tolerance
            ):
                neighbour_counts[group_idx], medians[group_idx] = stats
        result = {
            "node": table["node"],
            "value": values,
            "neighbours": neighbour_counts,
            "local_median": medians,
        }
        return pa.table(result).filter(np.abs(values - medians) > tolerance)

    node_type = queries.schema["node"].dataType.simpleString()
    group_key = pmod("cell", math.ceil(grid.points / _READINGS_PER_TASK))
    grouped = (
        union_all([queries, candidates.drop("node")])
        .withColumn("group", group_key)
        .groupBy("group")
    )
    return grouped.applyInArrow(
        find_outliers,
        f"node {node_type}, value double, neighbours bigint, local_median double",
    )


def _search_medians(
    xyz: np.ndarray,
    values: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    chord: float,
    tolerance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, neighbour counts and medians per group, pruning some points that cannot be outliers.

    ``candidate_idx`` must be sorted by ascending value. ``shared`` holds the values within the radius of the whole
    group; trimming the same number from both ends preserves the median.
    """
    stack = [(query_idx, candidate_idx, values[:0], 0)] if len(query_idx) else []
    while stack:
        group, boundary, shared, num_trimmed = stack.pop()
        low = xyz[group].min(axis=0)
        high = xyz[group].max(axis=0)
        centre = (low + high) / 2
        radius = math.dist(low, high) / 2 + _EPSILON
        signed_dist = (
            np.sqrt(_squared_norms(xyz.take(boundary, axis=0) - centre)) - chord
        )
        boundary, shared = boundary[np.abs(signed_dist) <= radius], np.sort(
            np.concatenate([shared, values[boundary[signed_dist < -radius]]])
        )
        if (trim := (len(shared) - len(boundary) - 3) // 2) >= 0:
            shared, num_trimmed = (
                shared[trim : len(shared) - trim],
                num_trimmed + 2 * trim,
            )
            group = group[
                (values[group] - shared[0] > tolerance)
                | (shared[-1] - values[group] > tolerance)
            ]
        max_comparisons = (
            _TESTS_FOR_FEW if len(group) <= _FEW_MEMBERS else _MAX_DIRECT_COMPARISONS
        )
        if (
            len(group) > 1
            and len(group) * (len(boundary) + len(shared)) > max_comparisons
        ):
            halves = np.array_split(
                group[np.argsort(xyz[group, np.argmax(high - low)])], 2
            )
            stack += [(half, boundary, shared, num_trimmed) for half in halves]
        elif len(group):
            in_radius = _within_chord_mask(
                xyz[group] - centre, xyz.take(boundary, axis=0) - centre, chord
            )
            counts, middle = _middle_values(in_radius, values[boundary], shared)
            # Excluding the query point's own value shifts every greater value down one rank.
            lower, upper = np.where(
                middle[:-1] < values[group], middle[:-1], middle[1:]
            )
            yield group, counts + num_trimmed - 1, np.where(
                counts % 2, (lower + upper) / 2, lower
            )


def _within_chord_mask(
    query_xyz: np.ndarray, candidate_xyz: np.ndarray, chord: float
) -> np.ndarray:
    """Return a boolean query-by-candidate matrix marking the pairs at most ``chord`` apart."""
    left = np.column_stack([query_xyz, np.ones(len(query_xyz))])
    right = np.vstack([-2 * candidate_xyz.T, _squared_norms(candidate_xyz)])
    return left @ right <= (chord * chord - _squared_norms(query_xyz))[:, None]


def _middle_values(
    in_radius: np.ndarray, boundary: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and three consecutive middle values of each query's shared and in-radius boundary values.

    ``boundary`` and ``shared`` must be sorted ascending. When shared values outnumber boundary values by at least
    three, the middle falls within their range, so boundary values outside that range only need to be counted.
    """
    counts = _row_counts(in_radius) + len(shared)
    start, stop = (
        np.searchsorted(boundary, shared[[0, -1]])
        if len(shared) >= len(boundary) + 3
        else (0, len(boundary))
    )
    ranks = (counts // 2 + np.arange(-1, 2)[:, None]).clip(0, counts - 1) - _row_counts(
        in_radius[:, :start]
    )
    num_skipped = max(ranks.min() - (stop - start), 0)
    candidates = np.concatenate(
        [boundary[start:stop], shared[num_skipped : ranks.max() + 1]]
    )
    mask = np.ones((len(in_radius), len(candidates)), bool)
    mask[:, : stop - start] = in_radius[:, start:stop]
    order = np.argsort(candidates, kind="stable")
    sizes = _row_counts(mask)
    flat_idx = np.flatnonzero(mask.take(order, axis=1))[
        np.cumsum(sizes) - sizes + ranks - num_skipped
    ]
    return counts, candidates[order[flat_idx % len(candidates)]]


def _row_counts(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int64)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
