"""Radius join: an equi-join on grid cells, followed by an exact distance filter.

One side of the join is assigned to its own cell, and the other is replicated to every cell within range. Replicating
the smaller side shuffles less data. Leaving the query side unreplicated puts all pairs for a query point in one
``cell``, so they can be aggregated without another shuffle.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.frames import with_other_prefix
from aerolake.operators.skew import block_join
from aerolake.session import stage_counting
from aerolake.spatial.sphere import AXES, is_within

# Cell width limits, in radii. The replication factor is about 4 for the narrowest cells and 1.2 for the widest.
NARROWEST, _WIDEST = 3, 24
# Enumerating all nearby pairs is linear as long as the average point shares its cell with at most this many points.
SPARSE_CELL_THRESHOLD = 64
HOT_CELL_THRESHOLD = 512


def assign_cell(points: DataFrame, side: str) -> DataFrame:
    """Add ``cell``, a hash of the cube containing each point. ``side`` is a SQL expression for the side length."""
    return points.selectExpr(
        "*",
        f"xxhash64({side}, {', '.join(f'floor({axis} / {side})' for axis in AXES)}) AS cell",
    )


def explode_to_nearby_cells(points: DataFrame, side: str, radius: str) -> DataFrame:
    """Replicate each point to every ``cell`` within ``radius``: at most eight if ``radius < side / 2``."""
    cubes = [f"cube_{axis}" for axis in AXES]
    ranges = (
        f"explode(sequence(floor(({axis} - {radius}) / {side}), floor(({axis} + {radius}) / {side}))) AS {cube}"
        for axis, cube in zip(AXES, cubes)
    )
    # Prune cubes entirely inside or outside the sphere, since they contain no points.
    offsets = [f"double(greatest({cube}, -1 - {cube}))" for cube in cubes]
    min_sq, max_sq = (
        " + ".join(f"pow(({offset} + {corner}) * {side}, 2)" for offset in offsets)
        for corner in (0, 1)
    )
    replicated = points.selectExpr("*", *ranges).filter(
        f"{min_sq} <= 1 + 1e-9 AND {max_sq} >= 1 - 1e-9"
    )
    return replicated.selectExpr(
        *points.columns, f"xxhash64({side}, {', '.join(cubes)}) AS cell"
    )


@dataclass(frozen=True)
class Grid:
    """A cubic grid for finding points within ``chord`` of each other. Cell width does not affect the pairs found.

    A fitted grid also records the number of ``points`` and the number of ``pairs`` sharing a minimum-width cell.
    """

    chord: float
    width: float = NARROWEST
    has_hot_cells: bool = True
    points: int = 0
    pairs: float = math.inf

    @classmethod
    def fit(cls, points: DataFrame, chord: float) -> Self:
        """Profile ``points`` in one pass and choose the widest cells their density allows."""
        cell_counts = cls(chord).at_home(points).groupBy("cell").count()
        agg_exprs = ("sum(count)", "sum(double(count) * count)", "max(count)")
        count, pairs, max_count = cell_counts.selectExpr(
            *(f"coalesce({expr}, 1)" for expr in agg_exprs)
        ).first()
        scale = math.sqrt(
            max(
                1,
                min(
                    SPARSE_CELL_THRESHOLD * count / pairs,
                    HOT_CELL_THRESHOLD / max_count,
                ),
            )
        )
        return cls(
            chord,
            min(NARROWEST * scale, _WIDEST),
            max_count > HOT_CELL_THRESHOLD,
            count,
            pairs,
        )

    @property
    def is_crowded(self) -> bool:
        """Whether the points are too dense to enumerate all nearby pairs."""
        return self.pairs > SPARSE_CELL_THRESHOLD * self.points

    def at_home(self, points: DataFrame) -> DataFrame:
        """Assign each point to the ``cell`` that contains it."""
        return assign_cell(points, f"{self.width * self.chord}D")

    def nearby(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every ``cell`` that may contain a point within ``chord`` of it."""
        return explode_to_nearby_cells(
            points, f"{self.width * self.chord}D", f"{self.chord * (1 + 1e-9)}D"
        )

    def cells_above(self, df: DataFrame, limit: int) -> DataFrame | None:
        """Return cells with over ``limit`` rows (counted in ``crowd``), or None if there are none or no cell is hot."""
        if not self.has_hot_cells:
            return None
        cells, count = stage_counting(
            df.groupBy("cell")
            .agg(F.count("*").alias("crowd"))
            .filter(f"crowd > {limit}")
        )
        return cells if count else None

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join on ``cell`` and keep pairs within ``chord``. Right-side columns are prefixed with ``other_``."""
        others = with_other_prefix(right).withColumnRenamed("other_cell", "cell")
        # Spark underestimates the replicated rows and would broadcast them; a sort-merge join can spill instead.
        pairs = (
            block_join(left, others, "cell")
            if self.has_hot_cells
            else left.join(others.hint("merge"), "cell")
        )
        return pairs.filter(is_within(self.chord))

    def around(self, query_points: DataFrame, reference_points: DataFrame) -> DataFrame:
        """Join each query point, in its own ``cell``, to the reference points within ``chord`` of it."""
        return self.join(self.at_home(query_points), self.nearby(reference_points))

    def around_few(
        self, query_points: DataFrame, reference_points: DataFrame
    ) -> DataFrame:
        """Return the same pairs as :meth:`around` by replicating the query side. Use when that side is much smaller."""
        return self.join(
            self.nearby(query_points), self.at_home(reference_points)
        ).drop("cell")
