"""Bounding boxes that summarise dense groups of points to defer point-level comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, struct

from aerolake.spatial.sphere import AXES, cube_indexes

# Below this side length (a few nanometres on the ground), boxes are indistinguishable in double precision.
MIN_BOX_SIDE = 1e-15


def assign_boxes(points: DataFrame, labels: Sequence[str], side: float) -> DataFrame:
    """Add a ``box`` key shared by points with equal ``labels`` in the same cube of the given side length."""
    return points.withColumn("box", struct(*labels, *cube_indexes(side)))


def parent_box(labels: Sequence[str], halvings: int = 1) -> Column:
    """Return the key of the box that contained ``box`` before the side length was halved ``halvings`` times."""
    cubes = (
        shiftright(f"box.cube_{axis}", halvings).alias(f"cube_{axis}") for axis in AXES
    )
    return struct(*(col(f"box.{name}").alias(name) for name in labels), *cubes)


def extent() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    corners = {"low": F.min, "high": F.max}
    return [
        struct(*(agg_fn(axis).alias(axis) for axis in AXES)).alias(name)
        for name, agg_fn in corners.items()
    ]


def squared_box_distance() -> Column:
    """Return the squared minimum distance between an :func:`extent` and its ``other_``-prefixed counterpart."""
    gaps = (
        f"greatest(low.{axis} - other_high.{axis}, other_low.{axis} - high.{axis}, 0)"
        for axis in AXES
    )
    return expr(" + ".join(f"{gap} * {gap}" for gap in gaps))
