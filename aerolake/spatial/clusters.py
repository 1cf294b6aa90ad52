"""Exact density-based clustering (DBSCAN), using a grid as in Gan and Tao, 2015."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from aerolake.operators.graphs import with_component
from aerolake.operators.joins import null_safe_join
from aerolake.session import materialize
from aerolake.spatial.grid import Grid
from aerolake.spatial.linkage import find_spanning_edges
from aerolake.spatial.sphere import AXES, km_to_chord, clique_side, cube_indexes


def cluster_by_density(points: DataFrame, km: float, min_weight: int) -> DataFrame:
    """Add ``role`` and ``cluster`` columns to points that have a unique ``name``, a ``weight`` and ``x, y, z``.

    A point is core if the total weight within ``km``, including its own, is at least ``min_weight``. Connected core
    points form a cluster, identified by their minimum name. A non-core point within ``km`` of a core point is a
    border point and takes the minimum cluster ID among its core neighbours. All other points are noise.
    """
    nodes = materialize(points.withColumn("node", monotonically_increasing_id()))
    grid = Grid.fit(nodes, km_to_chord(km))
    non_core = materialize(_find_non_core_points(nodes, grid, min_weight))

    core = materialize(nodes.join(non_core, "node", "left_anti"))
    members = materialize(
        with_component(core, find_spanning_edges(core.select("node", *AXES), grid))
    )
    cluster_ids = members.groupBy("component").agg(F.min("name").alias("cluster"))
    clustered = materialize(null_safe_join(members, cluster_ids, ["component"]))

    neighbours = grid.around_few(
        non_core.select("node", *AXES), clustered.select("cluster", *AXES)
    )
    labelled = non_core.join(
        neighbours.groupBy("node").agg(F.min("other_cluster").alias("cluster")),
        "node",
        "left",
    )
    return clustered.selectExpr(*points.columns, "'core' AS role", "cluster").union(
        labelled.selectExpr(
            *points.columns, "if(cluster IS NULL, 'noise', 'border')", "cluster"
        )
    )


def _find_non_core_points(points: DataFrame, grid: Grid, min_weight: int) -> DataFrame:
    """Return the points whose total neighbourhood weight is below ``min_weight``.

    For dense data, all points in a small cube that reaches ``min_weight`` are core, so only the remaining points
    need a radius search. Any neighbourhood contains few of those, which keeps the search linear.
    """
    candidates = points
    if grid.is_crowded:
        with_cube = points.withColumn(
            "cube", struct(*cube_indexes(clique_side(grid.chord)))
        )
        core_cubes = (
            with_cube.groupBy("cube")
            .agg(F.sum("weight").alias("total"))
            .filter(col("total") >= min_weight)
        )
        candidates = materialize(
            null_safe_join(with_cube, core_cubes, ["cube"], "left_anti").drop("cube")
        )
    neighbourhoods = grid.around(candidates, points.select("weight", *AXES)).groupBy(
        "cell", *points.columns
    )
    total_weights = neighbourhoods.agg(F.sum("other_weight").alias("total"))
    return total_weights.filter(col("total") < min_weight).select(*points.columns)
