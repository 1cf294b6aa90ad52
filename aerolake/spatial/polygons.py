"""Point-in-polygon lookup using a grid index of polygon edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, when

from aerolake.functions.numbers import has_usable_position
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage

_CELL_DEGREES = 2

# Ray casting (even-odd rule): a point is inside if an eastward ray from it crosses an odd number of edges.
_RAY_CROSSES_EDGE = """(edge.y1 > latitude) != (edge.y2 > latitude)
              AND longitude < edge.x1 + try_divide((latitude - edge.y1) * (edge.x2 - edge.x1), edge.y2 - edge.y1)"""
_CONTAINING_POLYGON = f"array_min(filter(_shapes, shape -> size(filter(shape.edges, edge -> {_RAY_CROSSES_EDGE})) % 2 = 1).name)"


def locate_in_polygons(
    df: DataFrame, polygons: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest ``name`` among the ``polygons`` whose ``border`` contains each valid position, or null.

    Edges are straight lines in the longitude/latitude plane. The index is staged first so that Spark knows its actual
    size: a small index is broadcast, which avoids shuffling ``df``, and a large one is joined by cell.
    """
    with_cells = df.selectExpr(
        "*",
        f"{_cell_index_sql('longitude', 180)} AS _column",
        f"{_cell_index_sql('latitude', 90)} AS _row",
    )
    joined = null_safe_join(
        with_cells, stage(_build_edge_index(polygons)), ["_column", "_row"], "left"
    )
    return joined.select(
        *df.columns,
        when(has_usable_position(), expr(_CONTAINING_POLYGON)).alias(output_col),
    )


def _build_edge_index(polygons: DataFrame) -> DataFrame:
    """Map each grid cell to the polygons that may overlap it and the edges that a ray from the cell may cross."""
    is_finite_vertex = (
        "(abs(corner.longitude) + abs(corner.latitude) < double('infinity')) IS TRUE"
    )
    next_vertices = "concat(slice(border, 2, size(border)), slice(border, 1, 1))"
    edge = "struct(a.longitude AS x1, a.latitude AS y1, b.longitude AS x2, b.latitude AS y2)"
    grid_rows = (
        f"sequence({_cell_index_sql('edge.y1', 90)}, {_cell_index_sql('edge.y2', 90)})"
    )
    west = _cell_index_sql("array_min(edges.x1 || edges.x2)", 180)
    east = _cell_index_sql("array_max(edges.x1 || edges.x2)", 180)
    candidate_edges = f"filter(edges, edge -> greatest(edge.x1, edge.x2) >= _column * {_CELL_DEGREES})"
    return (
        polygons.filter(
            f"size(border) >= 3 AND forall(border, corner -> {is_finite_vertex})"
        )
        .selectExpr(
            "name",
            f"explode(zip_with(border, {next_vertices}, (a, b) -> {edge})) AS edge",
        )
        .withColumn("_row", expr(f"explode({grid_rows})"))
        .groupBy("name", "_row")
        .agg(collect_list("edge").alias("edges"))
        .withColumn("_column", expr(f"explode(sequence({west}, {east}))"))
        .groupBy("_column", "_row")
        .agg(expr(f"collect_list(struct(name, {candidate_edges} AS edges)) AS _shapes"))
    )


def _cell_index_sql(degrees: str, limit: int) -> str:
    return f"floor(greatest(least({degrees}, {limit}), -{limit}) / {_CELL_DEGREES})"
