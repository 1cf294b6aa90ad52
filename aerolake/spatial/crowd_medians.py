"""Exact medians of the readings within a radius, for data too dense to enumerate each point's neighbours.

Points are grouped into boxes. A box entirely within range of another is summarised by a histogram, and only boxes
on the radius boundary are expanded into points. The histograms alone rule out most points as outliers. For the rest,
the median is found by radix selection on the global value rank, so neighbours are never collected per point.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sqrt,
    struct,
)

from aerolake.functions.numbers import clamp
from aerolake.operators.frames import with_other_prefix, union_all
from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import number_rows
from aerolake.session import materialize, stage
from aerolake.spatial.grid import Grid
from aerolake.spatial.sphere import AXES, cube_indexes, is_within, squared_chord

# The initial histogram bins (bands) are a quarter of the tolerance wide. The outermost two are open-ended.
_BANDS_PER_TOLERANCE = 4
_MAX_BAND = 1000
# Each radix selection step splits a band into 2**_DIGIT_BITS sub-bands.
_DIGIT_BITS = 5
# A box's side length is at most the radius divided by this value.
_MIN_CUTS = 3
# Box pairs within this margin of the radius count as boundary pairs. It is far larger than any rounding error.
_EPSILON = 1e-12


def compute_dense_medians(
    readings: DataFrame, chord: float, tolerance: float
) -> DataFrame:
    """Return ``neighbours`` and ``local_median`` for each distinct ``(x, y, z, value)`` that may be an outlier.

    Readings whose bounds put them within ``tolerance`` of the median are omitted. A reading is not its own neighbour.
    """
    points = stage(readings.groupBy(*AXES, "value").agg(count("*").alias("weight")))
    value_ranks, value_count = number_rows(
        points.select("value").distinct(), ["value"], "place"
    )
    members, boxes = _pack_into_boxes(
        null_safe_join(points, value_ranks, ["value"]), points, chord
    )
    pairs = stage(_find_box_pairs(boxes, chord))

    with_bounds = null_safe_join(
        members,
        _median_bounds(members, pairs, tolerance / _BANDS_PER_TOLERANCE),
        ["box"],
    )
    candidates = with_bounds.filter(
        f"value - lowest > {tolerance} OR highest - value > {tolerance}"
    )
    searches = candidates.selectExpr(
        "box", *AXES, "place", "0L AS band", "0L AS below", "bigint(NULL) AS neighbours"
    )
    for shift in reversed(range(0, value_count.bit_length(), _DIGIT_BITS)):
        searches = _narrow_searches(stage(searches), members, pairs, chord, shift)

    middle_values = null_safe_join(
        searches, value_ranks.selectExpr("place AS band", "value AS middle"), ["band"]
    )
    medians = middle_values.groupBy(*AXES, "place", "neighbours").agg(
        avg("middle").alias("local_median")
    )
    return null_safe_join(medians, value_ranks, ["place"]).drop("place")


def _pack_into_boxes(
    members: DataFrame, points: DataFrame, chord: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their ``box`` ID, and the bounding sphere of each box.

    A cube of n points is split into about sqrt(n) boxes, which keeps the box pair count linear in the point count.
    """
    cube = struct(*cube_indexes(chord)).alias("cube")
    sides = points.groupBy(cube).agg(
        expr(f"{chord}D / greatest({_MIN_CUTS}, ceil(pow(count(*), 0.25))) AS side")
    )
    corner = struct("side", *(floor(col(axis) / col("side")) for axis in AXES)).alias(
        "corner"
    )
    binned = materialize(
        null_safe_join(members.select("*", cube), sides, ["cube"]).select(
            *members.columns, corner
        )
    )
    centre = (expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in AXES)
    radius = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES)) / 2
    bounding_spheres = binned.groupBy("corner").agg(*centre, radius.alias("radius"))
    boxes = stage(bounding_spheres.withColumn("box", monotonically_increasing_id()))
    return stage(
        null_safe_join(binned, boxes.select("corner", "box"), ["corner"]).drop("corner")
    ), boxes.drop("corner")


def _find_box_pairs(boxes: DataFrame, chord: float) -> DataFrame:
    """Return box pairs that may have members within ``chord``. ``is_whole`` marks those entirely within range."""
    pairs = Grid.fit(boxes, chord * (1 + math.sqrt(3) / _MIN_CUTS) + _EPSILON).around(
        boxes, boxes
    )
    dist = sqrt(squared_chord())
    margin = expr("radius + other_radius") + _EPSILON
    return pairs.filter(dist - margin <= chord).select(
        "box", "other_box", (dist + margin <= chord).alias("is_whole")
    )


def _median_bounds(
    members: DataFrame, pairs: DataFrame, band_width: float
) -> DataFrame:
    """Return each box's ``lowest`` and ``highest`` possible median, whichever boundary points are in range."""
    band = clamp(floor(col("value") / band_width), -_MAX_BAND, _MAX_BAND)
    histograms = members.groupBy(col("box").alias("other_box"), band.alias("band")).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    bounds = (F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    weights = (
        expr("sum(weight) AS possible"),
        expr("sum(if(is_whole, weight, 0)) AS sure"),
    )
    band_stats = (
        pairs.join(histograms.hint("merge"), "other_box")
        .groupBy("box", "band")
        .agg(*weights, *bounds)
    )

    # A band can contain the median if, from both ends, the possible weight up to it can match the certain weight beyond.
    window = Window.partitionBy("box")
    total = F.sum(expr("possible + sure"))
    min_total = least(
        total.over(window.orderBy("band")), total.over(window.orderBy(desc("band")))
    )
    median_bands = band_stats.withColumn(
        "is_central", min_total + 1 >= F.sum("sure").over(window)
    ).filter("is_central")
    return median_bands.groupBy("box").agg(*bounds)


def _narrow_searches(
    searches: DataFrame, members: DataFrame, pairs: DataFrame, chord: float, shift: int
) -> DataFrame:
    """Narrow each search from its ``band`` to the one or two sub-bands that contain the middle values.

    ``below`` counts the neighbours in lower bands. The first step also computes the ``neighbours`` count.
    """
    bands = {
        "band": _band(shift + _DIGIT_BITS, "other_place"),
        "part": _band(shift, "other_place"),
    }
    others = (
        with_other_prefix(members)
        .withColumns(bands)
        .withColumnRenamed("other_weight", "weight")
        .hint("merge")
    )
    weight = F.sum("weight").alias("weight")

    histograms = others.groupBy("other_box", "band", "part").agg(weight)
    interior_pairs = (
        searches.select("box", "band").distinct().join(pairs.filter("is_whole"), "box")
    )
    box_counts = (
        interior_pairs.join(histograms, ["other_box", "band"])
        .groupBy("box", "band", "part")
        .agg(weight)
    )
    interior = null_safe_join(searches, box_counts.hint("merge"), ["box", "band"])
    boundary = searches.join(pairs.filter("NOT is_whole").hint("merge"), "box").join(
        others, ["other_box", "band"]
    )
    own = searches.filter(_band(shift + _DIGIT_BITS) == col("band"))
    counts = [
        interior,
        boundary.filter(is_within(chord)),
        own.withColumns({"part": _band(shift), "weight": lit(-1)}),
    ]

    window = Window.partitionBy(*AXES, "place", "band")
    running_totals = {
        "through": col("below") + F.sum("weight").over(window.orderBy("part")),
        "neighbours": coalesce("neighbours", F.sum("weight").over(window)),
    }
    return (
        union_all(counts)
        .groupBy(*searches.columns, "part")
        .agg(weight)
        .withColumns(running_totals)
        .filter(
            "weight > 0 AND 2 * through >= neighbours AND 2 * (through - weight) <= neighbours"
        )
        .selectExpr(
            "box",
            *AXES,
            "place",
            "part AS band",
            "through - weight AS below",
            "neighbours",
        )
    )


def _band(shift: int, rank_col: str = "place") -> Column:
    return shiftright(rank_col, shift)
