"""Entity resolution for duplicate airports stored under different ids."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    isnotnull,
    levenshtein,
    struct,
    when,
    xxhash64,
)

from aerolake.functions.numbers import has_usable_position
from aerolake.functions.text import normal_code
from aerolake.functions.times import instant_of
from aerolake.operators.frames import union_all
from aerolake.operators.fuzzy import edit_signatures
from aerolake.operators.graphs import with_component
from aerolake.operators.joins import null_safe_join
from aerolake.operators.keyed import last_non_null
from aerolake.session import materialize
from aerolake.sources.tables import read_table
from aerolake.spatial.closest import find_closest_pairs
from aerolake.spatial.grid import HOT_CELL_THRESHOLD, Grid
from aerolake.spatial.linkage import find_spanning_edges
from aerolake.spatial.sphere import AXES, POSITION_COLUMNS, km_to_chord, with_xyz

MERGED_COLUMNS = (
    "name",
    "icao",
    "iata",
    "country",
    "airport_type",
    "elevation_meters",
    "is_private",
)


def similar_pairs(entries: DataFrame, grid: Grid, max_edits: int) -> DataFrame:
    """Return pairs of nearby entries with names within edit distance ``max_edits``, smaller ``node`` first.

    Hot cells are split by name signature, so a pair that shares several signatures may appear more than once.
    """
    join_sides = [grid.at_home(entries), grid.nearby(entries)]
    if (hot_cells := grid.cells_above(join_sides[0], HOT_CELL_THRESHOLD)) is not None:
        join_sides = [
            _split_by_signature(side, hot_cells, max_edits) for side in join_sides
        ]
    pairs = grid.join(*join_sides).filter("node < other_node")
    return pairs.withColumn(
        "name_edits", levenshtein("name", "other_name", max_edits)
    ).filter("name_edits >= 0")


def find_candidate_pairs(
    airports: DataFrame, radius_km: float = 2, max_edits: int = 2
) -> DataFrame:
    """Return the best match for each pair of ids with nearby positions and similar names."""
    find_pairs = partial(similar_pairs, max_edits=max_edits)
    pairs = find_closest_pairs(
        _prepare_match_records(airports),
        km_to_chord(radius_km),
        ["name"],
        find_pairs,
        "name_edits",
    )
    return pairs.withColumnsRenamed({"node": "airport_id", "other_node": "other_id"})


def resolve_groups(
    airports: DataFrame, radius_km: float = 2, max_edits: int = 2
) -> DataFrame:
    """Assign each id to its connected component in the graph of candidate pairs and shared ICAO codes.

    Only connectivity matters, so ids with the same code, or the same name and position, each get a single edge
    to the smallest id among them.
    """
    codes = airports.select(
        col("airport_id").alias("node"), normal_code("icao").alias("code")
    ).dropna()
    entries = _prepare_match_records(airports)
    entry_keys = ["name", *AXES]
    distinct_entries = materialize(_min_max_nodes(entries, entry_keys))
    grid = Grid.fit(distinct_entries, km_to_chord(radius_km))
    edges = [
        _build_star_edges(codes, _min_max_nodes(codes, ["code"]), ["code"]),
        _build_star_edges(entries, distinct_entries, entry_keys),
        find_spanning_edges(
            distinct_entries.drop("greatest"),
            grid,
            ["name"],
            partial(similar_pairs, max_edits=max_edits),
        ),
    ]
    ids = airports.selectExpr("airport_id AS node").dropna().distinct()
    members = materialize(with_component(ids, union_all(edges)))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return null_safe_join(members, groups, ["component"]).selectExpr(
        "node AS airport_id", "group_id", "group_size"
    )


def merge_groups(
    airports: DataFrame, groups: DataFrame, columns: Sequence[str] = MERGED_COLUMNS
) -> DataFrame:
    """Merge each multi-id group into one record with the latest valid position and non-null value per column.

    Unparseable timestamps sort as oldest. Ties are broken by taking the largest value.
    """
    duplicates = null_safe_join(
        airports, groups.filter("group_size > 1"), ["airport_id"]
    ).withColumns(
        {
            "updated": instant_of("updated_at"),
            "position": when(has_usable_position(), struct(*POSITION_COLUMNS)),
        }
    )
    latest_values = (
        last_non_null(name, ["updated", name]).alias(name)
        for name in ("position", *columns)
    )
    return (
        duplicates.groupBy("group_id", "group_size")
        .agg(*latest_values)
        .select("group_id", "group_size", "position.*", *columns)
    )


def _prepare_match_records(airports: DataFrame) -> DataFrame:
    """Select the id (as ``node``), normalized name and position, dropping rows that lack any of them."""
    geolocated = airports.filter(has_usable_position())
    entries = geolocated.selectExpr(
        "airport_id AS node", "lower(trim(name)) AS name", *POSITION_COLUMNS
    )
    return with_xyz(entries.filter("node IS NOT NULL AND name != ''"))


def _split_by_signature(
    df: DataFrame, hot_cells: DataFrame, max_edits: int
) -> DataFrame:
    """Split hot cells by replicating each of their rows into one sub-cell per name signature."""
    signatures = when(isnotnull("crowd"), edit_signatures("name", max_edits)).alias(
        "signatures"
    )
    with_signatures = materialize(
        null_safe_join(df, hot_cells, ["cell"], "left").select(*df.columns, signatures)
    )
    exploded = with_signatures.withColumn("signature", explode_outer("signatures"))
    return exploded.withColumn("cell", xxhash64("cell", "signature")).drop(
        "signature", "signatures"
    )


def _min_max_nodes(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("node").alias("node"), F.max("node").alias("greatest")
    )


def _build_star_edges(
    df: DataFrame, node_bounds: DataFrame, keys: list[str]
) -> DataFrame:
    hubs = node_bounds.filter("node != greatest").selectExpr(
        *keys, "node AS other_node"
    )
    return null_safe_join(df, hubs, keys).select("node", "other_node")


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of ids that are within 2 km of each other and have similar names."""
    return find_candidate_pairs(read_table(spark, data_dir, "airports"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same real-world airport."""
    return resolve_groups(read_table(spark, data_dir, "airports"))


def merged_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a merged record for each airport stored under multiple ids, using the latest values."""
    airports = read_table(spark, data_dir, "airports")
    return merge_groups(airports, resolve_groups(airports))
