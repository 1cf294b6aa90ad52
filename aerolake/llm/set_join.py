"""Exact Jaccard similarity self-join of token sets, using distributed signature trees.

A single tree over the whole corpus would have saturated bitmaps in all its upper nodes. Prefix filtering therefore
first assigns sets to candidate groups such that any two similar sets share a group. Each group has its own tree.
Large trees are split into blocks of bounded weight, organized into branches, so no task has to hold one in full.

Sets are ``(set_id, size, tokens)`` rows: a unique bigint id, the token count, and an array of distinct bigint tokens.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    sort_array,
    struct,
)

from aerolake.llm.arrays import flags, segment_sums
from aerolake.llm.signature_tree import (
    TreeLevel,
    build_leaves,
    build_parent_level,
    find_candidate_pairs,
)
from aerolake.operators.frames import with_other_prefix
from aerolake.operators.graphs import connected_components
from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import scan_in_order, sum_before
from aerolake.session import stage, stage_counting

# A set's weight is max(token count, _LEAST_WEIGHT), so a block holds at most 1,024 sets or 2 MiB of tokens.
BLOCK_WEIGHT = 2**18
BRANCH_BLOCKS = 256
_LEAST_WEIGHT = 256
_BLOCK_BITS = 2**16
# This sort order gives tree nodes few distinct tokens and narrow size ranges.
_LEAF_ORDER = ("settled", "locality", "shared", "size", "set_id")


def find_similar_pairs(
    sets: DataFrame,
    threshold_pct: int,
    block_weight: int = BLOCK_WEIGHT,
    branch_blocks: int = BRANCH_BLOCKS,
) -> DataFrame:
    """Return one ``(set_id, other_set_id, overlap)`` row per pair with similarity of at least ``threshold_pct``."""
    filtered_sets = _filter_to_shared_tokens(sets, threshold_pct)
    members = _build_candidate_groups(filtered_sets, threshold_pct).withColumn(
        "settled", lit(False)
    )

    def emit_pairs(block_pair: dict) -> Iterator[dict]:
        left_sets, right_sets = _unpack_block_pair(block_pair)
        ids = _ids(left_sets, right_sets)
        for i, j, overlap in _match_blocks(left_sets, right_sets, threshold_pct):
            yield {
                "set_id": np.minimum(ids[i], ids[j]),
                "other_set_id": np.maximum(ids[i], ids[j]),
                "overlap": overlap,
            }

    block_pairs = _promising_tiles(
        members, filtered_sets, threshold_pct, block_weight, branch_blocks
    )
    return _flat_map_rows(
        block_pairs, emit_pairs, "set_id bigint, other_set_id bigint, overlap bigint"
    ).distinct()


def cluster_similar_sets(
    sets: DataFrame,
    threshold_pct: int,
    block_weight: int = BLOCK_WEIGHT,
    branch_blocks: int = BRANCH_BLOCKS,
) -> DataFrame:
    """Return ``(set_id, group)`` for every set with a match, where groups are connected components of similar sets.

    Pairs are never materialized, so a cluster of near-duplicates takes linear time. Each block is first joined with
    itself and its candidate group's anchor. Sets connected to the anchor are marked ``settled``, as they are already
    in the same component. Cross-block comparisons run only for candidate groups that still have unsettled sets, and
    never between two settled nodes.
    """
    filtered_sets = _filter_to_shared_tokens(sets, threshold_pct)
    members = _build_candidate_groups(filtered_sets, threshold_pct)

    def build_spanning_forest(block_pair: dict) -> Iterator[dict]:
        left_sets, right_sets = _unpack_block_pair(block_pair)
        ids = _ids(left_sets, right_sets)
        roots = ids[
            _find_component_roots(
                len(ids), _match_blocks(left_sets, right_sets, threshold_pct)
            )
        ]
        yield {"node": ids[roots != ids], "other_node": roots[roots != ids]}

    components = _join_within_blocks(
        members, filtered_sets, threshold_pct, block_weight
    )
    is_unresolved = col("is_split") & ~col("settled")
    components, unresolved_count = stage_counting(components, is_unresolved)
    edges = components.selectExpr("set_id AS node", "root AS other_node")
    if unresolved_count:
        unresolved_groups = null_safe_join(
            components,
            components.filter(is_unresolved).select("anchor").distinct(),
            ["anchor"],
            "left_semi",
        )
        unresolved_groups = unresolved_groups.select(
            "anchor", "set_id", "settled"
        ).distinct()
        block_pairs = _promising_tiles(
            unresolved_groups, filtered_sets, threshold_pct, block_weight, branch_blocks
        )
        edges = edges.union(
            _flat_map_rows(
                block_pairs, build_spanning_forest, "node bigint, other_node bigint"
            )
        )
    return connected_components(edges).toDF("set_id", "group")


def _filter_to_shared_tokens(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep only tokens that occur in multiple sets, rarest first, and drop sets with too few to reach the threshold.

    ``central`` is higher for sets with more frequent tokens. Sets with equal ``locality`` tend to be similar.
    """
    postings = sets.select("set_id", "size", explode("tokens").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    postings_by_set = null_safe_join(
        postings, token_counts.hint("merge"), ["token"]
    ).groupBy("set_id", "size")
    filtered_sets = postings_by_set.agg(
        F.count("*").alias("shared"),
        (F.sum(F.round(1024 * log2("holders"))) / col("size")).alias("central"),
        F.min("token").alias("locality"),
        sort_array(collect_list(struct("holders", "token")))["token"].alias("tokens"),
    )
    return stage(
        filtered_sets.filter(100 * col("shared") >= threshold_pct * col("size"))
    )


def _build_candidate_groups(filtered_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(anchor, set_id)`` rows such that any two similar sets share an anchor.

    The rarest token shared by two similar sets is in a short prefix of the smaller set and a longer prefix of the
    larger one (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Grouping by token
    would compare the same near-duplicates under hundreds of keys. Instead, each token maps to an anchor, the most
    central set containing it, and most tokens of near-duplicates map to the same one. Size buckets keep sets of very
    different sizes apart.
    """

    def prefix_length_sql(numerator: int, denominator: int) -> str:
        return (
            f"(shared - (size * {numerator} + {denominator - 1}) div {denominator} + 1)"
        )

    prefixes = filtered_sets.selectExpr(
        "set_id",
        "size",
        "central",
        f"{prefix_length_sql(2 * threshold_pct, 100 + threshold_pct)} AS short_prefix",
        f"posexplode(slice(tokens, 1, int({prefix_length_sql(threshold_pct, 100)}))) AS (place, token)",
    ).withColumn(
        "scale",
        expr(
            f"explode(sequence(floor(log2(size * {threshold_pct} / 100)), floor(log2(size))))"
        ),
    )
    anchors = (
        prefixes.groupBy("token", "scale")
        .agg(
            F.max(struct("central", "set_id"))["set_id"].alias("anchor"),
            expr(
                "count(*) > 1 AND bool_or(place < short_prefix AND scale = floor(log2(size))) AS can_link"
            ),
        )
        .filter("can_link")
    )
    return stage(
        null_safe_join(prefixes, anchors.hint("merge"), ["token", "scale"])
        .select("anchor", "set_id")
        .distinct()
    )


def _with_weights(members: DataFrame, filtered_sets: DataFrame) -> DataFrame:
    set_stats = filtered_sets.selectExpr(
        "set_id",
        "size",
        "shared",
        "locality",
        f"greatest(shared, {_LEAST_WEIGHT}) AS weight",
    )
    return null_safe_join(members, set_stats, ["set_id"])


def _assemble_blocks(
    assignments: DataFrame, filtered_sets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per block, with its ``sets`` sorted in leaf order."""
    joined = null_safe_join(
        assignments.select(*keys, "set_id", "settled"),
        filtered_sets.hint("merge"),
        ["set_id"],
    )
    set_struct = struct(*_LEAF_ORDER, "tokens")
    return joined.groupBy(*keys).agg(sort_array(collect_list(set_struct)).alias("sets"))


def _join_within_blocks(
    members: DataFrame, filtered_sets: DataFrame, threshold_pct: int, block_weight: int
) -> DataFrame:
    """Hash-partition candidate groups into blocks, replicate the anchor to each, and find components per block."""
    weighted = _with_weights(members, filtered_sets)
    block_counts = weighted.groupBy("anchor").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    assignments = null_safe_join(weighted, block_counts, ["anchor"]).selectExpr(
        "anchor",
        "set_id",
        "false AS settled",
        "blocks > 1 AS is_split",
        "explode(if(set_id = anchor, sequence(0L, blocks - 1), array(pmod(xxhash64(set_id), blocks)))) AS block",
    )

    def find_block_components(block: dict) -> Iterator[dict]:
        sets = block["sets"].values
        anchor = block["anchor"].as_py()
        ids = _ids(sets, None)
        roots = ids[
            _find_component_roots(len(ids), _match_blocks(sets, None, threshold_pct))
        ]
        yield {
            "anchor": np.full(len(ids), anchor),
            "is_split": np.full(len(ids), block["is_split"].as_py()),
            "set_id": ids,
            "root": roots,
            "settled": roots == roots[ids == anchor],
        }

    blocks = _assemble_blocks(
        assignments, filtered_sets, ["anchor", "is_split", "block"]
    )
    return _flat_map_rows(
        blocks,
        find_block_components,
        "anchor bigint, is_split boolean, set_id bigint, root bigint, settled boolean",
    )


def _promising_tiles(
    members: DataFrame,
    filtered_sets: DataFrame,
    threshold_pct: int,
    block_weight: int,
    branch_blocks: int,
) -> DataFrame:
    """Traverse the upper tree levels and return block pairs that may contain a match, with both blocks' sets."""
    running_weights = scan_in_order(
        _with_weights(members, filtered_sets),
        ["anchor"],
        _LEAF_ORDER,
        before=sum_before(col("weight")),
    )
    assignments = running_weights.withColumn(
        "block", expr(f"before div {block_weight}")
    )
    blocks = stage(_assemble_blocks(assignments, filtered_sets, ["anchor", "block"]))

    signatures = _flat_map_rows(
        blocks,
        _block_signature,
        "anchor bigint, block bigint, bitmaps binary, least_size bigint, most_tokens bigint, hidden bigint, "
        "settled boolean",
    )
    branches = stage(
        signatures.groupBy(
            "anchor", expr(f"block div {branch_blocks}").alias("branch")
        ).agg(
            sort_array(collect_list(struct("block", *TreeLevel._fields))).alias(
                "nodes"
            ),
            F.min("least_size").alias("least_size"),
            F.max("most_tokens").alias("most_tokens"),
            bool_and("settled").alias("settled"),
        )
    )

    def emit_block_pairs(branch_pair: dict) -> Iterator[dict]:
        left_nodes = branch_pair["nodes"].values
        right_nodes = branch_pair["other_nodes"].values
        left_ids = left_nodes.field("block").to_numpy()
        right_ids = right_nodes.field("block").to_numpy()
        for i, j, _ in find_candidate_pairs(
            _deserialize_nodes(left_nodes),
            _deserialize_nodes(right_nodes),
            threshold_pct,
        ):
            is_ordered = left_ids[i] <= right_ids[j]
            anchor = np.full(is_ordered.sum(), branch_pair["anchor"].as_py())
            yield {
                "anchor": anchor,
                "block": left_ids[i][is_ordered],
                "other_block": right_ids[j][is_ordered],
            }

    branch_pairs = _join_pair_contents(
        _candidate_branch_pairs(branches.drop("nodes"), threshold_pct),
        branches,
        "branch",
        "nodes",
    )
    block_pairs = _flat_map_rows(
        branch_pairs,
        emit_block_pairs,
        "anchor bigint, block bigint, other_block bigint",
    )
    return _join_pair_contents(block_pairs, blocks, "block", "sets")


def _candidate_branch_pairs(branches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each tree's branch pairs whose size ranges allow a match. Bitmaps would be saturated at this level."""
    overlap = "least(most_tokens, other_most_tokens)"
    union = f"(greatest(least_size, {overlap}) + greatest(other_least_size, {overlap}) - {overlap})"
    join_condition = expr(
        f"anchor = other_anchor AND branch <= other_branch AND 100 * {overlap} >= {threshold_pct} * {union}"
    )
    # Unsettled branches sort first, so the left branch of any pair that needs comparing is never settled.
    pairs = branches.filter("NOT settled").join(
        with_other_prefix(branches), join_condition
    )
    return pairs.select("anchor", "branch", "other_branch")


def _join_pair_contents(
    pairs: DataFrame, parts: DataFrame, id_col: str, content_col: str
) -> DataFrame:
    """Join ``content_col`` onto both sides of each block or branch pair, prefixing the right side with ``other_``."""
    left = parts.select("anchor", id_col, content_col)
    right = left.toDF("anchor", f"other_{id_col}", f"other_{content_col}")
    pairs_with_right = null_safe_join(
        pairs, right.hint("merge"), ["anchor", f"other_{id_col}"]
    )
    return null_safe_join(pairs_with_right, left.hint("merge"), ["anchor", id_col])


def _flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, passed as a dict of Arrow scalars, producing zero or more record batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from map(
                    pa.record_batch, func(dict(zip(batch.schema.names, row)))
                )

    return rows.mapInArrow(map_batches, schema)


def _unpack_block_pair(pair: dict) -> tuple[pa.StructArray, pa.StructArray | None]:
    return pair["sets"].values, (
        None if pair["block"] == pair["other_block"] else pair["other_sets"].values
    )


def _ids(left_sets: pa.StructArray, right_sets: pa.StructArray | None) -> np.ndarray:
    return np.concatenate(
        [
            side.field("set_id").to_numpy()
            for side in (left_sets, right_sets)
            if side is not None
        ]
    )


def _match_blocks(
    left_sets: pa.StructArray, right_sets: pa.StructArray | None, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield similar pairs across two blocks, or within one, as indices into :func:`_ids` with their exact overlap.

    Every token that can contribute to an overlap gets its own bit.
    """
    sides = [left_sets] if right_sets is None else [left_sets, right_sets]
    tokens = [side.field("tokens").flatten() for side in sides]
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    codes_by_side = np.split(encoded.indices.to_numpy(), [len(tokens[0])])
    token_counts = [
        np.bincount(codes, minlength=len(encoded.dictionary)) for codes in codes_by_side
    ]
    is_shared = (
        token_counts[0] > 1
        if right_sets is None
        else (token_counts[0] > 0) & (token_counts[1] > 0)
    )
    bit_index = np.cumsum(is_shared) - 1
    left, *right = (
        _build_leaf_nodes(
            side, bit_index[codes[is_shared[codes]]], is_shared[codes], is_shared.sum()
        )
        for side, codes in zip(sides, codes_by_side)
    )
    for i, j, overlap in find_candidate_pairs(
        left, right[0] if right else None, threshold_pct
    ):
        yield i, j + len(left_sets) * len(right), overlap


def _build_leaf_nodes(
    sets: pa.StructArray, bits: np.ndarray, has_bit: np.ndarray, width: int
) -> TreeLevel:
    counts = segment_sums(
        has_bit, pc.list_value_length(sets.field("tokens")).to_numpy()
    )
    return build_leaves(
        bits, counts, sets.field("size").to_numpy(), flags(sets.field("settled")), width
    )


def _block_signature(block: dict) -> Iterator[dict]:
    """Yield the root node of a block's tree. Tokens are hashed to bits so that bitmaps are comparable across blocks."""
    sets = block["sets"].values
    tokens = sets.field("tokens").flatten().to_numpy()
    root = build_parent_level(
        _build_leaf_nodes(
            sets, tokens % _BLOCK_BITS, np.ones(len(tokens), bool), _BLOCK_BITS
        ),
        len(sets),
    )
    block_key = {name: [block[name].as_py()] for name in ("anchor", "block")}
    yield {**block_key, **root._replace(bitmaps=[root.bitmaps.tobytes()])._asdict()}


def _deserialize_nodes(nodes: pa.StructArray) -> TreeLevel:
    bitmaps, *other_fields = (
        nodes.field(name).to_numpy(zero_copy_only=False) for name in TreeLevel._fields
    )
    return TreeLevel(
        np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(nodes), -1),
        *other_fields,
    )


def _find_component_roots(
    count: int, edges: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each of ``count`` nodes to the lowest index in its connected component, using union-find."""
    root = np.arange(count)
    for i, j, _ in edges:
        while (needs_merge := root[i] != root[j]).any():
            i, j = root[i[needs_merge]], root[j[needs_merge]]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
            while (root != root[root]).any():
                root = root[root]
    return root
