"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some tens of bytes for each byte of text, so a task handles this much text at a time.
SLICE_BYTES = 2**20

# An odd multiplier with well spread bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts, each of at most ``limit`` bytes beyond its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    bounds = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds) if stop > start)


def strings(texts: pa.Array) -> np.ndarray:
    """The values as Python objects."""
    return texts.to_numpy(zero_copy_only=False)


def flags(conditions: pa.Array) -> np.ndarray:
    """Arrow booleans as NumPy booleans."""
    return conditions.to_numpy(zero_copy_only=False)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings(texts.cast(pa.binary()))),
        np.uint64,
        len(texts),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto values that look random (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when they lie end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; that of an empty run is 0."""
    totals = np.zeros(len(counts), np.result_type(values, np.int64))
    totals[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0], dtype=totals.dtype
    )
    return totals


def window_hashes(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``width`` successive elements within a run, and the number of such windows in each run."""
    windows = np.maximum(counts - width + 1, 0)
    combined = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for step in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[step : step + len(combined)]
    return mix64(combined[ranges(counts_to_offsets(counts)[:-1], windows)]), windows


def unique_per_segment(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each run, how often each occurs there, and how many each run has."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    firsts = np.flatnonzero(is_first)
    return (
        values[firsts[:-1]],
        np.diff(firsts),
        np.diff(np.searchsorted(firsts, offsets)),
    )


def find_sorted_matches(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join by equality: the places in ``wanted`` and in the sorted array ``ordered`` of every match."""
    first = np.searchsorted(ordered, wanted)
    counts = np.searchsorted(ordered, wanted, "right") - first
    return counts_to_segment_ids(counts), ranges(first, counts)


def crosstab(
    rows: np.ndarray,
    columns: np.ndarray,
    shape: tuple[int, int],
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """How often each (row, column) occurs, or the total of its ``weights``."""
    return np.bincount(rows * shape[1] + columns, weights, shape[0] * shape[1]).reshape(
        shape
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts as numbers, and how many each text has."""
    points = np.frombuffer("".join(strings(texts)).encode("utf-32-le"), np.uint32)
    return points.astype(np.intp), pc.utf8_length(texts).to_numpy()


def map_characters(points: np.ndarray, rule: Callable[[str], int]) -> np.ndarray:
    """Apply ``rule`` to code points, calling it once for each distinct character."""
    table = np.zeros(points.max(initial=0) + 1, np.uint32)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [rule(chr(point)) for point in present.tolist()]
    return table.take(points)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Runs of ``values`` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as an Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
