"""Helpers for order-independent comparison of results, against each other or a DuckDB reference."""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.catalog import Job
from aerolake.sources.tables import TABLE_SCHEMAS, table_path


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL from its sibling ``*_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = _to_row_counter(actual)
    expected_counts = _to_row_counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_pairing_order)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
    for got, want in zip(unexpected, missing):
        assert all(map(_is_close, got, want)), f"unexpected: {got}\nmissing: {want}"


def breadth_first_search(
    edges: Iterable[tuple], sources: Mapping[Hashable, str]
) -> dict[Hashable, tuple[int, str]]:
    """Return ``(hops, source label)`` for each node reachable from ``sources``, which maps start nodes to labels."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    visited = {node: (0, sources[node]) for node in sorted(sources, key=sources.get)}
    queue = deque(visited)
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in visited:
                visited[neighbor] = (visited[node][0] + 1, visited[node][1])
                queue.append(neighbor)
    return visited


def _to_row_counter(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(
                [_comparable(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _comparable(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if isinstance(value, dict):
        return _comparable(list(value.values()))
    return tuple(map(_comparable, value)) if isinstance(value, list) else value


def _pairing_order(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _is_close(got: object, want: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(want, float)
    return (
        math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else got == want
    )
