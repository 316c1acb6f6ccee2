"""Shared test helpers."""

import importlib
import inspect
import math
from functools import cache
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa

AREAS = (
    "ingestion",
    "statements",
    "features",
    "prices",
    "datasets",
    "training",
    "scoring",
    "forecasts",
    "streams",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_module_queries(module: ModuleType) -> dict:
    """Return the public functions defined in a query module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def stated_queries() -> dict:
    """Return ``{name: (query function, SQL text)}`` for every query that has a SQL equivalent."""
    queries = {}
    for area in AREAS:
        sql_module = importlib.import_module(f"ledgercast.queries.{area}_sql")
        for name, query in get_module_queries(
            importlib.import_module(f"ledgercast.queries.{area}")
        ).items():
            if hasattr(sql_module, name.upper()):
                queries[name] = query, getattr(sql_module, name.upper())
    return queries


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_doubles = isinstance(value, float) and isinstance(
                expected_value, float
            )
            matches = (
                math.isclose(value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
                if both_doubles
                else value == expected_value
            )
            assert (
                matches
            ), f"{name} is {value!r}, expected {expected_value!r}, in {actual.slice(i, 1).to_pylist()[0]}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort by all columns, with floating-point columns as the last sort keys."""
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
