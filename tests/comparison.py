"""Helpers for comparing Spark results with DuckDB or pandas results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quoteloom.plans.statements import build_statement
from quoteloom.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB and return the result."""
    with connect(data_dir) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    sort_keys = pa.table({str(i): columns[name] for i, name in enumerate(sort_columns)})
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    rtol: float = 1e-9,
    atol: float = 1e-12,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Null and NaN are distinct."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), err_msg=f"nulls of {name}"
        )
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        if left.dtype.kind == "f":
            np.testing.assert_allclose(left, right, rtol=rtol, atol=atol, err_msg=name)
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def assert_rows(
    actual: pa.Table, expected: Iterable[Sequence], **tolerances: float
) -> None:
    """Like ``assert_same_rows``, but with the expected rows given as tuples of Python values."""
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), **tolerances)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted rows, with dates and UTC timestamps as strings, to compare with literals."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    records = _normalize_table(table.select(columns) if columns else table).to_pylist()
    return [
        tuple(
            str(value) if isinstance(value, dt.date) else value
            for value in record.values()
        )
        for record in records
    ]


def parquet_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under a directory to its modification time."""
    files = (path for path in directory.rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}
