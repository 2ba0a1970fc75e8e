"""Helpers for building small inputs and comparing results."""

import csv
import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthline.schema import TABLE_SCHEMAS
from hearthline.sources.geography import STANDARD_STATES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def month(year: int, month_number: int = 1) -> dt.date:
    """Return the first day of a month. Month numbers above 12 roll over into later years."""
    return dt.date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def make_input_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(data_dir: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Write the standard geography and the given tables as Parquet and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in ({"state_divisions": STANDARD_STATES} | tables).items():
        table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_input(data_dir: str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_sql(data_dir: str, sql: str, **views: pd.DataFrame | pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any additional views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        for name, view in views.items():
            connection.register(name, view)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the records in a CSV output directory, in part file and line order."""
    records = []
    for part_path in sorted(csv_dir.glob("part-*.csv")):
        with part_path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def assert_same_rows(
    actual: DataFrame | pa.Table | pd.DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables are equal, ignoring row order.

    Floating-point and vector columns are compared within ``tolerance``. Nulls and all other
    columns must match exactly.
    """
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if actual.num_rows == 0:
        return
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    vector_cols = [
        field.name for field in actual.schema if pa.types.is_list(field.type)
    ]
    exact_cols = [
        name for name in actual.column_names if name not in float_cols + vector_cols
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        assert [(left, right) for left, right in pairs if left != right][:5] == [], name
    for name in float_cols + vector_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values, expected_values = (
            np.array(table[name].to_pylist(), float) for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=name
        )


def _as_arrow(table: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table
