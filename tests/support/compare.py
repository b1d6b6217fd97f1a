"""Helpers for comparing tables regardless of row order."""

from itertools import zip_longest
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbside.schemas import TABLES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_column(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    if pa.types.is_list(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.string())
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _canonicalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        list(map(_normalize_column, table.columns)), names=table.column_names
    )
    while any(pa.types.is_struct(data_type) for data_type in table.schema.types):
        table = table.flatten()
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        non_float_columns + rounded_columns,
        names=[str(index) for index in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, comparing floats with a tolerance."""
    actual, expected = _canonicalize_table(actual), _canonicalize_table(expected)
    field_pairs = zip_longest(
        *(
            [(field.name, field.type) for field in table.schema]
            for table in (actual, expected)
        )
    )
    schema_mismatches = [
        (actual_field, expected_field)
        for actual_field, expected_field in field_pairs
        if actual_field != expected_field
    ]
    assert not schema_mismatches, schema_mismatches
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-8,
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        if len(mismatch_indices):
            actual_rows, expected_rows = (
                table.take(mismatch_indices[:2]).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{len(mismatch_indices)} rows differ in {name}:\n  got    {actual_rows}\n  wanted {expected_rows}"
            )


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls last), with timestamps in UTC and floats rounded to nine decimal places."""
    table = (df.select(*columns) if columns else df).toArrow()
    arrays = [
        pc.round(column, 9) if pa.types.is_floating(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in arrays])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def as_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in as_tuples(df, column)]


def as_mapping(df: DataFrame, key_column: str, value_column: str) -> dict:
    pairs = as_tuples(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs), f"{key_column} repeats"
    return dict(pairs)


def get_single_row(df: DataFrame) -> dict:
    (row,) = as_tuples(df)
    return dict(zip(df.columns, row))
