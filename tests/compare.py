"""Assertions that compare a DataFrame with another DataFrame or a DuckDB query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelcast.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    try:
        assert_same_tables(df.toArrow(), run_sql(sql, data_dir))
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order can vary."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value) -> str:
    if isinstance(value, (tuple, list)):
        return ",".join(map(_sort_key, value))
    return f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
