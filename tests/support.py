"""Helpers for building test data and comparing results."""

import math
import os
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millwright.columns import CSV_HEADERS, READING_COLUMNS
from millwright.session import create_small_dataframe
from millwright.sources.tables import SCHEMAS

HEADER_LINE = ",".join(CSV_HEADERS.values())


def data_dir(name: str) -> str:
    """Return the path of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_reading(row_id: int, **overrides) -> dict:
    """Build a valid typed reading, then apply ``overrides``."""
    values = (row_id, f"M{row_id}", "M", 298.5, 308.5, 1500, 40.0, 10, 0, 0, 0, 0, 0, 0)
    return dict(zip(READING_COLUMNS, values)) | overrides


def make_raw_line(row_id: int, **overrides) -> dict:
    """Build a valid ``raw_readings`` row, then apply ``overrides``."""
    raw_fields = {name: str(value) for name, value in make_reading(row_id).items()}
    return {
        "delivery_id": 1,
        "line_no": row_id,
        "exported_at": make_timestamp(1),
        **raw_fields,
        **overrides,
    }


def make_csv_record(row_id: int, **overrides) -> str:
    """Build a CSV record from a valid reading with ``overrides`` applied."""
    return ",".join(map(str, make_reading(row_id, **overrides).values()))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with null."""
    columns = create_small_dataframe(spark, [], SCHEMAS[name]).columns
    return create_small_dataframe(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def write_tables(output_dir, **tables: list[dict]) -> str:
    """Write each table to Parquet with its standard schema and return the output directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the standard tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = os.path.join(input_dir, f"{name}.parquet")
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, input_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, ignoring row order."""
    columns, expected = run_sql(sql, input_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, tolerance)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two lists contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list[str]:
    non_float_parts = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_parts + [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-10
        )
    return actual == expected
