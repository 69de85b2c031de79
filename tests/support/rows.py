"""Helpers for building small test inputs and comparing results."""

import datetime
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duebook.layout import RECORD_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}

_DEFAULT_RECORD = {
    "source_file": "east/day1.csv",
    "feed_region": "East",
    "feed_day": 1,
    "received_at": "2024-01-01T12:00Z",
    "customer_id": "1",
    "policy_id": "P",
    "premium_amt": "100",
    "next_premium_dt": "2024-01-01",
    "country": "USA",
    "region": "East",
    "state_or_province": "State",
    "city": "City",
    "postal_code": "01234",
}


def _cast_value(value, dtype):
    if not isinstance(value, str) or dtype == "string":
        return value
    if dtype == "date":
        return datetime.date.fromisoformat(value)
    return (
        datetime.datetime.fromisoformat(value)
        if dtype == "timestamp"
        else Decimal(value)
    )


def arrow_table(rows, column_types):
    """Build an Arrow table from dicts; dates, timestamps and decimals may be given as strings."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    typed_rows = [
        {
            name: _cast_value(row.get(name), dtype)
            for name, dtype in column_types.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def records(spark, *overrides):
    """Build a DataFrame with one master record per dict of overrides, with sequential IDs."""
    return spark.createDataFrame(arrow_table(record_dicts(overrides), RECORD_TYPES))


def record_dicts(overrides):
    """Return the rows of ``records`` as dicts, applying each override to the default record."""
    return [
        {**_DEFAULT_RECORD, "record_id": n, **override}
        for n, override in enumerate(overrides, 1)
    ]


def read_rows(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_files(base_dir, files):
    """Write text or bytes to paths relative to ``base_dir``, and return the directory path."""
    Path(base_dir).mkdir(parents=True, exist_ok=True)
    for relative_path, content in files.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_rows(connection, statement):
    """Run a DuckDB statement and return its rows as dicts."""
    result = connection.execute(statement)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the selected columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or "*"))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual_df, expected, ordered=False):
    """Assert that a DataFrame has the same rows and column order as the expected dicts."""
    actual = collect_dicts(actual_df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if expected:
        assert actual_df.columns == list(
            expected[0]
        ), f"{actual_df.columns} != {list(expected[0])}"
    if not ordered:
        sort_columns = [name for name, dtype in actual_df.dtypes if dtype != "double"]

        def sort_key(row):
            return [(row[name] is not None, row[name]) for name in sort_columns]

        actual, expected = (sorted(rows, key=sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        pairs = {
            name: (actual_row[name], value) for name, value in expected_row.items()
        }
        mismatches = {
            name: pair for name, pair in pairs.items() if _values_differ(*pair)
        }
        assert not mismatches, f"found and expected {mismatches} in {expected_row}"


def _values_differ(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return not math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual != expected
