"""Compare query results against DuckDB reference SQL run on the same dataset."""

import importlib
from pathlib import Path

import duckdb

from hitloom.sources.dataset import TABLE_SCHEMAS


def get_reference_sql(query):
    """Return the query's reference SQL from the corresponding ``_sql`` module, or None."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    conn = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return conn


def assert_matches_sql(result, sql, data_dir):
    """Assert that an Arrow table exactly matches the SQL result's column names, types and rows, ignoring row order."""
    conn = connect_duckdb(data_dir)
    conn.from_arrow(result).create("actual")
    conn.execute(f"CREATE TABLE expected AS {sql}")
    actual = conn.table("actual")
    expected = conn.table("expected")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    extra_rows = conn.sql(
        "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
    ).fetchall()
    missing_rows = conn.sql(
        "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows: {extra_rows}\nmissing rows: {missing_rows}"
