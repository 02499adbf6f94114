"""Helpers for comparing Spark results with expected rows computed by DuckDB or plain Python."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from operator import itemgetter

import duckdb
from pyspark.sql import DataFrame

from pennyloom import schemas

# JSON string columns, which are compared by parsed value.
JSON_COLUMNS = ("subtransactions", "result")


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a snapshot folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
        )
    return connection


def replace_ledger(connection: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Replace the ``ledger`` view with the result of ``sql``."""
    connection.execute(f"CREATE OR REPLACE TABLE changed_ledger AS {sql}")
    connection.execute("CREATE OR REPLACE VIEW ledger AS FROM changed_ledger")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key``, which must be unique, to one column's value or a tuple of several."""
    rows = collect_rows(df)
    values_by_key = {row[key]: itemgetter(*columns)(row) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def normalize_value(name: str, value: object) -> object:
    if name in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _normalize_and_sort(rows: Iterable[Mapping]) -> list[dict]:
    normalized = [
        {name: normalize_value(name, row[name]) for name in sorted(row)} for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: [
            (v is None, str(v)) for v in row.values() if not isinstance(v, float)
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row.keys() == expected_row.keys(), row.keys() ^ expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_scalable_plans(*plans: str) -> None:
    """Assert that no plan has a single-partition shuffle, Cartesian product, nested loop join or Python UDF."""
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        "".join(plans),
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same column names, column order, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows, "the input gives the statement nothing to return"
    schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert schema == expected_schema, [
        pair
        for pair in zip(schema, expected_schema, strict=False)
        if pair[0] != pair[1]
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
