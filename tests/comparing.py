"""Test helpers for order-insensitive row comparison and query plan inspection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as Rows


def in_order(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    assert in_order(actual) == in_order(expected)


def column_values(df: DataFrame, column: str = "entity_id") -> list:
    return [row[0] for row in in_order(df.select(column))]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``sql``.

    Doubles are compared with a tolerance, since summation order affects rounding.
    """
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        if not actual[field.name].equals(expected[field.name]):
            values = expected[field.name].to_pylist()
            expected_values = (
                pytest.approx(values, rel=1e-12)
                if field.type == pa.float64()
                else values
            )
            assert actual[field.name].to_pylist() == expected_values, field.name


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as untruncated text."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def scans_of(path: str) -> Iterator[list[str]]:
    """Record the triggering action for each scan of a Parquet path within the ``with`` block."""
    scans = []

    def patch_action(target_class: type, action_name: str):
        action = getattr(target_class, action_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in (leaves.apply(i) for i in range(leaves.size())):
                is_file_scan = leaf.nodeName() == "LogicalRelation"
                if (
                    is_file_scan
                    and path in leaf.relation().location().rootPaths().toString()
                ):
                    scans.append(action_name)
            return action(self, *args, **kwargs)

        return patch.object(target_class, action_name, wrapper)

    with patch_action(Rows, "collect"), patch_action(Rows, "count"), patch_action(
        DataFrameWriter, "parquet"
    ):
        yield scans
