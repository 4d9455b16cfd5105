"""Checks for constraints that Parquet does not enforce. Each check returns its violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.model import TEXT, Table
from eventstate.operators.joins import lookup_join


class ConstraintError(ValueError):
    """A write was rejected because of the rows in ``violations``; no data was published."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError` if ``violations`` is not empty."""
    if violation_count := violations.count():
        raise ConstraintError(f"{message} ({violation_count} found)", violations)


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``columns`` is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def beyond_limits(table: Table) -> Column:
    """Return a predicate for rows with an integer or string length outside the table's limits."""
    checks = (
        ~_value_or_length(table, name).between(*limits)
        for name, limits in table.limits.items()
    )
    return F.coalesce(reduce(or_, checks, F.lit(False)), F.lit(False))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts in ``copies``. Nulls compare as equal."""
    return df.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")


def check_foreign_key(
    df: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key contains no nulls and has no match in ``parent``."""
    non_null_rows = df.filter(~any_null(key))
    return lookup_join(non_null_rows, parent.select(*key), key, "left_anti").select(
        *df.columns
    )


def check_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with nulls in required columns, listing those columns in ``null_columns``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in required_cols)
    )
    return df.filter(any_null(required_cols)).withColumn("null_columns", null_columns)


def check_domain(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per integer value or string length outside the table's limits."""

    def build_range_check(name: str, low: int, high: int) -> Column:
        measured = _value_or_length(table, name)
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("bad_value"),
            measured.cast("bigint").alias("measured"),
            measured.between(low, high).alias("fits"),
        )

    if not table.limits:
        raise ValueError(f"{table.name} declares no limits to check")
    checks = F.array(
        *(build_range_check(name, *limits) for name, limits in table.limits.items())
    )
    return df.select(F.inline(checks)).filter("NOT fits").drop("fits")


def require_keys_and_values(df: DataFrame, table: Table) -> None:
    """Raise :class:`ConstraintError` on duplicate keys or nulls in required columns.

    Both checks run in one pass. The error holds each violating key with the minimum of each value
    column, its row count (``copies``) and its count of rows missing a required value (``incomplete``).
    """
    key_stats = df.groupBy(*table.key).agg(
        *(F.min(name).alias(name) for name in table.values),
        F.count("*").alias("copies"),
        F.count_if(any_null(table.required)).alias("incomplete"),
    )
    violations = key_stats.filter("copies > 1 OR incomplete > 0")
    require_no_violations(
        violations, f"Rows for {table.name} repeat a key or lack a required value"
    )


def _value_or_length(table: Table, name: str) -> Column:
    return F.length(name) if table.types[name] == TEXT else F.col(name)
