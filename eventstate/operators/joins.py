"""Joins that handle skewed keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from
a shuffle and nothing downstream relies on the partitioning. Joining rows to an aggregate on the same
key, the usual case here, meets neither condition, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.columns import row_hash, unique_column_name
from eventstate.operators.skew import SkewedGroups
from eventstate.settings import BROADCAST_ROWS
from eventstate.sources.scratch import Staged

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` of any size with few rows per key.

    Rows with a hot key are spread across several salt values, and only that key's lookup rows are
    replicated for each salt. ``df`` is sampled to detect hot keys; if it is expensive to compute,
    pass ``hot`` from a cheaper table with a similar key distribution.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(
            f"A salted join is one of {_ROW_PRESERVING_JOINS}, not {how!r}"
        )
    hot = SkewedGroups(df, join_keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(join_keys), how)
    # Keys that match in the join must be hot on both sides, even if their data types differ.
    common_key_schema = df.select(*join_keys).union(lookup.select(*join_keys)).schema
    num_salts = F.when(hot.is_hot_as(common_key_schema), hot.most_slices).otherwise(1)
    # The partition ID spreads exact duplicates and, unlike a random number, is stable on retry.
    salt = F.pmod(F.hash(row_hash(df), F.spark_partition_id()), num_salts)
    salt_col = unique_column_name("_salt", df, lookup)
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn(salt_col, salt)
        .join(replicated_lookup, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a ``lookup`` with few rows per key, broadcasting it if small and salting otherwise.

    Pass ``size`` if an upper bound on the lookup's row count is known; otherwise it is counted.
    Pass ``like`` to detect hot keys in a table that is cheaper to read than ``df``.
    """
    size = lookup.count() if size is None else size
    if size <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(
        df,
        lookup,
        join_keys,
        how,
        SkewedGroups(df if like is None else like, join_keys),
    )


def latest_per_key(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` for each key, including ties."""
    latest = Staged(df.groupBy(*key).agg(F.max(time_col).alias(time_col)))
    matching = lookup_join(df, latest.rows, [*key, time_col], "left_semi", latest.size)
    return matching.select(*df.columns)
