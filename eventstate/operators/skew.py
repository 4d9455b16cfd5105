"""Skew detection: find groups too large for one task and compute range boundaries to split them.

Sampling only affects how work is distributed. Operators return the same results regardless of which
rows are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from eventstate.operators.search import SortedRows, to_lossless_json
from eventstate.settings import MIN_SLICE_ROWS, get_shuffle_partitions
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import estimated_rows

# Several slices per shuffle partition reduce the imbalance caused by hash partitioning.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 24
MAX_SLICES = 16_384
# Oversampling factor for tables whose row count is only an estimate.
OVERSAMPLING = 8


@dataclass(frozen=True)
class Sample:
    """A bounded sample of a table, with about ``SAMPLES_PER_SLICE`` rows per slice."""

    rows: DataFrame
    slices: int

    @classmethod
    def of(cls, df: DataFrame, size: int | None = None) -> Sample:
        spark = df.sparkSession
        size = df.count() if size is None else size
        target_slices = get_shuffle_partitions(spark) * SLICES_PER_PARTITION
        num_slices = min(target_slices, size // MIN_SLICE_ROWS.get(spark), MAX_SLICES)
        return cls(
            df.sample(min(1.0, num_slices * SAMPLES_PER_SLICE / max(size, 1)), seed=0),
            num_slices,
        )

    @classmethod
    @contextmanager
    def staged(cls, df: DataFrame, size: int | None = None) -> Iterator[Sample]:
        """Materialize a sample for reuse across several groupings within the ``with`` block.

        If ``size`` is omitted, skip the count: oversample, estimate the row count from that sample,
        then downsample. The table is rescanned only if the initial sample is too small.
        """
        if size is None:
            estimated_size = max(estimated_rows(df), 1)
            target_rows = max(cls.of(df, estimated_size).slices, 1) * SAMPLES_PER_SLICE
            fraction = min(1.0, OVERSAMPLING * target_rows / estimated_size)
            with Staged(df.sample(fraction, seed=0).hint("rebalance")) as oversample:
                num_slices = cls.of(df, round(oversample.size / fraction)).slices
                min_rows = max(num_slices, 1) * SAMPLES_PER_SLICE
                if oversample.size >= min_rows or fraction == 1:
                    yield cls(
                        oversample.rows.sample(
                            min_rows / max(oversample.size, min_rows), seed=0
                        ),
                        num_slices,
                    )
                    return
        sample = cls.of(df, size)
        with Staged(sample.rows.hint("rebalance")) as staged:
            yield cls(staged.rows, sample.slices)


class SkewedGroups:
    """The hot groups in ``data`` (two or more slices) and their range boundaries on ``order_cols``.

    A slice is an equal share of the rows, sized at a fraction of a shuffle partition. Groups are
    identified by a hash of their key, so nulls need no special handling; a collision only causes a
    small group to be split too. Pass ``size`` if the row count is known, to avoid a count.
    """

    def __init__(
        self,
        data: DataFrame | Sample,
        group_cols: Sequence[str],
        order_cols: Sequence[str] = (),
        size: int | None = None,
    ):
        sample = data if isinstance(data, Sample) else Sample.of(data, size)
        self._hash = F.xxhash64(F.lit(0), *group_cols)
        self._fields = sample.rows.select(*group_cols).schema.fields
        self._hashes: list[int] = []
        self.most_slices = 1

        # Unlike the hash filter, a filter on a leading integer column allows Parquet page skipping.
        is_integer = group_cols and isinstance(self._fields[0].dataType, IntegralType)
        self._leading = group_cols[0] if is_integer else None
        self._leading_values: set[int] = set()

        sort_keys = sample.rows.select(self._hash.alias("_group"), *order_cols)
        bounds = []
        sampled_rows = (
            self._in_order(sample.rows, order_cols) if sample.slices > 1 else []
        )
        for group_hash, group_rows in groupby(sampled_rows, key=itemgetter(0)):
            _, leading_values, json_rows = zip(*group_rows, strict=True)
            num_slices = len(json_rows) // SAMPLES_PER_SLICE
            if num_slices > 1:
                self._hashes.append(group_hash)
                self._leading_values |= set(leading_values) - {None}
                self.most_slices = max(self.most_slices, num_slices)
                bounds += [
                    json_rows[len(json_rows) * i // num_slices]
                    for i in range(1, num_slices)
                ]
        # With a single hot group, the boundaries do not need the group hash.
        self._cuts = SortedRows(
            bounds, sort_keys.schema[1 if len(self._hashes) == 1 else 0 :]
        )

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot group."""
        if self._leading is None:
            return self._hash.isin(self._hashes)
        leading_col = F.col(self._leading)
        may_be_hot = (
            leading_col.isin(sorted(self._leading_values)) | leading_col.isNull()
        )
        return may_be_hot & self._hash.isin(self._hashes)

    def is_hot_as(self, comparison_schema: StructType) -> Column:
        """Like :meth:`is_hot`, but consistent for keys that are equal in ``comparison_schema``."""
        cast_keys = (
            F.col(field.name)
            .cast(comparison_schema[field.name].dataType)
            .try_cast(field.dataType)
            for field in self._fields
        )
        return F.xxhash64(F.lit(0), *cast_keys).isin(self._hashes)

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice ID that increases with the sort key in hot groups and is null elsewhere."""
        hashed_df = df.withColumn("_group", self._hash)
        sliced_df = self._cuts.count_below(
            hashed_df, self._cuts.schema.names, name, only=self.is_hot()
        )
        return sliced_df.drop("_group")

    def _in_order(self, sample_df: DataFrame, order_cols: Sequence[str]) -> list[Row]:
        """Collect each sampled row's group hash, leading key value and JSON sort key, in order."""
        sort_cols = ["_group", *order_cols]
        partitioned_df = sample_df.withColumn("_group", self._hash).repartition(
            "_group"
        )
        serialized_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
            "_group", self._leading or F.lit(None), to_lossless_json(sort_cols)
        )
        return sorted(serialized_df.collect(), key=itemgetter(0))
