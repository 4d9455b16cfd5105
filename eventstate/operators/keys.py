"""Filter a large table to a set of keys, choosing the strategy by the number of keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched, chain
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from eventstate.operators.ordered import SlicedWindow
from eventstate.settings import BROADCAST_ROWS, PUSHDOWN_KEYS
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import file_count, create_dataframe

# Parquet skips pages per value for IN lists up to this size, but only by min/max for longer lists.
_MAX_IN_LIST_SIZE = 10

_MAX_GAPS = 32
_KEY_RANGE = (-(2**63), 2**63 - 1)

# Each Bloom filter block has eight 64-bit words. With this many keys per block, the false positive
# rate is about 1 in 30.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 64


@dataclass(frozen=True)
class KeySet:
    """Keys, possibly with duplicates, and an upper bound ``size`` on their row count."""

    keys: DataFrame
    size: int
    # Set when keys are expected to be spread across their range, so range pruning would skip nothing.
    scattered: bool = False

    @classmethod
    def counted(cls, keys: DataFrame) -> KeySet:
        """Build a key set by counting keys that are cheap to re-read, such as a stored queue."""
        return cls(keys, keys.count())

    @classmethod
    @contextmanager
    def staged(cls, keys: DataFrame) -> Iterator[KeySet]:
        """Deduplicate computed keys and stage them for the duration of the context."""
        with Staged(keys.distinct()) as staged:
            yield cls(staged.rows, staged.size)

    def restrict(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return ``aggregate(df)`` for these keys only. ``aggregate`` should leave few rows per key.

        Non-matching rows are dropped before any shuffle: by predicate pushdown for a few keys, by
        a broadcast join for a moderate number, or by a broadcast Bloom filter for many more. If the
        keys cannot be broadcast, the exact join runs last, because joining first would shuffle as
        much as the aggregation does and would send a hot key to a single task.

        Regardless of the key count, a few ranges covering the keys are pushed down to the scan, so
        only nearby files and pages are read from a table clustered by key.
        """
        if self._scan_filter is not None:
            return aggregate(df.filter(self._scan_filter))
        if not self.scattered and file_count(df) > 1:
            df = df.filter(self._covering_ranges)
        broadcast_limit = BROADCAST_ROWS.get(df.sparkSession)
        if self.size <= broadcast_limit:
            return aggregate(
                df.join(F.broadcast(self.keys), self.keys.columns, "left_semi")
            )
        num_blocks = ceil(self.size / _KEYS_PER_BLOCK)
        candidates = (
            self._likely_matches(df, num_blocks)
            if num_blocks <= broadcast_limit
            else df
        )
        return aggregate(candidates).join(
            self.keys.distinct(), self.keys.columns, "left_semi"
        )

    @cached_property
    def _scan_filter(self) -> Column | None:
        if self.size == 0:
            return F.lit(False)
        field, *other_fields = self.keys.schema
        supports_pushdown = not other_fields and isinstance(
            field.dataType, IntegralType | StringType
        )
        if not supports_pushdown or self.size > PUSHDOWN_KEYS.get(
            self.keys.sparkSession
        ):
            return None
        values = [row[0] for row in self.keys.collect()]
        in_filters = (
            F.col(field.name).isin(*batch)
            for batch in batched(values, _MAX_IN_LIST_SIZE)
        )
        return reduce(or_, in_filters, F.lit(False))

    @cached_property
    def _covering_ranges(self) -> Column:
        """A range predicate covering the first key column, if integral, minus its widest gaps."""
        field = self.keys.schema[0]
        if not isinstance(field.dataType, IntegralType):
            return F.lit(True)
        # Add the bigint limits as sentinels so the ranges below and above all keys count as gaps.
        sentinels = create_dataframe(
            self.keys.sparkSession, zip(_KEY_RANGE), "key bigint"
        )
        keys = sentinels.union(self.keys.select(field.name).dropna())
        if self.size <= BROADCAST_ROWS.get(keys.sparkSession):
            adjacent_keys = keys.coalesce(1).withColumn(
                "last", F.lag("key").over(Window.orderBy("key"))
            )
        else:
            window = SlicedWindow(keys, [], ["key"], self.size)
            adjacent_keys = window.lag(keys.distinct(), {"last": F.col("key")})
        gap_width = F.expr("CAST(key AS DECIMAL(20)) - last")
        gaps = (
            adjacent_keys.filter(gap_width > 1)
            .orderBy(gap_width.desc())
            .select("last", "key")
            .take(_MAX_GAPS)
        )
        bounds = [_KEY_RANGE[0], *chain.from_iterable(sorted(gaps)), _KEY_RANGE[1]]
        ranges = (
            f"`{field.name}` BETWEEN {low}L AND {high}L"
            for low, high in batched(bounds, 2)
        )
        return F.expr(" OR ".join(ranges))

    def _likely_matches(self, df: DataFrame, num_blocks: int) -> DataFrame:
        """Apply a Bloom filter of ``num_blocks`` blocks, keeping all matches and a few false positives.

        A key's hashes select one block and one bit in each of that block's words.
        """
        key_cols = [
            F.col(field.name).try_cast(field.dataType) for field in self.keys.schema
        ]
        block = F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks))
        one = F.lit(1).cast("bigint")
        bit_masks = {
            f"_word_{word}": F.call_function(
                "shiftleft", one, F.hash(F.lit(word), *key_cols)
            )
            for word in range(_WORDS_PER_BLOCK)
        }
        bloom_filter = self.keys.groupBy(block.alias("_block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
        )
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
        )
        return df.join(
            F.broadcast(bloom_filter),
            (block == F.col("_block")) & all_bits_set,
            "left_semi",
        )
