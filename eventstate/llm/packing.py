"""Bin packing of pieces into fixed-length sequences, with a lower bound on the sequence count.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
partition that meets its lower bound, computed from dual-feasible functions, is provably optimal.
The remaining partitions are paired up and repacked for as long as that saves sequences.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.workers import lengths_to_offsets, ship_library
from eventstate.operators.joins import lookup_join
from eventstate.operators.ordered import assign_identity
from eventstate.sources.scratch import Staged

log = logging.getLogger(__name__)

ADDED_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
]
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} long" for name in ["item", "length", *ADDED_COLUMNS]
)
_ROUNDING_STEPS = range(1, 21)


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    partition_rows: int = 100_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack rows into sequences of ``capacity``, assigning each a ``sequence_id`` and ``offset``.

    Pieces are contiguous from offset 0. Each row also gets its ``partition``, that partition's
    sequence count (``partition_sequences``) and a lower bound on the count (``partition_bound``);
    these are null for a piece that fills a whole sequence. All added columns are null if ``length``
    is null, below 1 or above ``capacity``. Duplicate rows are placed separately, and the order of
    equal-length pieces is nondeterministic.
    """
    ship_library(pieces.sparkSession)
    item_col = unique_column_name("_item", pieces)
    # Materialise the generated ids so they stay stable across task retries.
    staged = Staged(
        pieces.drop(*ADDED_COLUMNS).withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    short_pieces = staged.rows.where(F.col("length").between(1, capacity - 1))
    partition = F.pmod(
        F.xxhash64(item_col), F.lit(short_pieces.count() // partition_rows + 1)
    )
    partitioned = short_pieces.select(
        F.col(item_col).alias("item"), "length", partition.alias("partition")
    )

    def pack_partition(items: pd.DataFrame) -> pd.DataFrame:
        return _with_packing_stats(best_fit_decreasing(items, capacity), capacity)

    packed = Staged(
        partitioned.groupBy("partition").applyInPandas(
            pack_partition, _PLACEMENT_SCHEMA
        )
    )
    for seed in range(max_repack_rounds):
        count_before = _count_sequences(packed)
        packed = _repack_partition_pairs(packed, capacity, seed)
        num_saved = count_before - _count_sequences(packed)
        log.info("An exchange saved %d of %d sequences", num_saved, count_before)
        if not num_saved:
            break

    placements = packed.rows.drop("length").withColumnRenamed("item", item_col)
    is_full = F.col("length") == capacity
    full_piece_overrides = {
        "sequence_id": F.when(is_full, F.col(item_col)).otherwise(F.col("sequence_id")),
        "offset": F.when(is_full, 0).otherwise(F.col("offset")),
    }
    return (
        staged.rows.join(placements, item_col, "left")
        .withColumns(full_piece_overrides)
        .drop(item_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with concatenated ``ids`` and piece start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    grouped = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign each item, longest first, to the fullest sequence that can hold it.

    Each sequence takes the id of its first item.
    """
    items = items.sort_values(["length", "item"], ascending=[False, True])
    free_sizes: list[int] = []
    sequences_by_free_size: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets = [], []
    for item, length in zip(
        items["item"].tolist(), items["length"].tolist(), strict=True
    ):
        free_size, sequence_id = capacity, item
        if (idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[idx]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[idx]
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_size)
        if not sequences_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        sequences_by_free_size[free_size - length].append(sequence_id)
    return items.assign(
        sequence_id=np.array(sequence_ids, np.int64), offset=np.array(offsets, np.int64)
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the sequences needed for ``lengths`` (Fekete and Schepers, 2001).

    A dual-feasible function maps lengths to weights such that items that fit together still do, so
    the total weight bounds the sequence count. This tries the raw lengths and lengths rounded down
    to several step counts, each with every threshold: items below the threshold have zero weight,
    and items that leave less free space than the threshold count as a full sequence.
    """
    sizes, counts = np.unique(np.asarray(lengths, np.int64), return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_large = counts.sum() - lengths_to_offsets(counts)[end]

    def compute_bound(weights: np.ndarray, full_weight: int) -> int:
        prefix_sums = lengths_to_offsets(weights * counts)
        return int(
            (
                num_large
                + (prefix_sums[end] - prefix_sums[start] + full_weight - 1)
                // full_weight
            ).max()
        )

    def round_sizes(steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        return np.where(remainder == 0, sizes * steps, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(n), capacity * n) for n in _ROUNDING_STEPS),
    )


def _repack_partition_pairs(packed: Staged, capacity: int, seed: int) -> Staged:
    """Pair up the partitions that exceed their lower bound, and repack each pair together."""
    exceeds_bound = F.col("partition_sequences") > F.col("partition_bound")
    candidates = packed.rows.where(exceeds_bound)
    hashed = candidates.select(
        "partition", F.xxhash64("partition", F.lit(seed)).alias("lot")
    )

    def repack(items: pd.DataFrame) -> pd.DataFrame:
        return _repack_pool(items, capacity)

    with Staged(hashed.distinct()) as partitions:
        if partitions.size < 2:
            return packed
        numbered = assign_identity(
            partitions.rows, ["lot", "partition"], "number", 0, partitions.size
        )
        pairs = numbered.selectExpr("partition", "number DIV 2 AS pair")
        grouped = lookup_join(
            candidates, pairs, ["partition"], size=partitions.size
        ).groupBy("pair")
        with packed:
            optimal = packed.rows.where(~exceeds_bound)
            return Staged(
                optimal.unionByName(grouped.applyInPandas(repack, _PLACEMENT_SCHEMA))
            )


def _repack_pool(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pick the best of the current packing, a repack of non-full sequences, and a full repack."""
    is_full = items.groupby("sequence_id")["length"].transform("sum") == capacity
    partial_repack = pd.concat(
        [items[is_full], best_fit_decreasing(items[~is_full], capacity)]
    )
    candidates = [items, partial_repack, best_fit_decreasing(items, capacity)]
    best = min(candidates, key=lambda candidate: candidate["sequence_id"].nunique())
    partitions = np.unique(items["partition"])
    partition_idx = np.unique(best["sequence_id"], return_inverse=True)[1] % len(
        partitions
    )
    groups = (
        best.drop(columns="pair")
        .assign(partition=partitions[partition_idx])
        .groupby("partition")
    )
    return pd.concat(_with_packing_stats(group, capacity) for _, group in groups)


def _with_packing_stats(items: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return items.assign(
        partition_sequences=items["sequence_id"].nunique(),
        partition_bound=lower_bound(items["length"].to_numpy(), capacity),
    )


def _count_sequences(packed: Staged) -> int:
    return packed.rows.where(F.col("offset") == 0).count()
