"""Approximate nearest neighbour search by inner product over a sharded HNSW index.

Each shard has its own HNSW graph, and the per-shard results are merged into a global top k.

Input rows need a ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if
its id is null, or its vector is null, empty, zero or has a null or non-finite component. Duplicate
rows are removed. A query is compared only with vectors of the same dimension.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from eventstate.llm.hnsw import BATCH_SIZE, HnswGraph
from eventstate.llm.workers import lengths_to_offsets, ship_library
from eventstate.sources.scratch import Staged

_NODE_SCHEMA = (
    "dims int, shard int, node int, vec_ids array<long>, vector array<double>"
)
_HIT_SCHEMA = "query_id long, vec_ids array<long>, score double"
# Use several tasks per group to reduce skew from groups hashing to the same partition.
_TASKS_PER_GROUP = 4

SearchFn = Callable[[HnswGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index, stored as a table that can be saved and reloaded.

    There is one row per distinct ``vector`` in each shard. ``vec_ids`` lists the ids that share the
    vector, and ``neighbours`` holds its adjacency lists for all of its layers in one flat array.
    """

    nodes: DataFrame
    shards: int
    degree: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 16_384,
        degree: int = 16,
        beam_width: int = 96,
    ) -> VectorIndex:
        """Index all valid vectors, hash-partitioned into shards of about ``shard_rows`` rows."""
        if degree < 2:
            raise ValueError(f"A graph needs a degree of at least 2, not {degree}")
        ship_library(vectors.sparkSession)
        num_shards = vectors.count() // shard_rows + 1

        def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return _build_shard_index(key, table, degree, beam_width)

        sharded = _spread(
            _prepare_vectors(vectors, "shard", num_shards), num_shards, "dims", "shard"
        )
        nodes = Staged(
            sharded.applyInArrow(build_shard, f"{_NODE_SCHEMA}, neighbours array<int>")
        )
        return cls(nodes.rows, num_shards, degree)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 200,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query's
        own id is excluded; if fewer than ``k`` other vectors exist, all are returned. Ties are
        broken by the smaller id. Scores are exact, in double precision. A larger ``beam_width``
        improves recall. Each task holds one shard and about ``block_rows`` queries.
        """
        beam_width = max(beam_width, k + 1)
        return self._nearest(
            queries, k, block_rows, lambda graph, batch: graph.search(batch, beam_width)
        )

    def search_exactly(
        self, queries: DataFrame, k: int, block_rows: int = 16_384
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search`, as ground truth for :func:`recall`."""

        def score_all(
            graph: HnswGraph, batch: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            scores = batch @ graph.vectors.T
            nodes = np.argsort(-scores, axis=1)
            return nodes, np.take_along_axis(scores, nodes, axis=1)

        return self._nearest(queries, k, block_rows, score_all)

    def _nearest(
        self, queries: DataFrame, k: int, block_rows: int, search_fn: SearchFn
    ) -> DataFrame:
        num_blocks = queries.count() // block_rows + 1
        degree = self.degree

        def search_group(nodes: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_shard(nodes, query_table, degree, k, search_fn)

        # Keep k + 1 ids per vector: one may be the query's own, and later ids lose the tie-break.
        nodes = self.nodes.withColumn("vec_ids", F.slice("vec_ids", 1, k + 1))
        shard_queries = _prepare_vectors(queries, "block", num_blocks).withColumn(
            "shard", _explode_range(self.shards)
        )
        left, right = (
            _spread(side, num_blocks * self.shards, "dims", "shard", "block")
            for side in (
                nodes.withColumn("block", _explode_range(num_blocks)),
                shard_queries,
            )
        )
        hits = left.cogroup(right).applyInArrow(search_group, _HIT_SCHEMA)
        candidates = hits.withColumn("vec_id", F.explode("vec_ids")).filter(
            "vec_id != query_id"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(approximate.selectExpr(*join_keys, "1 AS hit"), join_keys, "left")
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _prepare_vectors(
    vectors: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) vector"
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('inf'))"
    )
    bucket = F.pmod(F.hash("vec_id", "vector"), F.lit(num_buckets))
    return valid.distinct().withColumns({"dims": F.size("vector"), bucket_col: bucket})


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _spread(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so Spark won't coalesce small partitions."""
    return df.repartition(num_groups * _TASKS_PER_GROUP, *keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _build_shard_index(
    key: tuple[pa.Scalar, ...], table: pa.Table, degree: int, beam_width: int
) -> pa.Table:
    """Build the HNSW graph for one shard.

    Duplicate vectors share a node; otherwise they would fill each other's neighbour slots.
    """
    table = table.sort_by("vec_id")
    vectors, inverse = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    row_to_node = np.argsort(order)[inverse]
    ids = table["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    list_columns = {
        "vec_ids": (lengths_to_offsets(np.bincount(row_to_node)), ids),
        "vector": (np.arange(len(vectors) + 1) * vectors.shape[1], vectors.ravel()),
        "neighbours": HnswGraph.build(vectors, degree, beam_width).to_flat(),
    }
    return pa.table(
        {
            "dims": pa.repeat(key[0], len(vectors)),
            "shard": pa.repeat(key[1], len(vectors)),
            "node": np.arange(len(vectors), dtype=np.int32),
            **{
                name: pa.ListArray.from_arrays(*arrays)
                for name, arrays in list_columns.items()
            },
        }
    )


def _search_shard(
    nodes: pa.Table, query_table: pa.Table, degree: int, k: int, search_fn: SearchFn
) -> pa.Table:
    """Return the top ``k + 1`` nodes for each query, including ties."""
    empty = np.empty(0, np.int64)
    hits = [(empty, empty, np.empty(0))]
    if len(nodes) and len(query_table):
        nodes = nodes.sort_by("node")
        queries = _to_matrix(query_table)
        neighbours = nodes["neighbours"].combine_chunks().flatten().to_numpy()
        graph = HnswGraph.from_flat(_to_matrix(nodes), degree, neighbours)
        for start in range(0, len(queries), BATCH_SIZE):
            candidates, scores = search_fn(graph, queries[start : start + BATCH_SIZE])
            rows, columns = np.nonzero(
                scores >= scores[:, : k + 1].min(axis=1, keepdims=True)
            )
            query_idx = start + rows
            node_idx = candidates[rows, columns]
            # Sum in a fixed order so a pair gets the same score in any shard or batch.
            exact_scores = sum((queries[query_idx] * graph.vectors[node_idx]).T)
            hits.append((query_idx, node_idx, exact_scores))
    query_idx, node_idx, score = map(np.concatenate, zip(*hits, strict=True))
    ids = {
        "query_id": query_table["vec_id"].take(query_idx),
        "vec_ids": nodes["vec_ids"].take(node_idx),
    }
    return pa.table({**ids, "score": score})
