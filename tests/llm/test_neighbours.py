from __future__ import annotations

import numpy as np
import pytest

from eventstate.llm.hnsw import HnswGraph
from eventstate.llm.neighbours import VectorIndex, recall
from eventstate.sources.tables import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import with_colliding_columns


def table(spark, rows):
    return create_dataframe(spark, rows, "vec_id long, embedding array<float>")


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = (
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        )
        scored = sorted(
            (-float(np.dot(vectors[query_id], vectors[n])), n) for n in candidate_ids
        )
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return rows


def test_sharded_search_meets_recall_target(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3_000, 48)) * rng.uniform(0.5, 2, size=(3_000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items())
    index = VectorIndex.build(vectors_df, shard_rows=1_200)
    queries = vectors_df.filter("vec_id % 50 = 0")
    approx_df = index.search(queries, 20, block_rows=40)
    exact_df = index.search_exactly(queries, 20)

    expected = brute_force_neighbours(vectors, range(0, 3_000, 50), 20)
    assert_rows(exact_df.drop("score"), [row[:3] for row in expected])
    assert recall(approx_df, exact_df) >= 0.97
    for query_id, _, neighbour_id, score in approx_df.collect():
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 3_000


def test_hnsw_graph_round_trips_and_meets_recall_target_on_tight_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 16))[rng.integers(20, size=4_000)]
    vectors += rng.normal(size=vectors.shape) / 50
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    original = HnswGraph.build(vectors, 16, 96)
    restored = HnswGraph.from_flat(vectors, 16, original.to_flat()[1])
    assert len(restored.layers) == 3
    assert all(map(np.array_equal, restored.layers, original.layers))
    approx_ids = restored.search(vectors[-200:], 50)[0][:, :10]
    exact_ids = np.argsort(-vectors[-200:] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [np.isin(*pair).mean() for pair in zip(exact_ids, approx_ids, strict=True)]
        )
        >= 0.95
    )


def test_handles_edge_case_rows(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [1.0, -5.0],
        4: [-(2.0**100), 0.0],
        5: [1.0, 0.0],
    }
    valid |= {6: [1.0, 2.0, 3.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*valid.items(), (2, valid[2]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    vectors_df = with_colliding_columns(table(spark, rows))
    index = VectorIndex.build(vectors_df)
    for k in (2, 20):
        assert_rows(
            index.search(vectors_df, k), brute_force_neighbours(valid, valid, k)
        )
    assert index.search(table(spark, [(1, [1.0])]), 3).collect() == []


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert VectorIndex.build(empty_df).search(empty_df, 3).collect() == []
