"""Cluster bucketed candidates into verified near-duplicates without enumerating all pairs.

A *node* is a 64-bit ID for one distinct piece of content. Two nodes are joined by an edge if they
share a bucket and pass an exact similarity check. Clusters are the connected components of that
graph, found in two passes with a distributed union-find after each:

1. Compare each bucket member with the bucket's representative (``leader``), its most frequent
   member. This merges most of a near-duplicate cluster with one comparison per member.
2. In buckets that still span several clusters, compare members pairwise in tiles of bounded size.
   Pairs within a cluster are skipped, since they are already connected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.operators.groups import find_connected_components
from eventstate.operators.joins import lookup_join
from eventstate.settings import Setting
from eventstate.sources.scratch import Staged

# Approximate number of rows from one bucket that a task receives on each side of a comparison.
TILE_ROWS = Setting("spark.eventstate.tileRows", 256)


@dataclass(frozen=True)
class SimilarityPredicate:
    """An exact similarity check that applies ``is_close`` to the ``form`` of two nodes.

    ``form`` may reference ``node`` and the columns of ``contents``, a table with one row per node.
    It is evaluated after the last shuffle, so it can be much larger than its inputs.
    """

    form: Column
    is_close: Callable[[Column, Column], Column]
    contents: DataFrame | None = None


def find_shared_buckets(nodes_df: DataFrame) -> Staged:
    """Return the members of non-singleton buckets, given ``node``, ``copies`` and ``buckets``."""
    members_df = nodes_df.select("node", "copies", F.explode("buckets").alias("bucket"))
    sizes_df = members_df.groupBy("bucket").agg(F.count("*").alias("members"))
    with Staged(sizes_df.filter("members > 1")) as shared_buckets:
        return Staged(
            lookup_join(
                members_df, shared_buckets.rows, ["bucket"], size=shared_buckets.size
            )
        )


def cluster_near_duplicates(members: Staged, predicate: SimilarityPredicate) -> Staged:
    """Map each non-root node (``high``) to its root (``low``), the smallest node in its cluster."""
    representative = F.max_by("node", F.struct("copies", "node")).alias("leader")
    with Staged(members.rows.groupBy("bucket").agg(representative)) as representatives:
        joined_df = lookup_join(
            members.rows, representatives.rows, ["bucket"], size=representatives.size
        )
        candidates_df = joined_df.filter("node != leader")
        clusters = find_connected_components(
            _link_to_representatives(candidates_df, predicate)
        )
        with Staged(
            with_cluster_root(candidates_df.filter("members > 2"), clusters)
        ) as remaining:
            cross_edges = _link_across_clusters(remaining.rows, predicate)
    with cross_edges:
        if not cross_edges.size:
            return clusters
        with clusters:
            return find_connected_components(
                clusters.rows.unionByName(cross_edges.rows)
            )


def with_cluster_root(df: DataFrame, clusters: Staged) -> DataFrame:
    """Add a ``root`` column with the smallest node in the cluster of each row's ``node``."""
    roots_df = clusters.rows.selectExpr("high AS node", "low AS root")
    joined_df = lookup_join(df, roots_df, ["node"], "left", clusters.size)
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def _link_to_representatives(
    candidates_df: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    num_tiles = F.ceil(
        F.max("members") / TILE_ROWS.get(candidates_df.sparkSession)
    ).alias("tiles")
    left_df = candidates_df.groupBy("node", "leader").agg(num_tiles)
    right_df = candidates_df.groupBy(F.col("leader").alias("node")).agg(num_tiles)
    salted_key = "array(xxhash64(leader, pmod(xxhash64(node), tiles)))"
    all_salted_keys = "transform(sequence(0L, tiles - 1), n -> xxhash64(node, n))"
    pairs_df = _find_similar_pairs(
        left_df.withColumn("tiles", F.expr(salted_key)),
        right_df.withColumn("tiles", F.expr(all_salted_keys)),
        F.lit(True),
        predicate,
    )
    return pairs_df.selectExpr(
        "greatest(l.node, r.node) AS high", "least(l.node, r.node) AS low"
    )


def _link_across_clusters(
    members_df: DataFrame, predicate: SimilarityPredicate
) -> Staged:
    """Compare members outside each bucket's largest cluster (``main``) with its other members.

    Each bucket is split into a grid of tiles, with the members outside ``main`` hashed across
    ``n_rows`` and all members hashed across ``n_columns``.
    """
    tile_rows = TILE_ROWS.get(members_df.sparkSession)
    sizes_df = members_df.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    grids_df = sizes_df.groupBy("bucket").agg(
        F.max_by("root", "size").alias("main"),
        F.ceil((F.sum("size") - F.max("size")) / tile_rows).alias("n_rows"),
        F.ceil(F.sum("size") / tile_rows).alias("n_columns"),
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    salt = "pmod(xxhash64(node), {})".format
    row_tiles = f"transform(sequence(0L, n_columns - 1), n -> xxhash64(bucket, {salt('n_rows')}, n))"
    column_tiles = f"transform(sequence(0L, n_rows - 1), n -> xxhash64(bucket, n, {salt('n_columns')}))"
    # Compare each pair once: in one direction, and only in the first bucket it shares.
    pair_filter = "(r.root = r.main OR l.root < r.root) AND NOT arrays_overlap(l.earlier, r.earlier)"
    with Staged(grids_df.filter("n_rows > 0")) as mixed_buckets:
        candidates_df = lookup_join(
            members_df, mixed_buckets.rows, ["bucket"], size=mixed_buckets.size
        )
        candidates_df = candidates_df.withColumn(
            "earlier", F.collect_list("bucket").over(preceding_window)
        )
        pairs_df = _find_similar_pairs(
            candidates_df.filter("root != main").withColumn("tiles", F.expr(row_tiles)),
            candidates_df.withColumn("tiles", F.expr(column_tiles)),
            F.expr(pair_filter),
            predicate,
        )
        edges_df = pairs_df.selectExpr(
            "greatest(l.root, r.root) AS high", "least(l.root, r.root) AS low"
        )
        return Staged(edges_df.distinct())


def _find_similar_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    pair_filter: Column,
    predicate: SimilarityPredicate,
) -> DataFrame:
    """Return the similar pairs (``l``, ``r``) that share a tile and pass ``pair_filter``."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        df = df if predicate.contents is None else df.join(predicate.contents, "node")
        df = df.withColumn("tile", F.explode("tiles")).repartition("tile")
        return df.withColumn("form", predicate.form).hint("merge")

    # A single CASE expression ensures the cheap filter runs before the expensive similarity check.
    is_match = F.when(pair_filter, predicate.is_close(F.col("l.form"), F.col("r.form")))
    return (
        partition_by_tile(left_df)
        .alias("l")
        .join(
            partition_by_tile(right_df).alias("r"), F.expr("l.tile = r.tile") & is_match
        )
    )
