"""Group entities that are connected, directly or transitively, by shared trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventstate.model import VISIT_KEY
from eventstate.operators.joins import lookup_join
from eventstate.sources.scratch import Staged

log = logging.getLogger(__name__)

EDGES_PER_TASK = 100_000


def group_by_shared_trips(events: DataFrame) -> DataFrame:
    """Return each entity's ``group_id`` (the group's minimum entity ID) and ``group_size``."""
    # An edge from each entity to its trip's minimum entity ID connects the trip without a self-join.
    visits = events.select(*VISIT_KEY)
    trips = visits.groupBy("trip_id").agg(
        F.min("entity_id").alias("low"), F.max("entity_id").alias("highest")
    )
    with Staged(trips.filter("low < highest").drop("highest")) as shared_trips:
        edges = lookup_join(
            visits, shared_trips.rows, ["trip_id"], size=shared_trips.size
        )
        components = find_connected_components(
            edges.filter("entity_id > low").selectExpr("entity_id AS high", "low")
        )

    group_sizes = components.rows.groupBy("low").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = lookup_join(components.rows, group_sizes, ["low"], size=components.size)
    memberships = members.unionByName(group_sizes.withColumn("high", F.col("low")))
    entities = events.select("entity_id").distinct()
    return entities.join(
        memberships, F.col("entity_id") == F.col("high"), "left"
    ).selectExpr(
        "entity_id",
        "coalesce(low, entity_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def find_connected_components(edges: DataFrame) -> Staged:
    """Reduce ``high`` -> ``low`` edges to one edge from each node to its component's minimum ID.

    A node's parent is its lowest neighbour. Each iteration replaces edge endpoints with their
    parents, which preserves the components and roughly halves path lengths, so the number of
    iterations is logarithmic in the longest chain. Iteration stops when no edge changes.
    """
    current_edges = Staged(edges.distinct())
    while True:
        observation = Observation()
        contracted = _contract_edges(current_edges).observe(
            observation, F.count_if("moved").alias("moved")
        )
        with current_edges:
            next_edges = Staged(contracted.drop("moved"))
        current_edges = next_edges
        log.info("Moved %d of %d links", observation.get["moved"], current_edges.size)
        if not observation.get["moved"]:
            return current_edges


def _contract_edges(edges: Staged) -> DataFrame:
    num_partitions = edges.size // EDGES_PER_TASK + 1
    parents = (
        edges.rows.groupBy("high")
        .agg(F.min("low").alias("high_parent"))
        .coalesce(num_partitions)
    )
    low_parents = parents.toDF("low", "low_parent")
    with_parents = lookup_join(edges.rows, parents, ["high"], "left", edges.size)
    with_parents = lookup_join(
        with_parents, low_parents, ["low"], "left", edges.size, like=edges.rows
    )
    # Keep a node on the edge to its own parent, or it would drop out of its component.
    contracted = with_parents.selectExpr(
        "if(low = high_parent, high, high_parent) AS one",
        "coalesce(low_parent, low) AS other",
        "low != high_parent OR low_parent IS NOT NULL AS moved",
    )
    return (
        contracted.filter("one != other")
        .groupBy(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        .agg(F.max("moved").alias("moved"))
        .coalesce(num_partitions)
    )
