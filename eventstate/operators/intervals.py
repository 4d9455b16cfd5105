"""Compute the maximum value across overlapping intervals without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventstate.functions.numbers import floor_div
from eventstate.operators.ordered import SlicedWindow
from eventstate.sources.scratch import Staged

FAN_OUT = 16


def upper_envelope(intervals: DataFrame, group_cols: Sequence[str]) -> Staged:
    """Compute the maximum ``value`` among each group's active intervals over time.

    Each interval covers ``[start, end)`` and has a ``value`` that is unique within its group. The
    result has one row per interval endpoint: its timestamp ``at``, its ``position`` among the
    group's endpoints, and the maximum ``value`` still active after it, or null. When rows share a
    timestamp, the one with the highest position takes precedence.

    A sweep line would need a whole group in one task. Instead, as in a segment tree, each interval
    becomes a range of positions and is decomposed into the largest cells that fit, of width 1, 16,
    256, and so on. Cell maxima are then propagated down level by level. The work per interval is
    logarithmic in the number of endpoints it spans, and every step is an evenly distributed
    aggregation.
    """
    endpoints = intervals.select(
        *group_cols, F.explode(F.array("start", "end")).alias("at"), "value"
    )
    numbered = SlicedWindow(endpoints, group_cols, ["at", "value"]).row_number(
        endpoints, "position"
    )
    observation = Observation()
    with Staged(
        numbered.observe(observation, F.max("position").alias("highest"))
    ) as staged:
        return Staged(
            _max_at_positions(staged.rows, group_cols, observation.get["highest"] or 0)
        )


def _max_at_positions(
    endpoints: DataFrame, group_cols: Sequence[str], max_position: int
) -> DataFrame:
    ranges = endpoints.groupBy(*group_cols, "value").agg(
        F.min("position").alias("low"), F.max("position").alias("high")
    )

    def explode_cells(width: int) -> DataFrame:
        return ranges.select(
            *group_cols, F.explode(_canonical_cells(width)).alias("position"), "value"
        )

    width = 1
    while width * FAN_OUT < max_position:
        width *= FAN_OUT
    cells = explode_cells(width)
    while width > 1:
        width //= FAN_OUT
        first_child = F.col("position") * FAN_OUT
        children = F.explode(_range_array(first_child, first_child + FAN_OUT))
        maxima = cells.groupBy(*group_cols, "position").agg(
            F.max("value").alias("value")
        )
        cells = maxima.withColumn("position", children).unionByName(
            explode_cells(width)
        )

    return (
        cells.unionByName(endpoints.drop("value"), allowMissingColumns=True)
        .groupBy(*group_cols, "position")
        .agg(F.max("at").alias("at"), F.max("value").alias("value"))
    )


def _canonical_cells(width: int) -> Column:
    """Return the cells of this width inside a range, excluding those its coarser cells cover."""
    start, stop = _contained_cell_bounds(width)
    covered_start, covered_stop = (
        cell * FAN_OUT for cell in _contained_cell_bounds(width * FAN_OUT)
    )
    uncovered_cells = F.concat(
        _range_array(start, covered_start), _range_array(covered_stop, stop)
    )
    return F.when(covered_start < covered_stop, uncovered_cells).otherwise(
        _range_array(start, stop)
    )


def _contained_cell_bounds(width: int) -> tuple[Column, Column]:
    return floor_div(F.col("low") + (width - 1), width), floor_div(F.col("high"), width)


def _range_array(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
