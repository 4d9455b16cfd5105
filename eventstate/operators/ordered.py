"""Skew-aware window functions for groups too large for one task, including global windows.

A plain window sorts each group in a single task. Here a hot group is range-partitioned into slices
by its sort key, and the window is evaluated per slice. A *seed* row holding the aggregate of all
preceding slices is prepended to each slice, so results carry across slice boundaries. Without hot
groups, the plan is the same as for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventstate.functions.columns import row_hash
from eventstate.operators.search import SortedRows, to_lossless_json
from eventstate.operators.skew import MAX_SLICES, SkewedGroups, Sample
from eventstate.settings import BROADCAST_ROWS

# An aggregate that can also merge its own partial results: F.sum, F.max or F.min.
AggregateFn = Callable[[str], Column]

SLICE = "_slice"
SEED = "_seed"


class RunningAggregate(NamedTuple):
    """A running aggregate of a column from the start of its group, or the end with ``reverse``."""

    name: str
    total: AggregateFn
    reverse: bool = False


class SlicedWindow:
    """A window partitioned by ``group_cols`` and ordered by ``order_cols``, ascending, nulls first.

    Rows with equal sort keys share a slice. Slice boundaries are sampled from ``like``: either the
    input itself or, if that is expensive to compute, a table with the same columns and a similar
    distribution. Hot groups are read twice, so the input must be deterministic.
    """

    def __init__(
        self,
        like: DataFrame | Sample,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        size: int | None = None,
    ):
        self._group = list(group_cols)
        self._order = list(order_cols)
        self._hot = SkewedGroups(like, group_cols, order_cols, size)

    def running(
        self,
        df: DataFrame,
        agg_fn: AggregateFn,
        exprs: Mapping[str, Column],
        reverse: bool = False,
    ) -> DataFrame:
        """Add the running aggregate of each expression, up to and including the current row.

        With ``reverse``, aggregate from the current row to the end of its group instead.
        """
        return self.totals(
            df.withColumns(exprs), [RunningAggregate(n, agg_fn, reverse) for n in exprs]
        )

    def totals(
        self, df: DataFrame, aggregates: Sequence[RunningAggregate]
    ) -> DataFrame:
        """Replace columns with running aggregates. Both directions share one seed row per slice."""
        frame = Window.unboundedPreceding, Window.currentRow
        window_exprs = {
            name: agg_fn(name).over(self.spec(reverse).rowsBetween(*frame))
            for name, agg_fn, reverse in aggregates
        }
        return self.without_seeds(
            self._seeded(df, aggregates).withColumns(window_exprs)
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        return self.running(df, F.sum, {output_col: F.lit(1)})

    def lag(self, df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each expression's value from the previous row; null on a group's first row."""
        return self._previous(df, exprs, reverse=False)

    def lead(self, df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each expression's value from the next row; null on a group's last row."""
        return self._previous(df, exprs, reverse=True)

    def with_seeds(
        self,
        df: DataFrame,
        agg_fn: AggregateFn,
        columns: Sequence[str],
        reverse: bool = False,
    ) -> DataFrame:
        """Prepare ``df`` for windows over :meth:`spec`, adding seeds that aggregate ``columns``.

        In a seed row, all other input columns except the group key are null.
        """
        return self._seeded(
            df, [RunningAggregate(name, agg_fn, reverse) for name in columns]
        )

    def spec(self, reverse: bool = False) -> WindowSpec:
        """Return the per-slice window spec, with the seed row ordered first."""
        order_cols = [F.desc(name) if reverse else name for name in self._order]
        if not self._hot:
            return Window.partitionBy(*self._group).orderBy(*order_cols)
        return Window.partitionBy(*self._group, SLICE).orderBy(
            F.desc(SEED), *order_cols
        )

    def is_sliced(self) -> Column:
        """Return whether a row's group is split into slices."""
        return self._hot.is_hot()

    def without_seeds(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnull(SEED)).drop(SLICE, SEED) if self._hot else df

    def _previous(
        self, df: DataFrame, exprs: Mapping[str, Column], reverse: bool
    ) -> DataFrame:
        def get_last_value(name: str) -> Column:
            return (F.min_by if reverse else F.max_by)(name, F.struct(*self._order))

        aggregates = [RunningAggregate(name, F.last, reverse) for name in exprs]
        seeded_df = self._seeded(
            df.withColumns(exprs), aggregates, within=get_last_value
        )
        spec = self.spec(reverse)
        return self.without_seeds(
            seeded_df.withColumns({n: F.lag(n).over(spec) for n in exprs})
        )

    def _seeded(
        self,
        df: DataFrame,
        aggregates: Sequence[RunningAggregate],
        within: AggregateFn | None = None,
    ) -> DataFrame:
        """Add slice IDs and seed rows. ``within`` overrides the aggregate used inside a slice."""
        if not self._hot:
            return df
        hot_df = self._hot.with_slice(df.filter(self._hot.is_hot()), SLICE)
        partial_aggs = (
            (within or agg_fn)(name).alias(name) for name, agg_fn, _ in aggregates
        )
        slice_aggs_df = hot_df.groupBy(*self._group, SLICE).agg(*partial_aggs)
        # These windows hold one row per slice, so their size is bounded by MAX_SLICES.
        preceding = {
            reverse: Window.partitionBy(*self._group)
            .orderBy(F.desc(SLICE) if reverse else SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
            for *_, reverse in aggregates
        }
        seed_exprs = {
            name: agg_fn(name).over(preceding[reverse])
            for name, agg_fn, reverse in aggregates
        }
        needs_seed = reduce(
            or_, (F.count("*").over(window) > 0 for window in preceding.values())
        )
        seeds = slice_aggs_df.withColumns({**seed_exprs, SEED: needs_seed}).filter(SEED)
        return self._hot.with_slice(df, SLICE).unionByName(
            seeds, allowMissingColumns=True
        )


def assign_identity(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int = 1,
    size: int | None = None,
) -> DataFrame:
    """Assign consecutive IDs from ``start``, ordered by ``order_cols`` and computed in parallel."""
    numbered_df = SlicedWindow(df, [], order_cols, size).row_number(df, id_col)
    return numbered_df.withColumn(id_col, F.col(id_col) + (start - 1))


def take_first_rows(
    df: DataFrame, order_cols: Sequence[str], n: int, size: int | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``, avoiding the single task of a ``limit``."""
    numbered_df = assign_identity(df, order_cols, "_position", size=size)
    return numbered_df.filter(F.col("_position") <= n).drop("_position")


def forward_asof_join(
    left: DataFrame, left_on: str, right: DataFrame, right_on: str
) -> DataFrame:
    """Join each ``left`` row to the first ``right`` row at or after its timestamp.

    Right columns are null for unmatched rows. Timestamps must not be null. A small right side is
    inlined and binary-searched with no shuffle; a larger one is unioned and sorted with the left.
    """
    right_cols = [right_on, *(name for name in right.columns if name != right_on)]
    max_inline_rows = min(MAX_SLICES, BROADCAST_ROWS.get(left.sparkSession))
    # Fetch one extra row to detect whether the right side exceeds the limit.
    head_df = right.select(*right_cols).orderBy(*right_cols).limit(max_inline_rows + 1)
    json_rows = [
        row[0] for row in head_df.select(to_lossless_json(right_cols)).collect()
    ]
    if len(json_rows) <= max_inline_rows:
        lookup = SortedRows(json_rows, head_df.schema)
        match_cols = (
            F.get(lookup.as_array()[name], "_passed").alias(name)
            for name in right.columns
        )
        indexed_df = lookup.count_below(left, [left_on], "_passed")
        # The generator blocks filter pushdown, as each search step would expand the predicate.
        barrier_df = indexed_df.withColumn("_passed", F.explode(F.array("_passed")))
        return barrier_df.select(*left.columns, *match_cols)

    packed_df = right.select(
        F.col(right_on).alias(left_on), F.struct(*right_cols).alias("_mark")
    )
    union_df = left.unionByName(packed_df, allowMissingColumns=True).withColumns(
        {"_is_mark": F.isnotnull("_mark"), "_spread": row_hash(left)}
    )
    window = SlicedWindow(union_df, [], [left_on, "_is_mark", "_spread"])
    filled_df = window.running(union_df, F.min, {"_mark": F.col("_mark")}, reverse=True)
    match_cols = (f"_mark.{name}" for name in right.columns)
    return filled_df.filter("NOT _is_mark").select(*left.columns, *match_cols)
