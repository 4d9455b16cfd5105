"""Clustered Parquet layouts that use data skipping in place of row-store indexes.

Rows are range-partitioned on the sort columns and sorted within each file, so min/max statistics
let a filter on the leading column skip most files and pages. Every sort order extends to a unique
key, so a hot entity, trip or day can be split across as many files as needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from eventstate.functions.columns import row_hash
from eventstate.functions.times import in_time_range
from eventstate.model import LEDGER, STORED_STATE, Table
from eventstate.operators.skew import SkewedGroups
from eventstate.sources.store import Store
from eventstate.sources.tables import repartition_by_sort_key


@dataclass(frozen=True)
class Layout:
    """A copy of a table, clustered for a specific access pattern.

    ``day_partitions`` maps each date partition column to the timestamp column it is derived from.
    """

    source: Table
    suffix: str
    sort_by: tuple[str, ...]
    day_partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> Table:
        return replace(
            self.source,
            name=f"{self.source.name}_{self.suffix}",
            types={
                **self.source.types,
                **dict.fromkeys(self.day_partitions, DateType()),
            },
            sort_by=self.sort_by,
        )


BY_DAY = Layout(
    LEDGER, "by_day", ("event_ts", "entity_id", "trip_id"), {"event_day": "event_ts"}
)
# The by-time copy is appended to incrementally, so the day is a data column, not a partition.
BY_TIME = replace(BY_DAY, suffix="by_time")
BY_ENTITY = Layout(
    LEDGER, "by_entity", ("entity_id", "event_ts", "event_type_id", "trip_id")
)
BY_TRIP = Layout(LEDGER, "by_trip", ("trip_id", "entity_id", "event_ts"))
# Sorting by departure within each arrival date keeps the min/max ranges of both timestamps narrow.
BY_STAY_TIMES = Layout(
    STORED_STATE, "by_times", ("to_date(arrival_ts)", "departure_ts", "entity_id")
)


def write_layout(store: Store, layout: Layout) -> DataFrame:
    """Rebuild the layout's table from its source and return it."""
    with store.run(f"layout_{layout.suffix}") as run:
        partition_cols = {
            name: F.to_date(ts_col) for name, ts_col in layout.day_partitions.items()
        }
        df = repartition_by_sort_key(run.read(layout.source), layout.table).withColumns(
            partition_cols
        )
        run.counts["written"] = run.replace(
            layout.table, df, partition_by=list(partition_cols)
        ).size
    return store.read(layout.table)


def write_bucketed(
    df: DataFrame, name: str, path: str, bucket_by: Sequence[str], buckets: int
) -> DataFrame:
    """Create a bucketed catalog table at a new ``path`` and return it.

    Aggregations and joins on ``bucket_by`` then need no shuffle. Bucket the ledger by entity and
    trip: this avoids the one large shuffle in the state computation and spreads hot entities
    across buckets.

    Each task writes one bucket. The exception is hot keys, which are salted across multiple tasks,
    each adding a file to that key's bucket.
    """
    partition_key = F.hash(*bucket_by).cast("bigint")
    if skew := SkewedGroups(df, bucket_by):
        partition_key += F.when(
            skew.is_hot(), F.pmod(row_hash(df), F.lit(skew.most_slices))
        ).otherwise(0)
    partitioned_df = df.repartitionById(
        buckets, F.pmod(partition_key, F.lit(buckets)).cast("int")
    )
    writer = partitioned_df.write.bucketBy(buckets, *bucket_by)
    writer.sortBy(*bucket_by).saveAsTable(name, format="parquet", path=path)
    return df.sparkSession.table(name)


def events_between(by_day_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events in ``[start, end)`` from the by-day layout, using partition pruning."""
    last_day = (end - timedelta(microseconds=1)).date()
    pruned_df = by_day_df.filter(F.col("event_day").between(start.date(), last_day))
    return pruned_df.filter(in_time_range(F.col("event_ts"), start, end))
