"""The site's local wall-clock time, used for all event times, cursors and lookback windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

# Store property key for the site's time zone.
SITE_ZONE = "site_zone"


@dataclass(frozen=True)
class SiteClock:
    """A wall clock in time zone ``zone``, defaulting to the Spark session time zone."""

    spark: SparkSession
    zone: str | None = None

    def read(self, now: datetime | None = None) -> datetime:
        """Convert ``now`` (default: current time) to naive local time. Naive input is unchanged."""
        instant = now or datetime.now(UTC)
        if instant.tzinfo is None:
            return instant
        if self.zone:
            return instant.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)
        query = f"VALUES (CAST(TIMESTAMP_LTZ '{instant.isoformat()}' AS TIMESTAMP_NTZ))"
        return self.spark.sql(query).collect()[0][0]

    def earliest_after(self, local_time: datetime) -> datetime:
        """Return a lower bound on the local times that can occur after ``local_time``.

        This is ``local_time`` itself, unless it falls in an interval repeated by a DST fall-back.
        """
        if not self.zone:
            return local_time
        first, second = (
            local_time.replace(tzinfo=ZoneInfo(self.zone), fold=fold) for fold in (0, 1)
        )
        return local_time - max(first.utcoffset() - second.utcoffset(), timedelta())
