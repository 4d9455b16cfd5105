"""Recovery drills: inject failures into a real job at critical points and check what readers see.

They verify that, on a given file system, a failure causes no partial writes or lost changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from enum import Enum, auto

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventstate.model import STORED_STATE
from eventstate.operators.merge import ACTION, UNCHANGED, classify_changes
from eventstate.sources.store import Run, Snapshot, Store


class FailurePoint(Enum):
    """Where to inject a failure at the end of a store run."""

    BEFORE_PUBLISHING = auto()
    AFTER_PUBLISHING = auto()
    NEVER = auto()


class InjectedFailureError(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


class FaultInjectingStore(Store):
    """A store, reopened to simulate a restart, that fails the first run matching ``when``."""

    def __init__(
        self,
        store: Store,
        failure_point: FailurePoint,
        when: Callable[[Run], bool] = lambda run: True,
    ):
        super().__init__(store.spark, store.root)
        self._stop = failure_point
        self._when = when
        self.stopped = False

    @contextmanager
    def run(
        self, job: str, now: datetime | None = None, create: bool = False
    ) -> Iterator[Run]:
        with super().run(job, now, create) as run:
            yield run
            self._pass(run, FailurePoint.BEFORE_PUBLISHING)
        self._pass(run, FailurePoint.AFTER_PUBLISHING)

    def _pass(self, run: Run, point: FailurePoint) -> None:
        if point is self._stop and self._when(run):
            self.stopped = True
            raise InjectedFailureError(
                f"{run.job} was stopped for a drill: {point.name}"
            )


def run_with_failures(
    store: Store, job: Callable[[Store], object], failure_points: Sequence[FailurePoint]
) -> Iterator[tuple[Snapshot, DataFrame]]:
    """Run ``job`` once per failure point, starting each attempt from persisted state only.

    After each attempt, yield the snapshot visible to readers and a one-row summary of the target.
    """
    for attempt_no, failure_point in enumerate(failure_points, start=1):
        before = store.snapshot()
        with suppress(InjectedFailureError):
            job(FaultInjectingStore(store, failure_point))
        after = store.snapshot()
        diff = classify_changes(
            before.read(STORED_STATE), after.read(STORED_STATE), STORED_STATE
        )
        yield after, diff.agg(
            F.lit(attempt_no).cast("bigint").alias("attempt_no"),
            F.count("new").alias("target_rows"),
            F.expr(
                "count_if(new IS NOT NULL AND new.departure_ts IS NULL) AS onsite_rows"
            ),
            F.count_if(F.col(ACTION) != UNCHANGED).alias("changed_rows"),
        )


def simulate_stream_restart(
    store: Store, start_query: Callable[[Store], StreamingQuery]
) -> bool:
    """Fail a stream between publishing and checkpointing a batch, then rerun it to completion.

    Return whether a batch triggered the failure.
    """
    failing_store = FaultInjectingStore(
        store, FailurePoint.AFTER_PUBLISHING, when=lambda run: "batches" in run.counts
    )
    try:
        start_query(failing_store).awaitTermination()
    except StreamingQueryException:
        if not failing_store.stopped:
            raise
    start_query(FaultInjectingStore(store, FailurePoint.NEVER)).awaitTermination()
    return failing_store.stopped
