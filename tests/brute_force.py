"""Direct, unoptimized Python reference implementations of the business rules."""

from __future__ import annotations

from datetime import datetime, time, timedelta


def uncancelled_scans(events: list[tuple], scan_type: int) -> list[tuple]:
    """Return (timestamp, trip) for an entity's ``scan_type`` scans with no later cancellation."""
    cancellations = [
        (trip, ts)
        for _, event_type, trip, ts, *_ in events
        if event_type == scan_type + 1
    ]
    return [
        (ts, trip)
        for _, event_type, trip, ts, *_ in events
        if event_type == scan_type
        and not any(
            trip == cancel_trip and ts < cancel_ts
            for cancel_trip, cancel_ts in cancellations
        )
    ]


def visit(events: list[tuple]) -> tuple:
    """Return the trip, arrival time and departure time of an entity's latest visit."""
    arrival, trip = max(uncancelled_scans(events, 1), default=(None, None))
    return (
        trip,
        arrival,
        max(
            (ts for ts, scan_trip in uncancelled_scans(events, 3) if scan_trip == trip),
            default=None,
        ),
    )


def by_entity(events: list[tuple]) -> dict[int, list[tuple]]:
    groups = {}
    for event in events:
        groups.setdefault(event[0], []).append(event)
    return groups


def expected_states(events: list[tuple]) -> list[tuple]:
    rows = []
    for entity, entity_events in by_entity(events).items():
        trip, arrival, departure = visit(entity_events)
        rows.append(
            (entity, trip, max(event[3] for event in entity_events), arrival, departure)
        )
    return rows


def expected_rebuilt_states(events: list[tuple]) -> list[tuple]:
    return [row for row in expected_states(events) if row[3] is not None]


def expected_versions(events: list[tuple]) -> list[tuple]:
    rows = []
    for entity, entity_events in by_entity(events).items():
        changes = []
        for ts in sorted({event[3] for event in entity_events}):
            state = visit([event for event in entity_events if event[3] <= ts])
            if not changes or changes[-1][1] != state:
                changes.append((ts, state))
        end_times = [ts for ts, _ in changes[1:]] + [None]
        rows += [
            (entity, start, end, *state)
            for (start, state), end in zip(changes, end_times, strict=True)
        ]
    return rows


def expected_daily_counts(events: list[tuple]) -> list[tuple]:
    def count_on_site(as_of: datetime) -> int:
        return sum(
            row[4] is None
            for row in expected_rebuilt_states([e for e in events if e[3] <= as_of])
        )

    timestamps = sorted({event[3] for event in events})
    rows, day = [], timestamps[0].date()
    while day <= timestamps[-1].date():
        sample_times = [
            datetime.combine(day, time.min),
            *(ts for ts in timestamps if ts.date() == day),
        ]
        counts = [count_on_site(ts) for ts in sample_times]
        rows.append((day, counts[-1], max(counts)))
        day += timedelta(days=1)
    return rows


def expected_trip_groups(events: list[tuple]) -> list[tuple]:
    entities_by_trip = {}
    for entity, _, trip, *_ in events:
        entities_by_trip.setdefault(trip, set()).add(entity)
    events_by_entity = by_entity(events)
    rows, visited = [], set()
    for root in sorted(events_by_entity):
        component, frontier = set(), {root} - visited
        while frontier:
            component |= frontier
            trips = {
                event[2] for entity in frontier for event in events_by_entity[entity]
            }
            frontier = (
                set().union(*(entities_by_trip[trip] for trip in trips)) - component
            )
        visited |= component
        rows += [(entity, root, len(component)) for entity in component]
    return rows
