"""Maintain the latest state per entity from an event log with cancellations, using Spark."""

from eventstate.operators.integrity import ConstraintError
from eventstate.operators.state import EventMapping, latest_state, onsite_count
from eventstate.plans.setup import setup_store
from eventstate.plans.views import ENTITY_STATE, View

__all__ = [
    "ENTITY_STATE",
    "ConstraintError",
    "EventMapping",
    "View",
    "latest_state",
    "onsite_count",
    "setup_store",
]
