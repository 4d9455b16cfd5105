from __future__ import annotations

from dataclasses import replace

import pytest

from eventstate import ENTITY_STATE, setup_store
from eventstate.model import EVENT_TYPES, PARAMETERS, STORED_STATE
from eventstate.operators.merge import ALWAYS
from eventstate.plans.checked import (
    ValidationResult,
    checked_append,
    checked_update,
    checked_upsert,
)
from tests.samples import make_df, history

NULLABLE_STATE = replace(ENTITY_STATE, live=ALWAYS)


def test_unchecked_write_reports_length_violations(spark, tmp_path):
    store = setup_store(
        spark, str(tmp_path), make_df(spark, [(1, "C" * 21, "")], EVENT_TYPES)
    )
    assert (
        store.snapshot().counts["beyond_limits"] == store.read(EVENT_TYPES).count() == 1
    )
