from __future__ import annotations

import pytest

from eventstate.llm.linking import TILE_ROWS
from tests.sessions import LARGE_SCALE_CONF, session_with


@pytest.fixture(scope="session")
def tiled_spark(spark):
    """Create a session that forces large-scale plans and bucket tiling on small inputs."""
    return session_with(spark, LARGE_SCALE_CONF | {TILE_ROWS.name: 4})
