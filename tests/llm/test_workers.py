from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventstate.llm.workers import map_texts
from tests.sessions import session_with


@pytest.mark.parametrize(
    ("configured", "most"), [("64m", 2 << 20), ("256k", 256 << 10)]
)
def test_arrow_batch_size_is_capped_for_long_texts(spark, configured, most):
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": configured}
    )
    docs_df = session.range(0, 1_000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.get_total_buffer_size()] * len(texts), pa.int64())

    sizes_df = docs_df.select(map_texts(docs_df, get_batch_bytes, "long").alias("size"))
    count, max_batch_bytes = sizes_df.agg(F.count("size"), F.max("size")).first()
    assert count == 1_000
    assert max_batch_bytes <= 1.1 * most
