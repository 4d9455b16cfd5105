"""Run the library's Python code on executors with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.settings import get_conf_bytes
from eventstate.sources.files import ManagedFolder
from eventstate.sources.scratch import scratch_root

SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES = 2 << 20
_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]


@lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    if not _PACKAGE_DIR.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    folder = ManagedFolder(spark, f"{scratch_root(spark)}/code")
    name = f"{uuid4().hex}.zip"
    folder.create_once(name, buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{name}")


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices of about ``slice_bytes``.

    An executor holds several off-heap copies of each batch and its result, in the JVM and in
    Python, so the session's Arrow batch size is capped at ``ARROW_BATCH_BYTES``. The setting is not
    restored afterwards because the column is evaluated lazily.
    """
    spark = docs.sparkSession
    ship_library(spark)
    spark.conf.set(
        _ARROW_BATCH_CONF_KEY,
        min(get_conf_bytes(spark, _ARROW_BATCH_CONF_KEY), ARROW_BATCH_BYTES),
    )

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch) for batch in _iter_slices(texts, slice_bytes)]
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply_in_slices, return_type)(
        F.make_valid_utf8(F.col("text").cast("string"))
    )


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding ``slice_bytes`` by at most its last text's size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0))[:-1]
    slice_starts = [0, *(np.flatnonzero(np.diff(offsets // slice_bytes)) + 1)]
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)], strict=True):
        yield texts[start:end]
