"""Per-row binary search over a small sorted list, with no join or shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_lossless_json(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to a JSON string that :class:`SortedRows` can parse losslessly."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


@dataclass(frozen=True)
class SortedRows:
    """A bounded list of rows serialized by :func:`to_lossless_json`, sorted ascending, nulls first.

    JSON lets the rows pass between Python and Spark as a single value regardless of their types,
    and Spark constant-folds them into the query plan.
    """

    texts: Sequence[str]
    schema: StructType

    def as_array(self, row_slice: slice = slice(None)) -> Column:
        json_array = F.lit(f"[{','.join(self.texts[row_slice])}]")
        return F.from_json(json_array, ArrayType(self.schema), _LOSSLESS_JSON_OPTIONS)

    def count_below(
        self,
        df: DataFrame,
        columns: Sequence[str],
        output_col: str,
        only: Column | None = None,
    ) -> DataFrame:
        """Add ``output_col``, the number of sorted rows strictly less than each row's ``columns``.

        ``columns`` are compared lexicographically with the leading fields of the sorted rows. Rows
        that do not satisfy the ``only`` predicate skip the search and get null.

        Each binary search step is a projection over scalar values and is included in whole-stage
        codegen; a higher-order function or struct comparison is several times slower.
        """
        comparisons = " ".join(
            _comparison_branches_sql(
                f"`{column}`", f"get(_midpoints.`{field}`, {output_col})"
            )
            for column, field in zip(columns, self.schema.names, strict=False)
        )
        df = df.withColumn(output_col, F.lit(0) if only is None else F.when(only, 0))
        for bit in reversed(range(len(self.texts).bit_length())):
            tree_level = slice((1 << bit) - 1, None, 2 << bit)
            bounds_check = f"WHEN {output_col} >= {len(self.texts[tree_level])} THEN 0"
            step = F.expr(
                f"shiftleft({output_col}, 1) | CASE {bounds_check} {comparisons} ELSE 0 END"
            )
            df = df.withColumn("_midpoints", self.as_array(tree_level)).withColumn(
                output_col, step
            )
        return df.drop("_midpoints")


def _comparison_branches_sql(value: str, midpoint: str) -> str:
    """Build ``CASE`` branches that return 1 for a value above the midpoint and 0 for one below."""
    return (
        f"WHEN {value} > {midpoint} THEN 1 WHEN {value} < {midpoint} THEN 0 "
        f"WHEN isnull({value}) != isnull({midpoint}) THEN int(isnotnull({value}))"
    )
