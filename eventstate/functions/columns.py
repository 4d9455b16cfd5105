"""Column helpers for DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``base_name`` until it collides with no column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def row_hash(df: DataFrame) -> Column:
    """Hash all hashable, unambiguously named columns, for distributing rows across partitions."""
    names = [name.lower() for name in df.columns]
    hashable_cols = [
        f"`{field.name.replace('`', '``')}`"
        for field in df.schema
        if _is_hashable(field.dataType) and names.count(field.name.lower()) == 1
    ]
    return F.xxhash64(F.lit(0), *hashable_cols)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
