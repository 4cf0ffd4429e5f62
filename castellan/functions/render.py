"""Rendering values of any column type as text, for profiles and drafts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DataType, DecimalType


def as_text(col: Column, dtype: DataType) -> Column:
    """Integers as digits, decimals with two fraction digits, dates as YYYY-MM-DD,
    timestamps as YYYY-MM-DD HH:MM:SS with a fraction only when it is not zero
    (trailing zeros dropped), strings unchanged."""
    if isinstance(dtype, DecimalType):
        return col.cast(DecimalType(38, 2)).cast("string")
    return col.cast("string")


def type_name(dtype: DataType) -> str:
    """The SQL name of a column type, e.g. bigint, decimal(15,2), timestamp_ntz."""
    return dtype.simpleString()
