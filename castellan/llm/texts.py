"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression's character set without its brackets.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def word_count(text: Column) -> Column:
    """Words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_results(df: DataFrame, row: str, results: list[str]) -> DataFrame:
    """Unpack the struct column ``row`` beside ``results``, which replace fields of the same name."""
    taken = {name.lower() for name in results}
    kept = [name for name in df.schema[row].dataType.names if name.lower() not in taken]
    return df.select(*[F.col(row).getField(name).alias(name) for name in kept], *results)


def packed(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that added columns can't clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])
