"""Row-filter and column-mask rules, and reusable SQL functions.

A rule is a function of a column and the reader's groups that returns a Spark
Column. The reader's groups are known when a governed read is planned, so a
membership test folds into a constant and Catalyst sees a plain predicate or
projection: no Python runs per row, and filters still reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Constant shown to readers outside hr_admin in place of an address.
MASK_TEXT = "XXX Masked Address"
# Nations readers outside geo may see.
VISIBLE_NATIONS = ("UNITED STATES", "CANADA")
# Groups exempt from the nation filter and from the address mask.
GEO_GROUP = "geo"
HR_GROUP = "hr_admin"

# A column's value and the reader's groups give a condition or a new value.
Rule = Callable[[Column, Iterable[str]], Column]


def filter_nation(nation: Column, groups: Iterable[str]) -> Column:
    """True for members of geo; for others only the visible nations.

    A null nation gives null, which a filter treats as false, so the row is
    hidden. Keeping the plain IN list lets Spark push it into the file scan.
    """
    if GEO_GROUP in set(groups):
        return F.lit(True)
    return nation.isin(*VISIBLE_NATIONS)


def mask_address(address: Column, groups: Iterable[str]) -> Column:
    """The address for members of hr_admin, the mask text for everyone else (nulls too)."""
    if HR_GROUP in set(groups):
        return address
    return F.lit(MASK_TEXT)


def _quoted(name: str) -> str:
    """A function's full name as one identifier, as session functions have no catalog or schema."""
    return f"`{name.strip().replace('`', '').lower()}`"


def define_function(spark: SparkSession, name: str, params: str, body: str) -> None:
    """Define a reusable SQL function for the session, e.g. ``(nation STRING)``.

    Spark inlines such functions into the plans that call them. Functions for
    policies have a three-part name and take a column's value and the reader's
    groups, e.g. ``(nation STRING, reader_groups ARRAY<STRING>)``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {_quoted(name)}({params}) RETURN {body}")


def define_mask(spark: SparkSession, name: str, text: str, exempt_group: str = HR_GROUP) -> None:
    """Define a mask for policies under a three-part name: ``text`` for readers outside ``exempt_group``."""
    quoted = text.replace("\\", "\\\\").replace("'", "\\'")
    define_function(
        spark, name, "value STRING, reader_groups ARRAY<STRING>",
        f"IF(array_contains(reader_groups, '{exempt_group}'), value, '{quoted}')",
    )


def defined_rule(spark: SparkSession, name: str) -> Rule | None:
    """The rule that calls a function made with ``define_function``; None if there is none of that name."""
    if not spark.catalog.functionExists(_quoted(name)):
        return None
    return lambda value, groups: F.call_function(_quoted(name), value, F.array(*[F.lit(g) for g in groups]))
