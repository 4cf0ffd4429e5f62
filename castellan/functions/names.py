"""Name handling shared by the governance operators.

Identifiers (catalog, schema and object names) compare without regard to case;
principals, tags and privileges keep their case except where a rule says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVERYONE = "account users"  # the group every user belongs to, never listed in memberships


def ident_key(col: str | Column) -> Column:
    """Comparison key for an identifier: lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def normalize_privilege(col: str | Column) -> Column:
    """Privilege names trimmed, upper-cased, with spaces turned to underscores."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.upper(F.trim(c)), " ", "_")


def normalize_action(col: str | Column) -> Column:
    """Event actions compared without regard to case or outer spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def login_handle(col: str | Column) -> Column:
    """The part of a login before its first '@' (the whole login if it has none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "@", 1)


def personal_catalog_name(col: str | Column) -> Column:
    """A user's personal catalog: the handle lower-cased, dots turned to underscores."""
    return F.lower(F.regexp_replace(login_handle(col), r"\.", "_"))


def qualified_name(*parts: str | Column) -> Column:
    """Name parts joined with dots; null if a part is missing."""
    columns = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat(columns[0], *[F.concat(F.lit("."), column) for column in columns[1:]])


def full_name(kind: str | Column, catalog: str | Column, schema: str | Column,
              name: str | Column) -> Column:
    """catalog for a CATALOG, catalog.schema for a SCHEMA, else catalog.schema.object."""
    k = F.col(kind) if isinstance(kind, str) else kind
    cat = F.col(catalog) if isinstance(catalog, str) else catalog
    sch = F.col(schema) if isinstance(schema, str) else schema
    obj = F.col(name) if isinstance(name, str) else name
    return (
        F.when(k == "CATALOG", obj)
        .when(k == "SCHEMA", F.concat_ws(".", cat, obj))
        .otherwise(F.concat_ws(".", cat, sch, obj))
    )
