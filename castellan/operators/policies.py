"""Governed reads: a table as one reader may see it.

A governed read checks that the reader may read the table at all (catalog use,
schema use and SELECT), resolves which schema policies bind to the table's
columns from the tags in force at read time, and then applies row filters to
the raw values and masks to the result, in that order, before anything the
reader adds. Bindings a read cannot honour (conflicting policies, a missing
function) make the read fail: it never falls back to raw rows.

Rules only ever add a plain predicate or replace a column under its own name,
so the plan stays a scan, a filter and a projection, and any filter the reader
adds on a masked column sees the masked value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE
from castellan.functions.rules import MASK_TEXT, Rule, defined_rule, filter_nation, mask_address
from castellan.operators import access, tags as tag_ops


class AccessDenied(PermissionError):
    """The reader lacks a prerequisite for reading the table."""


class PolicyError(RuntimeError):
    """A policy binding cannot be applied safely."""


@dataclass
class GovernanceState:
    """The governance tables a governed read consults."""

    states: DataFrame  # folded object log (see estate.object_states)
    grants: DataFrame  # grants in force (see grants.current_grants)
    tags: DataFrame  # tags in force (see tags.current_tags)
    policies: DataFrame  # schema policies
    memberships: DataFrame  # group_name, member_name
    rules: dict[str, Rule] = field(default_factory=dict)  # by full function name in lower case


def policy_rule(state: GovernanceState, function_name: str) -> Rule:
    """The rule of a policy's function: one of the state's own, or a function defined in the session."""
    rule = state.rules.get(function_name.strip().lower()) or defined_rule(state.policies.sparkSession, function_name)
    if rule is None:
        raise PolicyError(f"no rule is defined for function {function_name!r}")
    return rule


def reader_groups(memberships: DataFrame, reader: str) -> list[str]:
    """The groups listing ``reader`` exactly, plus everyone. Bounded by the number of groups."""
    rows = (
        memberships.where(F.col("member_name") == reader)
        .select("group_name").distinct().collect()
    )
    return sorted({r["group_name"] for r in rows} | {EVERYONE})


def apply_nation_filter(suppliers: DataFrame, groups: list[str], column: str = "n_name") -> DataFrame:
    """Suppliers a reader with ``groups`` may see under the nation filter."""
    return suppliers.where(filter_nation(F.col(column), groups))


def apply_address_mask(customers: DataFrame, groups: list[str], column: str = "c_address") -> DataFrame:
    """Customers with addresses masked for readers outside hr_admin."""
    return _replace_column(customers, column, mask_address(F.col(column), groups))


def row_filter(df: DataFrame, rule, columns: list[str], groups: list[str]) -> DataFrame:
    """Keep the rows for which ``rule`` (a column rule) holds on the named columns."""
    return df.where(rule(*[F.col(c) for c in columns], groups))


def column_mask(df: DataFrame, column: str, rule, groups: list[str]) -> DataFrame:
    """Replace one column by ``rule`` applied to it, keeping its name, position and type."""
    return _replace_column(df, column, rule(F.col(column), groups))


def _replace_column(df: DataFrame, column: str, value) -> DataFrame:
    """Replace one column under the same name, position, type and nullability."""
    field = df.schema[column]
    value = value.cast(field.dataType)
    if field.nullable:
        # nullif(v, NULL) is always v, but keeps the column nullable like the original.
        value = F.nullif(value, F.lit(None).cast(field.dataType))
    return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def read_bindings(state: GovernanceState, object_id: str, reader: str, groups: list[str]) -> list:
    """Bindings of the policies that apply to ``reader`` on one table (collected: one table's columns)."""
    bindings = tag_ops.policy_bindings(state.policies, state.tags, state.states).where(
        (F.col("object_id") == object_id)
        & (F.col("to_principal").isin(*groups) | (F.col("to_principal") == reader))
    )
    return bindings.collect()


def governed_read(df: DataFrame, object_id: str, reader: str, state: GovernanceState) -> DataFrame:
    """``df`` (the rows of table ``object_id``) as ``reader`` may see them."""
    check = access.user_access(
        state.grants, state.states, state.memberships, reader, object_ids=[object_id]
    ).collect()
    if not check or not check[0]["can_read"]:
        missing = check[0]["missing"] if check else "USE_CATALOG"
        raise AccessDenied(f"{reader} cannot read {object_id}: missing {missing}")

    return under_policies(df, object_id, reader, reader_groups(state.memberships, reader), state)


def under_policies(df: DataFrame, object_id: str, reader: str, groups: list[str], state: GovernanceState) -> DataFrame:
    """``df`` with the row filters and masks that apply to a reader of its table who is in ``groups``."""
    bindings = read_bindings(state, object_id, reader, groups)
    bad = [b for b in bindings if b["status"] != "ok"]
    if bad:
        raise PolicyError(f"cannot apply policies to {object_id}: {[tuple(b) for b in bad]}")

    by_lower = {c.lower(): c for c in df.columns}
    filters, masks = [], []
    for b in bindings:
        column = by_lower.get(b["column_name"].lower())
        if column is None:
            raise PolicyError(f"policy {b['policy_name']} binds missing column {b['column_name']}")
        target = filters if b["kind"].strip().upper() == "ROW FILTER" else masks
        target.append((column, policy_rule(state, b["function_name"])))

    for column, rule in filters:
        df = row_filter(df, rule, [column], groups)
    for column, rule in masks:
        df = column_mask(df, column, rule, groups)
    return df


def reader_visibility_matrix(principals: DataFrame, memberships: DataFrame,
                             suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    """For every user: supplier rows seen and customer addresses received unmasked."""
    users = access.users_of(principals)
    flags = (
        memberships.where(F.col("group_name").isin("geo", "hr_admin"))
        .select(F.col("member_name").alias("user"), "group_name")
        .groupBy("user")
        .agg(
            F.bool_or(F.col("group_name") == "geo").alias("in_geo"),
            F.bool_or(F.col("group_name") == "hr_admin").alias("in_hr_admin"),
        )
    )
    all_suppliers = suppliers.agg(F.count(F.lit(1))).scalar()
    visible = apply_nation_filter(suppliers, []).agg(F.count(F.lit(1))).scalar()
    addresses = customers.agg(F.count("c_address")).scalar()
    in_geo = F.coalesce("in_geo", F.lit(False))
    in_hr = F.coalesce("in_hr_admin", F.lit(False))
    return users.join(flags, "user", "left").select(
        F.col("user").alias("principal_name"),
        in_geo.alias("in_geo"),
        in_hr.alias("in_hr_admin"),
        F.when(in_geo, all_suppliers).otherwise(visible).cast("bigint").alias("visible_suppliers"),
        F.when(in_hr, addresses).otherwise(F.lit(0)).cast("bigint").alias("raw_addresses"),
    )


READER_CLASSES: dict[str, list[str]] = {
    "none": [EVERYONE],
    "geo": [EVERYONE, "geo"],
    "hr_admin": [EVERYONE, "hr_admin"],
    "both": [EVERYONE, "geo", "hr_admin"],
}


def raw_address_count(column: str = "c_address") -> Column:
    """Aggregate: addresses that are not the mask text (nulls excluded)."""
    return F.count(F.when(F.col(column) != MASK_TEXT, F.lit(1))).cast("bigint")
