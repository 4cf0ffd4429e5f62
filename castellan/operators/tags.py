"""Tags in force and how schema policies bind to tagged columns.

Tags are folded like grants: per (object, column, key) the event with the
greatest ``seq`` decides, and the tag is in force if that event sets it. A
policy on a schema binds every column of a live table in that schema whose tag
matches the policy's key (and value, when the policy names one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.functions.names import normalize_action
from castellan.operators.estate import live_objects, live_tables


def current_tags(tag_events: DataFrame) -> DataFrame:
    """Tags in force on tables (null column_name) and columns."""
    folded = tag_events.groupBy("object_id", "column_name", "tag_key").agg(
        F.max_by(F.struct(normalize_action("action").alias("act"), "tag_value"), "seq").alias("_d")
    )
    return folded.where(F.col("_d.act") == "SET").select(
        "object_id", "column_name", "tag_key", F.col("_d.tag_value").alias("tag_value")
    )


def _column_exists(columns: str, name: str):
    return F.coalesce(
        F.exists(columns, lambda c: F.lower(c["name"]) == F.lower(F.col(name))), F.lit(False)
    )


def dangling_tags(tags: DataFrame, states: DataFrame) -> DataFrame:
    """Tags in force on unknown or dropped objects, or on columns the table lacks."""
    objects = states.select("object_id", F.col("live").alias("_live"), F.col("columns").alias("_cols"))
    checked = tags.join(objects, "object_id", "left")
    reason = (
        F.when(F.col("_live").isNull(), "unknown_object")
        .when(~F.col("_live"), "dropped_object")
        .when(F.col("column_name").isNotNull() & ~_column_exists("_cols", "column_name"), "missing_column")
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("object_id", "column_name", "tag_key", "tag_value", "reason")
    )


def tagged_columns(tags: DataFrame, states: DataFrame) -> DataFrame:
    """Column tags in force on columns that live tables have, with the table's names."""
    columns = live_tables(states).select(
        "object_id", "cat_key", "sch_key", "catalog_name", "schema_name", "object_name",
        F.explode("columns").alias("_c"),
    ).select(
        "object_id", "cat_key", "sch_key", "catalog_name", "schema_name", "object_name",
        F.col("_c.name").alias("column_name"), F.lower(F.col("_c.name")).alias("_col_key"),
    )
    column_tags = tags.where(F.col("column_name").isNotNull()).select(
        "object_id", F.lower("column_name").alias("_col_key"), "tag_key", "tag_value"
    )
    return columns.join(column_tags, ["object_id", "_col_key"]).drop("_col_key")


def _policy_keys(policies: DataFrame) -> DataFrame:
    return policies.withColumns(
        {"cat_key": F.lower("catalog_name"), "sch_key": F.lower("schema_name")}
    )


def policy_matches(policies: DataFrame, tags: DataFrame, states: DataFrame) -> DataFrame:
    """Every (policy, tagged column) pair the policy's tag condition accepts."""
    tagged = tagged_columns(tags, states).drop("catalog_name", "schema_name")
    pol = _policy_keys(policies)
    cond = (
        (pol["cat_key"] == tagged["cat_key"])
        & (pol["sch_key"] == tagged["sch_key"])
        & (pol["match_tag_key"] == tagged["tag_key"])
        & (pol["match_tag_value"].isNull() | (pol["match_tag_value"] == tagged["tag_value"]))
    )
    return pol.join(tagged, cond).select(
        pol["policy_name"], pol["catalog_name"], pol["schema_name"], pol["kind"],
        pol["function_name"], pol["to_principal"], pol["match_tag_value"],
        tagged["object_id"], tagged["object_name"], tagged["column_name"], tagged["tag_value"],
    )


def match_has_tag(policies: DataFrame, tags: DataFrame, states: DataFrame) -> DataFrame:
    """Policies matching a tag key, whatever its value: the columns they match."""
    return policy_matches(policies.where(F.col("match_tag_value").isNull()), tags, states).select(
        "policy_name", "catalog_name", "schema_name", "object_id", "object_name", "column_name", "tag_value"
    )


def match_has_tag_value(policies: DataFrame, tags: DataFrame, states: DataFrame) -> DataFrame:
    """Policies matching a tag key and value: the columns carrying exactly that pair."""
    return policy_matches(
        policies.where(F.col("match_tag_value").isNotNull()), tags, states
    ).select(
        "policy_name", "catalog_name", "schema_name", "object_id", "object_name", "column_name", "tag_value"
    )


def policy_bindings(policies: DataFrame, tags: DataFrame, states: DataFrame) -> DataFrame:
    """Which policies bind which columns, flagging bindings a governed read must reject."""
    matches = policy_matches(policies, tags, states)
    kind = F.upper(F.trim("kind"))
    filters_per_table = Window.partitionBy("object_id", "policy_name", "catalog_name", "schema_name")
    masks_per_column = Window.partitionBy("object_id", F.lower("column_name"))
    functions = live_objects(states).where(F.col("kind") == "FUNCTION").select(
        F.lower(F.concat_ws(".", "catalog_name", "schema_name", "object_name")).alias("_fn")
    ).distinct().withColumn("_fn_live", F.lit(True))
    mask_fn = F.when(kind == "COLUMN MASK", F.lower(F.trim("function_name")))
    bound = (
        matches.withColumn(
            "_filter_cols",
            F.size(F.collect_set(F.lower("column_name")).over(filters_per_table)),
        )
        .withColumn("_mask_fns", F.size(F.collect_set(mask_fn).over(masks_per_column)))
        .join(functions, F.lower(F.trim("function_name")) == F.col("_fn"), "left")
    )
    status = (
        F.when((kind == "ROW FILTER") & (F.col("_filter_cols") >= 2), "conflict")
        .when((kind == "COLUMN MASK") & (F.col("_mask_fns") >= 2), "conflict")
        .when(F.col("_fn_live").isNull(), "missing_function")
        .otherwise("ok")
    )
    return bound.select(
        "object_id", "column_name", "policy_name", "kind", "function_name", "to_principal",
        status.alias("status"),
    )


def policy_function_drift(bindings: DataFrame, states: DataFrame, function_events: DataFrame) -> DataFrame:
    """Bindings whose function takes another type than the bound column has.

    Types are compared without regard to case and white space. A function
    without parameters fits no column; one that doesn't exist or whose
    parameters are unknown is left out.
    """

    def plain(type_name: str):
        return F.regexp_replace(F.lower(type_name), r"\s", "")

    functions = live_objects(states).where(F.col("kind") == "FUNCTION").groupBy(
        F.lower(F.concat_ws(".", "catalog_name", "schema_name", "object_name")).alias("function_key")
    ).agg(F.max_by("object_id", "seq").alias("function_id"))
    parameters = function_events.groupBy(F.col("object_id").alias("function_id")).agg(
        F.max_by(F.struct("parameters"), "seq").alias("latest")
    )
    arguments = functions.join(parameters, "function_id").select(
        "function_key", F.get("latest.parameters", F.lit(0))["type"].alias("argument_type")
    )
    types = live_tables(states).select("object_id", F.explode("columns").alias("column")).select(
        "object_id", F.col("column.name").alias("column_name"), F.col("column.type").alias("column_type")
    )
    return (
        bindings.withColumn("function_key", F.lower(F.trim("function_name")))
        .join(arguments, "function_key")
        .join(types, ["object_id", "column_name"])
        .where(~plain("column_type").eqNullSafe(plain("argument_type")))
        .select("object_id", "column_name", "policy_name", "kind", "function_name", "column_type", "argument_type")
    )


def unprotected_sensitive_columns(policies: DataFrame, tags: DataFrame, states: DataFrame) -> DataFrame:
    """Columns tagged as personal data that no column mask policy of their schema covers."""
    sensitive = tagged_columns(tags.where(F.col("tag_key") == "uc_pii"), states)
    masks = _policy_keys(policies).where(
        (F.upper(F.trim("kind")) == "COLUMN MASK") & (F.col("match_tag_key") == "uc_pii")
    )
    any_value = masks.where(F.col("match_tag_value").isNull()).select("cat_key", "sch_key").distinct()
    by_value = masks.where(F.col("match_tag_value").isNotNull()).select(
        "cat_key", "sch_key", F.col("match_tag_value").alias("tag_value")
    ).distinct()
    return (
        sensitive.join(any_value, ["cat_key", "sch_key"], "left_anti")
        .join(by_value, ["cat_key", "sch_key", "tag_value"], "left_anti")
        .select("object_id", "catalog_name", "schema_name", "object_name", "column_name", "tag_value")
    )



def schema_drift_alerts(changes: DataFrame, tags: DataFrame, states: DataFrame,
                        policies: DataFrame) -> DataFrame:
    """Columns a replace removed or retyped that still carry tags in force.

    A removed column keeps its tags (they now dangle) and a retyped column keeps
    tags that policies may bind with functions written for the old type. Each
    alert names the change, the tag, and how many schema policies match that
    tag in the table's schema.
    """
    live = live_tables(states).select("object_id", "cat_key", "sch_key")
    column_tags = tags.where(F.col("column_name").isNotNull()).select(
        "object_id", F.lower("column_name").alias("_k"), "tag_key", "tag_value"
    )
    flagged = (
        changes.where(F.col("change").isin("removed", "retyped"))
        .withColumn("_k", F.lower("column_name"))
        .join(live, "object_id")
        .join(column_tags, ["object_id", "_k"])
    )
    pol = _policy_keys(policies).select(
        F.col("cat_key").alias("_pc"), F.col("sch_key").alias("_ps"),
        F.col("match_tag_key").alias("_pk"), F.col("match_tag_value").alias("_pv"), "policy_name",
    )
    binds = (
        (flagged["cat_key"] == pol["_pc"])
        & (flagged["sch_key"] == pol["_ps"])
        & (flagged["tag_key"] == pol["_pk"])
        & (pol["_pv"].isNull() | (pol["_pv"] == flagged["tag_value"]))
    )
    return flagged.join(pol, binds, "left").groupBy(
        "object_id", "replace_seq", "column_name", "change", "old_type", "new_type", "tag_key", "tag_value"
    ).agg(F.count("policy_name").cast("bigint").alias("bound_policies"))
