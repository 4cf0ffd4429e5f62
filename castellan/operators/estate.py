"""The estate: object event logs folded into the objects that exist.

Every catalog, schema, table, view, volume and function has a stream of
create, replace, alter, drop and restore events, each carrying the object's
full state. The state of an object is its event with the greatest ``seq``;
the object is live unless that event is a drop. All reports here are queries
over that folded state, computed with one aggregation per object id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import (
    full_name,
    ident_key,
    normalize_action,
    personal_catalog_name,
)
from castellan.operators.star import number_rows

TABLE_KINDS = ("TABLE", "VIEW")


def object_states(events: DataFrame) -> DataFrame:
    """One row per object id: the columns of its latest event, plus derived keys.

    Added columns: ``created`` (time of its first CREATE), ``kind`` (upper-case
    object type), ``act`` (upper-case action), ``live``, and lower-case name
    keys ``cat_key``, ``sch_key``, ``obj_key``. Copies of one event (equal
    ``seq``) fold into one.
    """
    carried = [c for c in events.columns if c != "object_id"]
    is_create = normalize_action("action") == "CREATE"
    folded = events.groupBy("object_id").agg(
        F.max_by(F.struct(*carried), "seq").alias("_s"),
        F.min(F.when(is_create, F.struct("seq", "event_time"))).alias("_c"),
    )
    return folded.select(
        "object_id",
        "_s.*",
        F.col("_c.event_time").alias("created"),
    ).withColumns(
        {
            "kind": F.upper(F.trim("object_type")),
            "act": normalize_action("action"),
            "cat_key": ident_key("catalog_name"),
            "sch_key": ident_key(
                F.when(F.upper(F.trim("object_type")) == "SCHEMA", F.col("object_name"))
                .otherwise(F.col("schema_name"))
            ),
            "obj_key": ident_key("object_name"),
        }
    ).withColumn("live", F.col("act") != "DROP")


def live_objects(states: DataFrame) -> DataFrame:
    """Objects whose latest event is not a drop."""
    return states.where("live")


def live_tables(states: DataFrame) -> DataFrame:
    """Live tables and views."""
    return states.where(F.col("live") & F.col("kind").isin(*TABLE_KINDS))


def _in_scope(df: DataFrame, catalog: str | None, schema: str | None) -> DataFrame:
    if catalog is not None:
        df = df.where(F.col("cat_key") == catalog.lower())
    if schema is not None:
        df = df.where(F.col("sch_key") == schema.lower())
    return df


def catalog_inventory(states: DataFrame) -> DataFrame:
    """Live catalogs with owner and comment, sorted by name."""
    return (
        states.where(F.col("live") & (F.col("kind") == "CATALOG"))
        .select(
            F.col("object_name").alias("catalog_name"),
            F.col("owner").alias("catalog_owner"),
            "comment",
        )
        .orderBy("catalog_name")
    )


def schema_inventory(states: DataFrame) -> DataFrame:
    """Live schemas with owner, comment, creation and last change times."""
    return states.where(F.col("live") & (F.col("kind") == "SCHEMA")).select(
        "object_id",
        "catalog_name",
        F.coalesce("schema_name", "object_name").alias("schema_name"),
        F.col("owner").alias("schema_owner"),
        "comment",
        "created",
        F.col("event_time").alias("last_altered"),
    )


def table_inventory(
    states: DataFrame, catalog: str | None = None, schema: str | None = None
) -> DataFrame:
    """Live tables and views of a schema (or of every schema)."""
    return _in_scope(live_tables(states), catalog, schema).select(
        "object_id",
        F.col("catalog_name").alias("table_catalog"),
        F.col("schema_name").alias("table_schema"),
        F.col("object_name").alias("table_name"),
        "table_type",
        F.col("owner").alias("table_owner"),
        "comment",
        "created",
        F.col("event_time").alias("last_altered"),
    )


def listing_pattern_regex(pattern: str) -> str:
    """A listing pattern as a Java regex over lower-case names.

    '*' matches any run of characters and '|' separates alternatives; every
    other character matches itself. The whole name must match.
    """
    alternatives = []
    for alt in pattern.lower().split("|"):
        literals = [
            "".join(ch if ch.isalnum() else "\\" + ch for ch in literal)
            for literal in alt.split("*")
        ]
        alternatives.append(".*".join(literals))
    return "^(?:" + "|".join(alternatives) + ")$"


def find_tables(states: DataFrame, catalog: str, schema: str, pattern: str) -> DataFrame:
    """Live tables of catalog.schema whose names match a listing pattern."""
    regex = listing_pattern_regex(pattern)
    return (
        _in_scope(live_tables(states), catalog, schema)
        .where(F.col("obj_key").rlike(regex))
        .select("catalog_name", "schema_name", F.col("object_name").alias("table_name"))
    )


def table_details(states: DataFrame) -> DataFrame:
    """Columns and properties of every live table, one row per entry."""
    tables = live_tables(states).select(
        "object_id",
        F.concat_ws(".", "catalog_name", "schema_name", "object_name").alias("table_name"),
        "table_type",
        "format",
        "location",
        "columns",
        "properties",
    )
    carried = ["object_id", "table_name", "table_type", "format", "location"]
    cols = tables.select(*carried, F.posexplode("columns").alias("_p", "_c")).select(
        *carried,
        F.lit("column").alias("entry"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_c.name").alias("name"),
        F.col("_c.type").alias("value"),
        F.col("_c.comment").alias("comment"),
    )
    props = tables.select(*carried, F.posexplode("properties").alias("_p", "_c")).select(
        *carried,
        F.lit("property").alias("entry"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_c.key").alias("name"),
        F.col("_c.value").alias("value"),
        F.lit(None).cast("string").alias("comment"),
    )
    return cols.unionByName(props).select(
        "object_id", "table_name", "entry", "position", "name", "value", "comment",
        "table_type", "format", "location",
    )


def _live_table_names(states: DataFrame) -> DataFrame:
    return live_tables(states).select("cat_key", "sch_key", "obj_key").distinct()


def dropped_tables(events: DataFrame, states: DataFrame) -> DataFrame:
    """Every drop of a table or view, and whether it can still be restored."""
    drops = (
        events.where(
            (normalize_action("action") == "DROP")
            & F.upper(F.trim("object_type")).isin(*TABLE_KINDS)
        )
        .select(
            "object_id", "catalog_name", "schema_name", "object_name", "event_time", "seq",
        )
        .dropDuplicates(["seq"])
    )
    latest = states.select("object_id", F.col("seq").alias("_state_seq"))
    taken = _live_table_names(states).withColumn("_taken", F.lit(True))
    return (
        drops.join(latest, "object_id", "left")
        .join(
            taken,
            (ident_key(drops["catalog_name"]) == taken["cat_key"])
            & (ident_key(drops["schema_name"]) == taken["sch_key"])
            & (ident_key(drops["object_name"]) == taken["obj_key"]),
            "left",
        )
        .select(
            "object_id",
            "catalog_name",
            "schema_name",
            F.col("object_name").alias("table_name"),
            F.col("event_time").alias("dropped_at"),
            F.col("seq").alias("drop_seq"),
            ((F.col("_state_seq") == F.col("seq")) & F.col("_taken").isNull()).alias("restorable"),
        )
    )


def restore_candidate(
    states: DataFrame,
    catalog: str,
    schema: str,
    name: str | None = None,
    object_id: str | None = None,
) -> DataFrame:
    """The dropped table a restore would bring back (zero or one row).

    By id: the object, if its state is a drop. By name: among dropped tables of
    that name in catalog.schema, the one dropped last. Nothing qualifies when a
    live table of that name already exists.
    """
    if (name is None) == (object_id is None):
        raise ValueError("give exactly one of name or object_id")
    dropped = states.where(
        (F.col("act") == "DROP")
        & F.col("kind").isin(*TABLE_KINDS)
        & (F.col("cat_key") == catalog.lower())
        & (F.col("sch_key") == schema.lower())
    )
    if object_id is not None:
        chosen = dropped.where(F.col("object_id") == object_id)
    else:
        chosen = dropped.where(F.col("obj_key") == name.lower())
        chosen = chosen.orderBy(F.col("seq").desc()).limit(1)
    taken = _live_table_names(states)
    return chosen.join(taken, ["cat_key", "sch_key", "obj_key"], "left_anti")


def restored_object(candidate: DataFrame) -> DataFrame:
    """The report row of a restored table."""
    return candidate.select(
        "object_id",
        "catalog_name",
        "schema_name",
        F.col("object_name").alias("table_name"),
        "table_type",
        "format",
        "location",
        F.size("columns").cast("int").alias("column_count"),
    )


def restore_event(candidate: DataFrame, events: DataFrame, restored_at: Column | None = None) -> DataFrame:
    """The RESTORE event to append: the drop row's state under a new, greater seq."""
    next_seq = events.agg((F.max("seq") + 1).alias("_next"))
    when = restored_at if restored_at is not None else F.localtimestamp()
    return candidate.select(*events.columns).withColumns(
        {"seq": next_seq.scalar(), "event_time": when.cast("timestamp_ntz"), "action": F.lit("RESTORE")}
    )


def broken_upstreams(states: DataFrame, impact: DataFrame) -> DataFrame:
    """The state of every dropped table that live ones depend on, and how many ``dependents`` it has.

    ``impact`` has one row per dropped table (``dropped_id``) and live dependent.
    """
    counts = impact.groupBy(F.col("dropped_id").alias("object_id")).agg(F.count("*").alias("dependents"))
    return states.join(counts, "object_id")


def numbered_events(rows: DataFrame, events: DataFrame, action: str) -> DataFrame:
    """One ``action`` event per row, numbered after the greatest seq of ``events``; columns that ``rows`` lacks are null."""
    start = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_last")).scalar()
    stated = {"seq": start + F.col("_place"), "event_time": F.localtimestamp(), "action": F.lit(action)}
    numbered = number_rows(rows, ["object_id"], "_place")
    return numbered.select(*[
        (stated[f.name] if f.name in stated else F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in events.schema.fields
    ])


#: What lies in every personal catalog: kind, schema, name and comment, the outer object first.
WORKSPACE = (
    ("SCHEMA", "sales", "sales", "Sales schema to review customers and orders."),
    ("VOLUME", "sales", "tracking", "Volume for checkpoint files and schema tracking"),
)


def missing_workspace_objects(states: DataFrame, principals: DataFrame) -> DataFrame:
    """The catalogs, schemas and volumes that active users' workspaces lack.

    What lies in a missing object is missing too. If several users expect the same catalog,
    the first of them in byte order is to own it.
    """
    wanted = principals.where((F.upper(F.trim("principal_type")) == "USER") & F.col("active")).groupBy(
        personal_catalog_name("principal_name").alias("catalog_name")
    ).agg(F.min("principal_name").alias("owner"))
    live = live_objects(states)
    parts = live.where(F.col("kind") == "CATALOG").select(F.col("obj_key").alias("catalog_name"), F.lit("CATALOG").alias("kind"))
    for kind, schema, name, _ in WORKSPACE:
        found = live.where((F.col("kind") == kind) & (F.col("sch_key") == schema) & (F.col("obj_key") == name))
        parts = parts.unionByName(found.select(F.col("cat_key").alias("catalog_name"), "kind"))
    held = parts.groupBy("catalog_name").agg(F.collect_set("kind").alias("held"))
    complete = F.array_contains("held", "CATALOG")
    objects = [F.struct(
        F.lit("CATALOG").alias("object_type"), F.lit(None).cast("string").alias("schema_name"), F.col("catalog_name").alias("object_name"),
        F.lit(None).cast("string").alias("comment"), F.coalesce(complete, F.lit(False)).alias("exists"),
    )]
    for kind, schema, name, comment in WORKSPACE:
        complete = complete & F.array_contains("held", kind)
        objects.append(F.struct(
            F.lit(kind).alias("object_type"), F.lit(schema).alias("schema_name"), F.lit(name).alias("object_name"),
            F.lit(comment).alias("comment"), F.coalesce(complete, F.lit(False)).alias("exists"),
        ))
    return (
        wanted.join(held, "catalog_name", "left")
        .select("catalog_name", "owner", F.explode(F.array(*objects)).alias("o"))
        .where(~F.col("o.exists"))
        .select("o.object_type", "catalog_name", "o.schema_name", "o.object_name", "owner", "o.comment")
    )


def _has_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def comment_coverage(states: DataFrame) -> DataFrame:
    """Tables and columns with a non-empty comment, per schema."""
    tables = live_tables(states).select(
        "catalog_name",
        "schema_name",
        _has_text("comment").cast("int").alias("_tc"),
        F.coalesce(F.size("columns"), F.lit(0)).alias("_cols"),
        F.coalesce(
            F.size(F.filter("columns", lambda c: _has_text(c["comment"]))), F.lit(0)
        ).alias("_ccols"),
    ).withColumn("_cols", F.greatest("_cols", F.lit(0))).withColumn(
        "_ccols", F.greatest("_ccols", F.lit(0))
    )
    return tables.groupBy("catalog_name", "schema_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("tables"),
        F.sum("_tc").cast("bigint").alias("tables_commented"),
        F.sum("_cols").cast("bigint").alias("columns"),
        F.sum("_ccols").cast("bigint").alias("columns_commented"),
    )


def ownership_report(states: DataFrame, principals: DataFrame) -> DataFrame:
    """Live objects whose owner is unknown or inactive."""
    known = principals.select(
        F.col("principal_name").alias("owner"), F.col("active").alias("_active")
    ).groupBy("owner").agg(F.bool_or("_active").alias("_active"))
    return (
        live_objects(states)
        .join(known, "owner", "left")
        .withColumn(
            "reason",
            F.when(F.col("_active").isNull(), "unknown_owner").when(
                ~F.col("_active"), "inactive_owner"
            ),
        )
        .where(F.col("reason").isNotNull())
        .select(
            "object_id",
            "object_type",
            full_name("kind", "catalog_name", "schema_name", "object_name").alias("full_name"),
            "owner",
            "reason",
        )
    )


def column_changes(events: DataFrame) -> DataFrame:
    """Columns added, removed or retyped at every replace of a table or view.

    Each replace is compared with the object's event just before it; the
    previous event is found per object in seq order with hot objects split
    across tasks (see ``ordered.running_by_key``).
    """
    from castellan.operators.ordered import running_by_key

    distinct_events = (
        events.where(F.upper(F.trim("object_type")).isin(*TABLE_KINDS))
        .select("object_id", "seq", "action", "columns")
        .dropDuplicates(["seq"])
    )
    ordered = running_by_key(
        distinct_events, ["object_id"], "seq", lags=("seq", "columns")
    )
    replaces = ordered.where(
        (normalize_action("action") == "REPLACE") & F.col("seq_prev").isNotNull()
    ).select("object_id", F.col("seq").alias("replace_seq"), "columns", F.col("columns_prev").alias("_old"))

    def side(array_col: str, tag: str) -> DataFrame:
        return replaces.select(
            "object_id", "replace_seq", F.explode(array_col).alias("_c")
        ).select(
            "object_id",
            "replace_seq",
            F.lower(F.col("_c.name")).alias("_k"),
            F.col("_c.name").alias(f"{tag}_name"),
            F.col("_c.type").alias(f"{tag}_type"),
        ).dropDuplicates(["object_id", "replace_seq", "_k"])

    new, old = side("columns", "new"), side("_old", "old")
    both = new.join(old, ["object_id", "replace_seq", "_k"], "full_outer")
    change = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "removed")
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "object_id",
            "replace_seq",
            F.coalesce("new_name", "old_name").alias("column_name"),
            "change",
            "old_type",
            "new_type",
        )
    )


def user_catalog_names(principals: DataFrame) -> DataFrame:
    """Each user's personal catalog name, and whether another user maps to it too."""
    users = principals.where(F.upper(F.trim("principal_type")) == "USER").select(
        "principal_name",
        F.substring_index("principal_name", "@", 1).alias("handle"),
        personal_catalog_name("principal_name").alias("catalog_name"),
    )
    per_name = users.groupBy("catalog_name").agg(F.count(F.lit(1)).alias("_n"))
    return users.join(per_name, "catalog_name").select(
        "principal_name", "handle", "catalog_name", (F.col("_n") > 1).alias("shared")
    )


def workspace_setup_check(states: DataFrame, principals: DataFrame) -> DataFrame:
    """For every active user: personal catalog, its sales schema and tracking volume."""
    users = principals.where(
        (F.upper(F.trim("principal_type")) == "USER") & F.col("active")
    ).select("principal_name", personal_catalog_name("principal_name").alias("catalog_name"))
    live = live_objects(states)
    catalogs = live.where(F.col("kind") == "CATALOG").select(
        F.col("obj_key").alias("catalog_name"), F.col("owner").alias("_owner")
    )
    schemas = (
        live.where((F.col("kind") == "SCHEMA") & (F.col("obj_key") == "sales"))
        .select(F.col("cat_key").alias("catalog_name"))
        .distinct()
        .withColumn("has_sales_schema", F.lit(True))
    )
    volumes = (
        live.where(
            (F.col("kind") == "VOLUME")
            & (F.col("sch_key") == "sales")
            & (F.col("obj_key") == "tracking")
        )
        .select(F.col("cat_key").alias("catalog_name"))
        .distinct()
        .withColumn("has_tracking_volume", F.lit(True))
    )
    with_catalog = (
        users.join(catalogs, "catalog_name", "left")
        .groupBy("principal_name", "catalog_name")
        .agg(
            F.count("_owner").alias("_n"),
            F.bool_or(F.coalesce(F.col("_owner") == F.col("principal_name"), F.lit(False))).alias(
                "owned"
            ),
        )
    )
    return (
        with_catalog.join(schemas, "catalog_name", "left")
        .join(volumes, "catalog_name", "left")
        .select(
            "principal_name",
            "catalog_name",
            (F.col("_n") > 0).alias("has_catalog"),
            F.coalesce("owned", F.lit(False)).alias("owned"),
            (F.col("_n") > 0) & F.coalesce("has_sales_schema", F.lit(False)),
            (F.col("_n") > 0) & F.coalesce("has_tracking_volume", F.lit(False)),
        )
        .toDF(
            "principal_name", "catalog_name", "has_catalog", "owned",
            "has_sales_schema", "has_tracking_volume",
        )
    )
