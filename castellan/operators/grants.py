"""Grants in force and how they reach objects below the one they name.

A grant is the triple (object, grantee, privilege). Grant and revoke events
are folded per triple: the event with the greatest ``seq`` decides, so a
revoke of something never granted changes nothing. A grant on a catalog or
schema also reaches the live objects inside it, but only those of the kinds
its privilege applies to (SELECT reaches tables and views, USE_SCHEMA reaches
schemas, and so on). Reach is computed with one equi-join of grants on their
ancestor key against objects exploded into their ancestor keys; the hierarchy
has a fixed depth, so no recursion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE, normalize_action, normalize_privilege
from castellan.operators.estate import TABLE_KINDS, live_objects
from castellan.operators.ordered import running_by_key
from castellan.session import materialize

# Privileges and the kinds of descendant objects a grant on a container reaches.
PRIVILEGE_REACH: dict[str, tuple[str, ...]] = {
    "SELECT": ("TABLE", "VIEW"),
    "MODIFY": ("TABLE", "VIEW"),
    "READ_VOLUME": ("VOLUME",),
    "WRITE_VOLUME": ("VOLUME",),
    "EXECUTE": ("FUNCTION",),
    "USE_SCHEMA": ("SCHEMA",),
    "CREATE_TABLE": ("SCHEMA",),
    "CREATE_VOLUME": ("SCHEMA",),
}


def current_grants(grant_events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Grants in force after all events (or after events with seq <= ``as_of``)."""
    events = grant_events if as_of is None else grant_events.where(F.col("seq") <= as_of)
    folded = events.groupBy(
        "object_id", "grantee", normalize_privilege("privilege_type").alias("privilege_type")
    ).agg(
        F.max_by(
            F.struct(normalize_action("action").alias("act"), "seq", "event_time"), "seq"
        ).alias("_d")
    )
    return folded.where(F.col("_d.act") == "GRANT").select(
        "object_id",
        "grantee",
        "privilege_type",
        F.col("_d.seq").alias("granted_seq"),
        F.col("_d.event_time").alias("granted_at"),
    )


def _reach_table(spark) -> DataFrame:
    rows = [(p, k) for p, kinds in PRIVILEGE_REACH.items() for k in kinds]
    return spark.createDataFrame(rows, "privilege_type string, target_kind string")


def _ancestor_keys(objects: DataFrame) -> DataFrame:
    """Each live object below a catalog, once per ancestor: (a_level, a_cat, a_sch)."""
    below = objects.where(F.col("kind") != "CATALOG")
    catalog_level = below.select(
        "object_id", "kind", F.lit("CATALOG").alias("a_level"),
        F.col("cat_key").alias("a_cat"), F.lit("").alias("a_sch"),
    )
    schema_level = below.where(F.col("kind") != "SCHEMA").select(
        "object_id", "kind", F.lit("SCHEMA").alias("a_level"),
        F.col("cat_key").alias("a_cat"), F.col("sch_key").alias("a_sch"),
    )
    return catalog_level.unionByName(schema_level)


def _container_grants(grants: DataFrame, live: DataFrame, *carried: str) -> DataFrame:
    """Grants on live catalogs and schemas, once per kind of object they reach.

    Columns a_level, a_cat, a_sch and kind meet those of ``_ancestor_keys``.
    """
    containers = live.where(F.col("kind").isin("CATALOG", "SCHEMA")).select(
        "object_id", "kind", "cat_key", "sch_key", "catalog_name", "object_name"
    )
    # At most a dozen (privilege, kind) rows: a literal table, safe to broadcast.
    reach = F.broadcast(_reach_table(grants.sparkSession))
    return grants.join(containers, "object_id").join(reach, "privilege_type").select(
        "grantee",
        "privilege_type",
        F.col("target_kind").alias("kind"),
        F.col("kind").alias("a_level"),
        F.col("cat_key").alias("a_cat"),
        F.when(F.col("kind") == "SCHEMA", F.col("sch_key")).otherwise(F.lit("")).alias("a_sch"),
        F.when(F.col("kind") == "CATALOG", F.col("object_name"))
        .otherwise(F.concat_ws(".", "catalog_name", "object_name"))
        .alias("inherited_from"),
        *carried,
    )


def _reached_below(grants: DataFrame, live: DataFrame, *carried: str) -> DataFrame:
    """What grants on live catalogs and schemas give on the live objects inside them."""
    return _container_grants(grants, live, *carried).join(
        _ancestor_keys(live), ["a_level", "a_cat", "a_sch", "kind"]
    ).select("object_id", "grantee", "privilege_type", "inherited_from", *carried)


def inherited_privileges(grants: DataFrame, states: DataFrame) -> DataFrame:
    """Every (object, grantee, privilege, inherited_from) a grant in force reaches.

    ``inherited_from`` is null for the object named by the grant, else the
    granting catalog's name or the granting schema's catalog.schema name.
    """
    live = live_objects(states)
    direct = grants.join(live.select("object_id"), "object_id").select(
        "object_id", "grantee", "privilege_type", F.lit(None).cast("string").alias("inherited_from")
    )
    return direct.unionByName(_reached_below(grants, live))


def grant_periods(grant_events: DataFrame) -> DataFrame:
    """When each (object, grantee, privilege) was granted and revoked again.

    A period opens with a grant while none is open and ends with the next event
    that isn't a grant; ``revoked_seq`` and ``revoked_at`` are null while it lasts.
    """
    triple = ["object_id", "grantee", "privilege_type"]
    events = grant_events.dropDuplicates(["seq"]).select(
        "seq", "event_time", "object_id", "grantee",
        normalize_privilege("privilege_type").alias("privilege_type"),
        F.coalesce(normalize_action("action") == "GRANT", F.lit(False)).alias("on"),
    )
    switches = (
        running_by_key(events, triple, "seq", lags=("on",))
        .where(F.col("on") != F.coalesce("on_prev", F.lit(False)))
        .select(*triple, "seq", "event_time", "on", F.col("on").cast("int").alias("opened"))
    )
    # The end of a period has as many openings before it as its own opening counts.
    moment = F.struct("seq", "event_time")
    periods = running_by_key(switches, triple, "seq", sums=("opened",)).groupBy(*triple, "opened_run").agg(
        F.max(F.when(F.col("on"), moment)).alias("granted"), F.max(F.when(~F.col("on"), moment)).alias("revoked")
    )
    return periods.select(
        *triple,
        F.col("granted.seq").alias("granted_seq"), F.col("granted.event_time").alias("granted_at"),
        F.col("revoked.seq").alias("revoked_seq"), F.col("revoked.event_time").alias("revoked_at"),
    )


def grant_history(grant_events: DataFrame, states: DataFrame) -> DataFrame:
    """The periods in which privileges were held, on the objects granted on and those they reach.

    The rows with ``granted_seq <= s`` and ``revoked_seq`` null or above ``s`` are
    the privileges held right after event ``s``, with objects as they are now.
    """
    periods = materialize(grant_periods(grant_events))
    times = ["granted_seq", "granted_at", "revoked_seq", "revoked_at"]
    direct = periods.withColumn("inherited_from", F.lit(None).cast("string"))
    reached = _reached_below(periods, live_objects(states), *times)
    return direct.unionByName(reached).select("object_id", "grantee", "privilege_type", "inherited_from", *times)


def redundant_grants(grants: DataFrame, states: DataFrame, memberships: DataFrame) -> DataFrame:
    """Grants on live objects that another grant covers, each with the grants covering it.

    Another grant covers one if it gives the same privilege, on the object or a
    container of it, to the same grantee, to everyone, or to a group of the grantee.
    Each grant looks upwards to its object's two containers, so that a grant on a
    catalog is never spread over all objects inside.
    """
    live = live_objects(states)
    held = materialize(grants.select("object_id", "grantee", "privilege_type").join(live.select("object_id"), "object_id"))
    groups = memberships.select(F.col("member_name").alias("grantee"), F.col("group_name").alias("covering_grantee"))
    narrow = held.where(F.col("grantee") != EVERYONE)
    wider = (
        held.withColumn("covering_grantee", F.col("grantee"))
        .unionByName(narrow.withColumn("covering_grantee", F.lit(EVERYONE)))
        .unionByName(narrow.join(groups.distinct(), "grantee"))
    )
    covering = held.withColumnRenamed("grantee", "covering_grantee")
    on_object = (
        wider.where("covering_grantee != grantee")
        .join(covering, ["object_id", "privilege_type", "covering_grantee"])
        .withColumn("covering_object_id", F.col("object_id"))
    )
    above = _container_grants(
        held.withColumn("covering_object_id", F.col("object_id")), live, "covering_object_id"
    ).withColumnRenamed("grantee", "covering_grantee")
    on_container = wider.join(_ancestor_keys(live), "object_id").join(
        above, ["a_level", "a_cat", "a_sch", "kind", "privilege_type", "covering_grantee"]
    )
    columns = ["object_id", "grantee", "privilege_type", "covering_object_id", "covering_grantee"]
    return on_object.select(*columns).unionByName(on_container.select(*columns)).distinct()


def table_privileges(privileges: DataFrame, states: DataFrame, catalog: str, schema: str) -> DataFrame:
    """Privileges reaching the live tables of catalog.schema, sorted like an audit listing."""
    tables = live_objects(states).where(
        F.col("kind").isin(*TABLE_KINDS)
        & (F.col("cat_key") == catalog.lower())
        & (F.col("sch_key") == schema.lower())
    )
    return (
        privileges.join(
            tables.select(
                "object_id",
                F.col("catalog_name").alias("table_catalog"),
                F.col("schema_name").alias("table_schema"),
                F.col("object_name").alias("table_name"),
            ),
            "object_id",
        )
        .select("table_catalog", "table_schema", "table_name", "privilege_type", "inherited_from", "grantee")
        .orderBy("table_schema", "table_name", "privilege_type")
    )


def schema_privileges(
    privileges: DataFrame, states: DataFrame, catalog: str, schema: str | None = None
) -> DataFrame:
    """Privileges reaching the live schemas of a catalog (or one schema of it)."""
    schemas = live_objects(states).where(
        (F.col("kind") == "SCHEMA") & (F.col("cat_key") == catalog.lower())
    )
    if schema is not None:
        schemas = schemas.where(F.col("sch_key") == schema.lower())
    return (
        privileges.join(
            schemas.select("object_id", "catalog_name", F.col("object_name").alias("schema_name")),
            "object_id",
        )
        .select("catalog_name", "schema_name", "privilege_type", "inherited_from", "grantee")
        .orderBy("schema_name", "privilege_type")
    )


def show_grants(privileges: DataFrame, states: DataFrame, catalog: str) -> DataFrame:
    """Every grant bearing on the live objects of one catalog, the catalog included."""
    from castellan.functions.names import full_name

    objects = live_objects(states).where(F.col("cat_key") == catalog.lower()).select(
        "object_id",
        "object_type",
        full_name("kind", "catalog_name", "schema_name", "object_name").alias("full_name"),
    )
    return privileges.join(objects, "object_id").select(
        "object_id", "object_type", "full_name", "grantee", "privilege_type", "inherited_from"
    )


def ineffective_grants(privileges: DataFrame, states: DataFrame) -> DataFrame:
    """SELECT on tables that gives nothing: schema or catalog use is missing for the grantee."""
    live = live_objects(states)
    tables = live.where(F.col("kind").isin(*TABLE_KINDS)).select("object_id", "cat_key", "sch_key")
    selects = privileges.where(F.col("privilege_type") == "SELECT").join(tables, "object_id")

    use_schema = privileges.where(F.col("privilege_type") == "USE_SCHEMA").join(
        live.where(F.col("kind") == "SCHEMA").select("object_id", "cat_key", "sch_key"), "object_id"
    ).select("cat_key", "sch_key", "grantee").distinct()
    use_catalog = privileges.where(F.col("privilege_type") == "USE_CATALOG").join(
        live.where(F.col("kind") == "CATALOG").select("object_id", "cat_key"), "object_id"
    ).select("cat_key", "grantee").distinct()

    def holders(uses: DataFrame, keys: list[str], flag: str) -> tuple[DataFrame, DataFrame]:
        own = uses.withColumn(flag, F.lit(True))
        everyone = (
            uses.where(F.col("grantee") == EVERYONE).select(*keys).distinct()
            .withColumn(f"{flag}_all", F.lit(True))
        )
        return own, everyone

    us_own, us_all = holders(use_schema, ["cat_key", "sch_key"], "_us")
    uc_own, uc_all = holders(use_catalog, ["cat_key"], "_uc")
    checked = (
        selects.join(us_own, ["cat_key", "sch_key", "grantee"], "left")
        .join(us_all, ["cat_key", "sch_key"], "left")
        .join(uc_own, ["cat_key", "grantee"], "left")
        .join(uc_all, ["cat_key"], "left")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("_us").isNull() & F.col("_us_all").isNull(), F.lit("no_use_schema")),
            F.when(F.col("_uc").isNull() & F.col("_uc_all").isNull(), F.lit("no_use_catalog")),
        ),
        lambda r: r.isNotNull(),
    )
    return checked.select(
        "object_id", "grantee", "inherited_from", F.explode(reasons).alias("reason")
    )


def orphan_grants(grants: DataFrame, states: DataFrame, principals: DataFrame) -> DataFrame:
    """Grants in force on unknown or dropped objects, or to unknown or inactive principals."""
    objects = states.select("object_id", F.col("live").alias("_live"))
    people = principals.select(
        F.col("principal_name").alias("grantee"), F.col("active").alias("_active")
    ).groupBy("grantee").agg(F.bool_or("_active").alias("_active"))
    checked = grants.join(objects, "object_id", "left").join(people, "grantee", "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("_live").isNull(), F.lit("unknown_object")),
            F.when(~F.col("_live"), F.lit("dropped_object")),
            F.when(
                (F.col("grantee") != EVERYONE) & F.col("_active").isNull(), F.lit("unknown_principal")
            ),
            F.when(~F.col("_active"), F.lit("inactive_principal")),
        ),
        lambda r: r.isNotNull(),
    )
    return checked.select(
        "object_id", "grantee", "privilege_type", F.explode(reasons).alias("reason")
    )
