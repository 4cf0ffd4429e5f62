"""Who can read what: grants, groups and ownership combined.

Reading a table needs USE_CATALOG on its catalog, USE_SCHEMA on its schema and
SELECT on the table. A user holds a privilege on an object through a grant
naming the user, a group listing the user, or ``account users`` (everyone), or
by owning the object, its schema or its catalog.

Grants to everyone are never expanded to all users. Reader counts are built
at the schema level, where catalog use, schema use and schema-wide SELECT are
decided, and only grants made directly on single tables are joined per table.
Users whom a schema's grants treat alike count as one audience. That keeps the
work proportional to the grants, not to users times tables or members times grants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE
from castellan.operators.audiences import WIDE_GROUP, Parties, audiences, number_parties, numbered
from castellan.operators.estate import TABLE_KINDS, live_objects
from castellan.session import materialize


def users_of(principals: DataFrame) -> DataFrame:
    """Principals of type USER, as a one-column ``user`` frame."""
    return principals.where(F.upper(F.trim("principal_type")) == "USER").select(
        F.col("principal_name").alias("user")
    )


def principal_groups(principals: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every user and service principal with its sorted set of groups, everyone included."""
    members = principals.where(
        F.upper(F.trim("principal_type")).isin("USER", "SERVICE_PRINCIPAL")
    ).select("principal_name")
    listed = (
        memberships.select(F.col("member_name").alias("principal_name"), "group_name")
        .join(members, "principal_name", "left_semi")
        .groupBy("principal_name")
        .agg(F.collect_set("group_name").alias("_g"))
    )
    return members.join(listed, "principal_name", "left").select(
        "principal_name",
        F.array_sort(
            F.array_union(
                F.coalesce("_g", F.array().cast("array<string>")), F.array(F.lit(EVERYONE))
            )
        ).alias("groups"),
    )


def _direct_on(grants: DataFrame, objects: DataFrame, privilege: str) -> DataFrame:
    return grants.where(F.col("privilege_type") == privilege).join(objects, "object_id")


READ_PRIVILEGES = ("USE_CATALOG", "USE_SCHEMA", "SELECT")


def access_inputs(grants: DataFrame, states: DataFrame):
    """Live catalogs, schemas and tables with their keys and owners."""
    live = live_objects(states)
    catalogs = live.where(F.col("kind") == "CATALOG").select(
        "object_id", "cat_key", F.col("owner").alias("_owner")
    )
    schemas = live.where(F.col("kind") == "SCHEMA").select(
        "object_id", "cat_key", "sch_key", F.col("owner").alias("_owner")
    )
    tables = live.where(F.col("kind").isin(*TABLE_KINDS)).select(
        "object_id", "cat_key", "sch_key", F.col("owner").alias("_owner")
    )
    return catalogs, schemas, tables


def read_basis(grants: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Live catalogs, schemas and tables, and the read-relevant grants on them.

    Both are computed once and checkpointed: every count below reads them many
    times, and they are small next to the data the estate governs.
    """
    objects = materialize(
        live_objects(states)
        .where(F.col("kind").isin("CATALOG", "SCHEMA", *TABLE_KINDS))
        .select(
            "object_id",
            F.when(F.col("kind").isin(*TABLE_KINDS), F.lit("TABLE")).otherwise(F.col("kind")).alias("level"),
            "cat_key",
            "sch_key",
            F.col("owner").alias("_owner"),
        )
    )
    on_objects = materialize(
        grants.where(F.col("privilege_type").isin(*READ_PRIVILEGES))
        .select("object_id", "grantee", "privilege_type")
        .join(objects, "object_id")
        .drop("_owner")
    )
    return objects, on_objects


@dataclass(frozen=True)
class ReadSources:
    """Where reading comes from, with catalog use, schema use and schema-wide SELECT as bits 1, 2 and 4."""

    users: DataFrame  # user
    parties: Parties  # users and groups by number, and whom they cover
    tables: DataFrame  # object_id, schema_id of live tables; null in a schema that isn't live
    held: DataFrame  # schema_id, party, _b: bits granted to a party or held by an owner, without those that everyone holds
    everyone: DataFrame  # schema_id, _e: bits held by everyone
    table_everyone: DataFrame  # object_id, _e_t: tables with SELECT for everyone
    direct: DataFrame  # object_id, schema_id, party: SELECT on single tables, by grant or as the owner, unless everyone holds it


def read_sources(grants: DataFrame, states: DataFrame, principals: DataFrame, memberships: DataFrame,
                 wide_group: int = WIDE_GROUP, apart: tuple[str, ...] = ()) -> ReadSources:
    """The bits that every party named in a schema holds, and what is granted on single tables.

    Only what a party holds beyond everyone is kept: no more parties than those have to be spread over their members.
    """
    users = materialize(users_of(principals))
    parties = number_parties(users, memberships, wide_group, apart)
    objects, on_objects = read_basis(grants, states)
    holding = objects.where(F.col("level") == "TABLE").select("cat_key", "sch_key")
    schemas = numbered(
        objects.where(F.col("level") == "SCHEMA").select("cat_key", "sch_key").distinct().join(holding, ["cat_key", "sch_key"], "left_semi"),
        "schema_id",
    )
    tables = materialize(
        objects.where(F.col("level") == "TABLE").join(schemas, ["cat_key", "sch_key"], "left").select("object_id", "schema_id", "_owner")
    )

    bit = (
        F.when(F.col("privilege_type") == "USE_CATALOG", F.lit(1))
        .when(F.col("privilege_type") == "USE_SCHEMA", F.lit(2))
        .otherwise(F.lit(4))
    )
    catalog_level = on_objects.where(F.col("level") == "CATALOG").select("cat_key", "grantee", bit.alias("_bit")).join(schemas, "cat_key")
    schema_level = on_objects.where(
        (F.col("level") == "SCHEMA") & (F.col("privilege_type") != "USE_CATALOG")
    ).select("cat_key", "sch_key", "grantee", bit.alias("_bit")).join(schemas, ["cat_key", "sch_key"])
    granted = catalog_level.select("schema_id", "grantee", "_bit").unionByName(schema_level.select("schema_id", "grantee", "_bit"))

    everyone = materialize(granted.where(F.col("grantee") == EVERYONE).groupBy("schema_id").agg(F.bit_or("_bit").alias("_e")))
    logins = parties.names.where("is_user").select(F.col("grantee").alias("_owner"), "party")
    named = parties.names.select("grantee", "party")
    catalog_owners = objects.where(F.col("level") == "CATALOG").select("cat_key", "_owner", F.lit(7).alias("_bit")).join(schemas, "cat_key")
    schema_owners = objects.where(F.col("level") == "SCHEMA").select("cat_key", "sch_key", "_owner", F.lit(6).alias("_bit")).join(
        schemas, ["cat_key", "sch_key"]
    )
    owners = catalog_owners.select("schema_id", "_owner", "_bit").unionByName(schema_owners.select("schema_id", "_owner", "_bit"))
    held = materialize(
        granted.join(named, "grantee").select("schema_id", "party", "_bit")
        .unionByName(owners.join(logins, "_owner").select("schema_id", "party", "_bit"))
        .groupBy("schema_id", "party").agg(F.bit_or("_bit").alias("_b"))
        .join(everyone, "schema_id", "left")
        .select("schema_id", "party", F.col("_b").bitwiseAND(F.bitwise_not(F.coalesce("_e", F.lit(0)))).alias("_b")).where("_b != 0")
    )
    selecting = on_objects.where((F.col("level") == "TABLE") & (F.col("privilege_type") == "SELECT")).select("object_id", "grantee")
    table_everyone = selecting.where(F.col("grantee") == EVERYONE).select("object_id").distinct().withColumn("_e_t", F.lit(True))
    direct = materialize(
        selecting.join(named, "grantee").join(tables, "object_id").select("object_id", "schema_id", "party")
        .unionByName(tables.join(logins, "_owner").select("object_id", "schema_id", "party"))
        .where("schema_id IS NOT NULL").distinct()
        .join(table_everyone, "object_id", "left_anti")
        .join(everyone.where(F.col("_e").bitwiseAND(F.lit(4)) != 0), "schema_id", "left_anti")
        .select("object_id", "schema_id", "party")
    )
    return ReadSources(users, parties, tables.select("object_id", "schema_id"), held, everyone, table_everyone, direct)


def source_audiences(sources: ReadSources) -> DataFrame:
    """The audiences of every schema, by all parties that its read privileges name."""
    return audiences(
        sources.parties, materialize(sources.held.select("schema_id", "party").union(sources.direct.select("schema_id", "party")).distinct())
    )


def table_reader_counts(grants: DataFrame, states: DataFrame, principals: DataFrame,
                        memberships: DataFrame, wide_group: int = WIDE_GROUP) -> DataFrame:
    """For every live table: how many users can read it, and whether everyone can.

    Per schema, each audience gets three bits (catalog use, schema use,
    schema-wide SELECT) from grants on the catalog and schema and from
    ownership; grants to everyone become per-schema flags. Table-level SELECT
    (direct grants and table owners) is added per table only for audiences
    the schema level does not already count.
    """
    sources = read_sources(grants, states, principals, memberships, wide_group)
    return reader_counts(sources, source_audiences(sources))


def reader_counts(sources: ReadSources, covered: DataFrame, among: str | None = None) -> DataFrame:
    """The readers of every live table; with ``among``, only members of that group count.

    ``covered`` holds the schemas' audiences. A group to count among must have been kept apart in the sources.
    """
    users, everyone = sources.users, sources.everyone
    if among is not None:
        group = sources.parties.names.where((F.col("grantee") == among) & ~F.col("is_user")).select("party")
        logins = sources.parties.names.where("is_user").select(F.col("grantee").alias("user"), F.col("party").alias("member"))
        users = users.join(logins, "user").join(sources.parties.members.join(group, "party", "left_semi"), "member", "left_semi")
        covered = covered.join(sources.parties.kinds.join(group, "party", "left_semi"), "kind", "left_semi")
    all_users = users.agg(F.count(F.lit(1)).alias("_n")).scalar()
    # Added up before the joins below, which need one row per audience.
    pairs = materialize(
        sources.held.join(covered, ["schema_id", "party"]).groupBy("schema_id", "audience", "weight").agg(F.bit_or("_b").alias("_b"))
    )

    e = F.coalesce(F.col("_e"), F.lit(0))
    in_a = ((e.bitwiseOR(F.col("_b"))).bitwiseAND(F.lit(3))) == 3
    has_sel = (F.col("_b").bitwiseAND(F.lit(4))) != 0
    per_schema = (
        pairs.join(everyone, "schema_id", "left")
        .groupBy("schema_id")
        .agg(
            F.sum(F.when(in_a, F.col("weight"))).alias("_cnt_a"),
            F.sum(F.when(in_a & has_sel, F.col("weight"))).alias("_cnt_a_sel"),
        )
    )
    schema_stats = everyone.join(per_schema, "schema_id", "full_outer")

    extra = (
        sources.direct.join(covered, ["schema_id", "party"]).select("object_id", "schema_id", "audience", "weight").distinct()
        .join(pairs.drop("weight"), ["schema_id", "audience"], "left")
        .join(everyone, "schema_id", "left")
        .where(
            ((F.coalesce("_e", F.lit(0)).bitwiseOR(F.coalesce("_b", F.lit(0)))).bitwiseAND(F.lit(3)) == 3)
            & ((F.coalesce("_b", F.lit(0)).bitwiseAND(F.lit(4))) == 0)
        )
        .groupBy("object_id")
        .agg(F.sum("weight").alias("_extra"))
    )
    e_all = F.coalesce(F.col("_e"), F.lit(0))
    everyone_ab = (e_all.bitwiseAND(F.lit(3))) == 3
    everyone_sel = ((e_all.bitwiseAND(F.lit(4))) != 0) | F.coalesce("_e_t", F.lit(False))
    size_a = F.when(everyone_ab, all_users).otherwise(F.coalesce("_cnt_a", F.lit(0)))
    readers = F.when(everyone_sel, size_a).otherwise(
        F.coalesce("_cnt_a_sel", F.lit(0)) + F.coalesce("_extra", F.lit(0))
    )
    return (
        sources.tables
        .join(schema_stats, "schema_id", "left")
        .join(sources.table_everyone, "object_id", "left")
        .join(extra, "object_id", "left")
        .select(
            "object_id",
            readers.cast("bigint").alias("readers"),
            (everyone_ab & everyone_sel).alias("open_to_all"),
        )
    )


def readers_among(pairs: DataFrame, sources: ReadSources) -> DataFrame:
    """Those of the distinct (object_id, member) ``pairs`` in which the user can read the table.

    Every pair looks up the few parties of its user.
    """
    through = (
        pairs.join(sources.tables, "object_id").join(sources.parties.members.select("party", "member"), "member")
        .join(sources.held, ["schema_id", "party"], "left")
        .join(sources.direct.select("object_id", "party", F.lit(True).alias("_direct")), ["object_id", "party"], "left")
        .groupBy("object_id", "schema_id", "member").agg(F.bit_or("_b").alias("_b"), F.bool_or("_direct").alias("_direct"))
    )
    joined = through.join(sources.everyone, "schema_id", "left").join(sources.table_everyone, "object_id", "left")
    bits = F.coalesce("_e", F.lit(0)).bitwiseOR(F.coalesce("_b", F.lit(0)))
    selects = (bits.bitwiseAND(F.lit(4)) != 0) | F.coalesce("_e_t", "_direct", F.lit(False))
    return joined.where((bits.bitwiseAND(F.lit(3)) == 3) & selects).select("object_id", "member")


def user_access(grants: DataFrame, states: DataFrame, memberships: DataFrame, login: str,
                object_ids: list[str] | None = None) -> DataFrame:
    """For one login: every live table where it holds some prerequisite, and what is missing.

    ``object_ids`` limits the answer to those tables (a governed read checks one).
    """
    catalogs, schemas, tables = access_inputs(grants, states)
    if object_ids is not None:
        tables = tables.where(F.col("object_id").isin(*object_ids))
    mine = (
        memberships.where(F.col("member_name") == login)
        .select(F.col("group_name").alias("grantee"))
        .unionByName(grants.sparkSession.createDataFrame([(login,), (EVERYONE,)], "grantee string"))
        .distinct()
    )
    held = grants.join(mine, "grantee", "left_semi")

    def flag(objects: DataFrame, keys: list[str], privilege: str, name: str) -> DataFrame:
        by_grant = _direct_on(held, objects.select("object_id", *keys), privilege).select(*keys)
        by_owner = objects.where(F.col("_owner") == login).select(*keys)
        return by_grant.unionByName(by_owner).distinct().withColumn(name, F.lit(True))

    owned_catalogs = catalogs.where(F.col("_owner") == login).select("cat_key").distinct()
    owned_schemas = schemas.where(F.col("_owner") == login).select("cat_key", "sch_key").distinct()
    uc = flag(catalogs, ["cat_key"], "USE_CATALOG", "_uc")
    us_schema = flag(schemas, ["cat_key", "sch_key"], "USE_SCHEMA", "_us")
    us_catalog = _direct_on(held, catalogs.select("object_id", "cat_key"), "USE_SCHEMA").select("cat_key")
    us_catalog = us_catalog.unionByName(owned_catalogs).distinct().withColumn("_us_c", F.lit(True))
    sel_schema = (
        _direct_on(held, schemas.select("object_id", "cat_key", "sch_key"), "SELECT")
        .select("cat_key", "sch_key").unionByName(owned_schemas).distinct()
        .withColumn("_sel_s", F.lit(True))
    )
    sel_catalog = (
        _direct_on(held, catalogs.select("object_id", "cat_key"), "SELECT").select("cat_key")
        .unionByName(owned_catalogs).distinct().withColumn("_sel_c", F.lit(True))
    )
    sel_table = (
        _direct_on(held, tables.select("object_id"), "SELECT").select("object_id")
        .unionByName(tables.where(F.col("_owner") == login).select("object_id"))
        .distinct().withColumn("_sel_t", F.lit(True))
    )
    schema_present = schemas.select("cat_key", "sch_key").distinct().withColumn("_s_live", F.lit(True))
    joined = (
        tables.select("object_id", "cat_key", "sch_key")
        .join(uc, "cat_key", "left")
        .join(us_schema, ["cat_key", "sch_key"], "left")
        .join(us_catalog, "cat_key", "left")
        .join(schema_present, ["cat_key", "sch_key"], "left")
        .join(sel_schema, ["cat_key", "sch_key"], "left")
        .join(sel_catalog, "cat_key", "left")
        .join(sel_table, "object_id", "left")
    )
    has_uc = F.coalesce("_uc", F.lit(False))
    has_us = F.coalesce("_us", F.lit(False)) | (
        F.coalesce("_us_c", F.lit(False)) & F.coalesce("_s_live", F.lit(False))
    )
    has_sel = (
        F.coalesce("_sel_t", F.lit(False))
        | F.coalesce("_sel_s", F.lit(False))
        | F.coalesce("_sel_c", F.lit(False))
    )
    missing = (
        F.when(~has_uc, "USE_CATALOG").when(~has_us, "USE_SCHEMA").when(~has_sel, "SELECT")
    )
    return joined.where(has_uc | has_us | has_sel).select(
        "object_id", (has_uc & has_us & has_sel).alias("can_read"), missing.alias("missing")
    )
