"""Who receives raw personal data despite all policies.

Users and tables are never paired as a whole. The readers of a table are counted per
schema, and so are those among them whom masks exempt. Single users only come in where a
policy names a user or group instead of everyone: they are taken off the count of the
tables it binds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE
from castellan.functions.rules import HR_GROUP
from castellan.operators import access, tags as tag_ops
from castellan.operators.estate import TABLE_KINDS, live_objects
from castellan.session import materialize


def personal_data_exposure(
    grants: DataFrame, states: DataFrame, principals: DataFrame, memberships: DataFrame, tags: DataFrame, policies: DataFrame,
    exempt_group: str = HR_GROUP,
) -> DataFrame:
    """Readers of every column tagged as personal data, and how many of them receive its raw values.

    A binding that a governed read must reject refuses the whole table to those it applies
    to; a mask hides its column from those outside ``exempt_group``.
    """
    # Folded once; from then on only tables with personal data matter.
    states = materialize(
        live_objects(states).select(
            "object_id", "live", "kind", "cat_key", "sch_key", "catalog_name", "schema_name", "object_name", "owner", "columns"
        )
    )
    tags = materialize(tags)
    columns = materialize(
        tag_ops.tagged_columns(tags.where(F.col("tag_key") == "uc_pii"), states)
        .select("object_id", "column_name", F.lower("column_name").alias("column_key"), "tag_value").distinct()
    )
    is_table = F.col("kind").isin(*TABLE_KINDS)
    states = states.where(~is_table).unionByName(states.where(is_table).join(columns, "object_id", "left_semi"))
    bindings = materialize(
        tag_ops.policy_bindings(policies, tags, states)
        .select("object_id", F.lower("column_name").alias("column_key"), F.upper(F.trim("kind")).alias("kind"), "to_principal", "status")
    )
    sources = access.read_sources(grants, states, principals, memberships, apart=(exempt_group,))
    covered = sources.parties.names.select(F.col("grantee").alias("to_principal"), "party").join(
        sources.parties.members.select("party", "member"), "party"
    ).select("to_principal", "member").distinct()
    exempt = covered.where(F.col("to_principal") == exempt_group).select("member")

    refusing = bindings.where(F.col("status") != "ok").select("object_id", "to_principal").distinct()
    masking = bindings.where(F.col("kind") == "COLUMN MASK").select("object_id", "column_key", "to_principal").distinct()
    for_all, for_some = F.col("to_principal") == EVERYONE, F.col("to_principal") != EVERYONE
    refused = refusing.where(for_some).join(covered, "to_principal").select("object_id", "member")
    masked = masking.where(for_some).join(covered, "to_principal").join(exempt, "member", "left_anti").select("object_id", "column_key", "member")

    flagged = (
        columns.select("object_id", "column_key").distinct()
        .join(masking.where(for_all).select("object_id", "column_key", F.lit(True).alias("all_masked")), ["object_id", "column_key"], "left")
        .join(refusing.where(for_all).select("object_id", F.lit(True).alias("all_refused")), "object_id", "left")
        .fillna(False, ["all_masked", "all_refused"])
    )
    # Users to take off: of all readers, or of the exempt ones where everyone else gets the mask.
    among_exempt = refused.join(exempt.withColumn("is_exempt", F.lit(True)), "member", "left").fillna(False, ["is_exempt"])
    off = materialize(
        flagged.join(among_exempt, "object_id").where("is_exempt OR NOT all_masked").select("object_id", "column_key", "member")
        .union(flagged.where("NOT all_masked").join(masked, ["object_id", "column_key"]).select("object_id", "column_key", "member"))
        .distinct()
    )
    reading = access.readers_among(off.select("object_id", "member").distinct(), sources)
    taken = off.join(reading, ["object_id", "member"]).groupBy("object_id", "column_key").agg(F.count("*").alias("taken"))

    audiences = access.source_audiences(sources)
    all_readers = access.reader_counts(sources, audiences).select("object_id", "readers")
    exempt_readers = access.reader_counts(sources, audiences, exempt_group).select("object_id", F.col("readers").alias("exempt_readers"))
    counted = (
        columns.join(flagged, ["object_id", "column_key"])
        .join(all_readers, "object_id").join(exempt_readers, "object_id").join(taken, ["object_id", "column_key"], "left")
    )
    receiving = F.when(F.col("all_masked"), F.col("exempt_readers")).otherwise(F.col("readers")) - F.coalesce("taken", F.lit(0))
    return counted.select(
        "object_id", "column_name", "tag_value", "readers",
        F.when(F.col("all_refused"), 0).otherwise(receiving).cast("bigint").alias("raw_readers"),
    )
