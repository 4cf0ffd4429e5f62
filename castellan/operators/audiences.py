"""Users whom the grants on a schema treat alike, counted together.

Spreading every grant over the members of its group gives members times grants rows, which
grows with the square of an estate whose widest groups grow with it. Here the users that the
grants of one schema can't tell apart form an audience: one row with a weight. Wide groups
are never spread. A user's set of wide groups is its kind, and a schema has one audience for
all users of a kind that none of its other grants names.

Names are replaced by numbers (``party``), so that the rows to be shuffled stay short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE
from castellan.session import materialize

#: Groups with more members than this are wide. It decides the work, never the result.
WIDE_GROUP = 200

_NO_KIND = -1  # of users in no wide group

#: Each party named in a schema becomes as many rows as it has members, so few of them already fill a task.
_NAMED_PER_TASK = 20_000


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` with a different number ``name`` for every row."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


@dataclass(frozen=True)
class Parties:
    """Users and groups by number."""

    names: DataFrame  # grantee, is_user, party: a name that is both a user's and a group's has two
    members: DataFrame  # party, member, kind, wide: the users of each party; a user is its own member
    kinds: DataFrame  # kind, party: the wide groups of each kind
    kind_sizes: DataFrame  # kind, size


def number_parties(users: DataFrame, memberships: DataFrame, wide_group: int = WIDE_GROUP, apart: tuple[str, ...] = ()) -> Parties:
    """Number users and groups; groups named in ``apart`` count as wide, so that no audience mixes members and others."""
    groups = memberships.where(F.col("group_name") != EVERYONE)
    names = numbered(
        users.select(F.col("user").alias("grantee"), F.lit(True).alias("is_user"))
        .union(groups.select("group_name", F.lit(False))).where("grantee IS NOT NULL").distinct(),
        "party",
    )
    people = names.where("is_user").select(F.col("grantee").alias("member_name"), F.col("party").alias("member"))
    listed = materialize(
        groups.select(F.col("group_name").alias("grantee"), "member_name").distinct()
        .join(people, "member_name").join(names.where("NOT is_user"), "grantee").select("grantee", "party", "member")
    )
    wide = listed.groupBy("party").agg(F.count("*").alias("size"), F.first("grantee").alias("name")).where(
        (F.col("size") > wide_group) | F.col("name").isin(*apart)
    ).select("party", F.lit(True).alias("wide"))
    sets = materialize(listed.join(wide, "party").groupBy("member").agg(F.array_sort(F.collect_set("party")).alias("parties")))
    sizes = numbered(sets.groupBy("parties").agg(F.count("*").alias("size")), "kind")
    kind_of = sets.join(sizes, "parties").select("member", "kind")
    members = materialize(
        people.select(F.col("member").alias("party"), "member")
        .unionByName(listed.select("party", "member"))
        .join(kind_of, "member", "left").join(wide, "party", "left")
        .fillna(_NO_KIND, ["kind"]).fillna(False, ["wide"]).select("party", "member", "kind", "wide")
    )
    return Parties(names, members, sizes.select("kind", F.explode("parties").alias("party")), sizes.select("kind", "size"))


def audiences(parties: Parties, named: DataFrame) -> DataFrame:
    """The audiences of every schema: (schema_id, party, audience, kind, weight), once per party that covers them.

    ``named`` has the stored (schema_id, party) that grants or ownership name in a schema.
    """
    singled_out = materialize(
        named.repartition(named.count() // _NAMED_PER_TASK + 1).join(parties.members.where("NOT wide"), "party")
        .groupBy("schema_id", "member", "kind").agg(F.array_sort(F.collect_set("party")).alias("parties"))
        .groupBy("schema_id", "kind", "parties").agg(F.count("*").alias("weight"))
    )
    counted = singled_out.groupBy("schema_id", "kind").agg(F.sum("weight").alias("counted"))
    others = (
        named.join(parties.kinds, "party").select("schema_id", "kind").distinct()
        .join(parties.kind_sizes, "kind").join(counted, ["schema_id", "kind"], "left")
        .select(
            "schema_id", "kind", F.array().cast("array<bigint>").alias("parties"),
            (F.col("size") - F.coalesce("counted", F.lit(0))).alias("weight"),
        ).where("weight > 0")
    )
    every = numbered(singled_out.unionByName(others), "audience")
    columns = ["schema_id", "party", "audience", "kind", "weight"]
    by_kind = every.join(parties.kinds, "kind").join(named, ["schema_id", "party"], "left_semi")
    return materialize(every.withColumn("party", F.explode("parties")).select(*columns).unionByName(by_kind.select(*columns)))
