"""How each grant or revoke event changed who can read what.

Every event decides one grant (object, grantee, privilege), and adding a grant
can only add readable (user, table) pairs while removing one can only remove
them. So the pairs an event gains or loses equal the change it causes in the
total number of readable pairs, and only that total has to be followed over
time.

The total is kept per schema, never per user and table:

* Users whom the grants on a schema treat alike at any time are one audience,
  which counts as often as it has users.
* For every audience covered by a grant or by ownership, a 3-bit pattern says
  whether it holds catalog use, schema use and schema-wide SELECT. A running
  count of its sources over event order says when each bit switches; the
  pattern is the running sum of switched bit values.
* Per (table, audience), direct SELECT (table grants, the table's owner) counts
  only while no grant to everyone covers the table; ``m`` is how many such
  tables of the schema the audience reads directly.
* Grants to everyone are per-schema bit flags and a per-schema count of
  tables open to everyone.

From the number of users per pattern, the sum of ``m`` per pattern, the flags
and the table counts, each schema's readable pairs follow by a closed formula
after every event that touches it; summing the per-schema changes per event
gives gained or lost. All steps are joins, aggregations and running sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import EVERYONE, normalize_action, normalize_privilege
from castellan.operators.access import users_of
from castellan.operators.audiences import WIDE_GROUP, audiences, number_parties, numbered
from castellan.operators.estate import TABLE_KINDS, live_objects
from castellan.operators.ordered import running_by_key, running_totals
from castellan.session import materialize

_BITS = {"USE_CATALOG": 1, "USE_SCHEMA": 2, "SELECT": 4}
_PATTERNS = range(8)
_STATIC = -1  # ownership holds before the first event


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def grant_flips(grant_events: DataFrame, privileges: tuple[str, ...]) -> DataFrame:
    """Events that switch a grant of ``privileges`` on or off: (seq, object_id, grantee, privilege_type, sign)."""
    events = grant_events.dropDuplicates(["seq"]).select(
        "seq",
        "object_id",
        "grantee",
        normalize_privilege("privilege_type").alias("privilege_type"),
        (normalize_action("action") == "GRANT").alias("_on"),
    ).where(F.col("privilege_type").isin(*privileges))
    ordered = running_by_key(
        events, ["object_id", "grantee", "privilege_type"], "seq", lags=("_on",)
    )
    return (
        ordered.withColumn("_before", F.coalesce(F.col("_on_prev"), F.lit(False)))
        .where(F.col("_on") != F.col("_before"))
        .select("seq", "object_id", "grantee", "privilege_type",
                F.when(F.col("_on"), 1).otherwise(-1).alias("sign"))
    )


def _switches(deltas: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Where the number of active sources per ``keys`` crosses between 0 and 1.

    ``deltas`` has keys, seq and ``value`` (+1 or -1 per source change).
    Returns keys, seq, ``_switch`` (+1 on, -1 off) and ``_first``, true for one switch per key:
    sources are added before they are removed, so a key's first change switches it on.
    """
    running = running_totals(deltas.withColumnRenamed(value, "_d"), keys, "seq", sums=("_d",)).withColumn(
        "_was", F.col("_d_run") - F.col("_d")
    )
    on, was = F.col("_d_run") > 0, F.col("_was") > 0
    return running.where(on != was).select(
        *keys, "seq", F.when(on, 1).otherwise(-1).alias("_switch"), F.col("seq_prev").isNull().alias("_first")
    )


def access_change_log(grant_events: DataFrame, states: DataFrame, principals: DataFrame,
                      memberships: DataFrame, wide_group: int = WIDE_GROUP) -> DataFrame:
    """(seq, gained, lost) for every grant event that changes the readable (user, table) pairs."""
    # Every per-key timeline below has at most one row per event, plus one for ownership.
    users = materialize(users_of(principals))
    parties = number_parties(users, memberships, wide_group)
    all_users = users.agg(F.count(F.lit(1))).scalar()
    live = materialize(
        live_objects(states).where(F.col("kind").isin("CATALOG", "SCHEMA", *TABLE_KINDS))
        .select("object_id", "kind", "cat_key", "sch_key", "owner")
    )
    catalogs = live.where(F.col("kind") == "CATALOG").select("object_id", "cat_key", "owner")
    schema_objects = live.where(F.col("kind") == "SCHEMA").select("object_id", "cat_key", "sch_key", "owner")
    schemas = numbered(schema_objects.select("cat_key", "sch_key").distinct(), "schema_id")
    tables = numbered(
        live.where(F.col("kind").isin(*TABLE_KINDS))
        .join(schemas, ["cat_key", "sch_key"]).select("object_id", "schema_id", "owner"),
        "table_id",
    )
    flips = materialize(grant_flips(grant_events, tuple(_BITS)))
    bit = F.create_map(*[x for k, v in _BITS.items() for x in (F.lit(k), F.lit(v))])[F.col("privilege_type")]
    named = parties.names.select("grantee", "party")
    logins = parties.names.where("is_user").select(F.col("grantee").alias("owner"), "party")
    static = {"seq": F.lit(_STATIC).cast("bigint"), "sign": F.lit(1)}

    # Source changes at schema level: grants on catalogs reach every schema of the catalog.
    in_catalogs = catalogs.join(schemas, "cat_key").select("object_id", "schema_id", "owner")
    in_schemas = schema_objects.join(schemas, ["cat_key", "sch_key"]).select("object_id", "schema_id", "owner")
    container = materialize(_union([
        df.select("schema_id", "grantee", bit.alias("bit"), "seq", "sign")
        for df in (
            flips.join(in_catalogs, "object_id"),
            flips.where(F.col("privilege_type") != "USE_CATALOG").join(in_schemas, "object_id"),
        )
    ]))
    owner_bits = _union([
        df.select("schema_id", "owner", F.explode(F.array(*map(F.lit, bits))).alias("bit"))
        for df, bits in ((in_catalogs, (1, 2, 4)), (in_schemas, (2, 4)))
    ]).join(logins, "owner").withColumns(static)
    held = materialize(_union([
        df.select("schema_id", "party", "bit", "seq", "sign") for df in (container.join(named, "grantee"), owner_bits)
    ]))

    # Table level: direct SELECT per table, and SELECT to everyone per table.
    on_tables = flips.where(F.col("privilege_type") == "SELECT").join(
        tables.select("object_id", "table_id", "schema_id"), "object_id"
    )
    open_steps = on_tables.where(F.col("grantee") == EVERYONE).select(
        "table_id", "schema_id", "seq", F.col("sign").alias("_open")
    )
    direct = materialize(_union([
        df.select("table_id", "schema_id", "party", "seq", "sign")
        for df in (on_tables.join(named, "grantee"), tables.join(logins, "owner").withColumns(static))
    ]))

    # From here on, users come as the audiences of each schema, with their number as weight.
    covered = audiences(
        parties, materialize(held.select("schema_id", "party").union(direct.select("schema_id", "party")).distinct())
    ).drop("kind")
    audience = ["schema_id", "audience", "weight"]
    pattern_steps = _switches(held.join(covered, ["schema_id", "party"]), [*audience, "bit"], "sign").select(
        *audience, "seq", (F.col("bit") * F.col("_switch")).alias("_dp"), F.lit(0).alias("_dm")
    )
    everyone_steps = _switches(
        container.where(F.col("grantee") == EVERYONE), ["schema_id", "bit"], "sign"
    ).select("schema_id", "seq", (F.col("bit") * F.col("_switch")).alias("_de"))

    direct_steps = materialize(_switches(direct.join(covered, ["schema_id", "party"]), ["table_id", *audience], "sign"))
    direct_audiences = direct_steps.where("_first").select("table_id", "audience", "weight")
    per_pair = _union([
        direct_steps.select("table_id", *audience, "seq", F.col("_switch").alias("_dd"), F.lit(0).alias("_do")),
        open_steps.join(direct_audiences, "table_id").select(
            "table_id", *audience, "seq", F.lit(0).alias("_dd"), F.col("_open").alias("_do")
        ),
    ])

    def reads_directly(direct, opened):
        return ((direct > 0) & (opened <= 0)).cast("int")

    counted = (
        running_totals(per_pair, ["table_id", *audience], "seq", sums=("_dd", "_do"))
        .withColumn("_i", reads_directly(F.col("_dd_run"), F.col("_do_run")))
        .withColumn(
            "_di",
            F.col("_i") - reads_directly(F.col("_dd_run") - F.col("_dd"), F.col("_do_run") - F.col("_do")),
        )
        .where(F.col("_di") != 0)
    )
    m_steps = counted.select(*audience, "seq", F.lit(0).alias("_dp"), F.col("_di").alias("_dm"))
    open_counts = open_steps.select("schema_id", "seq", F.col("_open").alias("_dt"))

    # Per audience: pattern and direct-table count after each change, as per-schema deltas.
    states_u = (
        running_totals(pattern_steps.unionByName(m_steps), audience, "seq", sums=("_dp", "_dm"))
        .withColumnsRenamed({"_dp_run": "_p", "_dm_run": "_m"})
        .withColumn("_p0", F.col("_p") - F.col("_dp"))
        .withColumn("_m0", F.col("_m") - F.col("_dm"))
    )
    deltas = []
    for p in _PATTERNS:
        now, before = (F.col("_p") == p).cast("int"), (F.col("_p0") == p).cast("int")
        deltas += [
            (F.col("weight") * (now - before)).alias(f"_c{p}"),
            (F.col("weight") * (F.col("_m") * now - F.col("_m0") * before)).alias(f"_s{p}"),
        ]
    per_schema_users = states_u.select("schema_id", "seq", *deltas)

    zero = {f"_c{p}": 0 for p in _PATTERNS} | {f"_s{p}": 0 for p in _PATTERNS} | {"_de": 0, "_dt": 0}

    def padded(df: DataFrame) -> DataFrame:
        return df.select(
            "schema_id", "seq",
            *[F.col(c) if c in df.columns else F.lit(v).alias(c) for c, v in zero.items()],
        )

    timeline = (
        _union([padded(per_schema_users), padded(everyone_steps), padded(open_counts)])
        .groupBy("schema_id", "seq")
        .agg(*[F.sum(c).alias(c) for c in zero])
    )
    table_counts = tables.groupBy("schema_id").agg(F.count(F.lit(1)).alias("_tables"))
    running = running_by_key(timeline, ["schema_id"], "seq", sums=tuple(zero)).join(table_counts, "schema_id")

    def readable_pairs(value) -> Column:
        """Readable pairs of a schema from its state; ``value(name)`` gives one state column."""
        e = value("_de")
        everyone_ab = (e.bitwiseAND(F.lit(3))) == 3

        def holds_a(p: int) -> Column:
            return (e.bitwiseOR(F.lit(p)).bitwiseAND(F.lit(3))) == 3

        def total(patterns, prefix: str) -> Column:
            return reduce(
                lambda x, y: x + y,
                [F.when(holds_a(p), value(f"{prefix}{p}")).otherwise(0) for p in patterns],
            )

        size_a = F.when(everyone_ab, F.lit(all_users)).otherwise(total(range(1, 8), "_c"))
        count_a_sel = total((4, 5, 6, 7), "_c")
        extra = total((0, 1, 2, 3), "_s")
        tables_n, opened = F.col("_tables"), value("_dt")
        return F.when((e.bitwiseAND(F.lit(4))) != 0, tables_n * size_a).otherwise(
            opened * size_a + (tables_n - opened) * count_a_sel + extra
        ).cast("bigint")

    def after(name: str) -> Column:
        return F.col(f"{name}_run")

    def before(name: str) -> Column:
        return F.col(f"{name}_run") - F.col(name)

    changes = running.select(
        "seq", (readable_pairs(after) - readable_pairs(before)).alias("_change")
    )
    per_event = (
        changes.where(F.col("seq") != _STATIC)
        .groupBy("seq")
        .agg(F.sum("_change").alias("_change"))
        .where(F.col("_change") != 0)
    )
    return per_event.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.greatest(F.col("_change"), F.lit(0)).cast("bigint").alias("gained"),
        F.greatest(-F.col("_change"), F.lit(0)).cast("bigint").alias("lost"),
    )
