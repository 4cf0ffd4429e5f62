"""Users counted together must give what counting them one by one gives."""

from castellan.operators import access, access_log, audiences


def _estate(spark):
    """One schema with two tables, and made-up users a to e in two groups that count as wide here and a narrow one."""
    states = spark.createDataFrame(
        [("C", "CATALOG", "c", None, "x"), ("S", "SCHEMA", "c", "s", "x"), ("T1", "TABLE", "c", "s", "x"), ("T2", "TABLE", "c", "s", "d")],
        "object_id string, kind string, cat_key string, sch_key string, owner string",
    ).selectExpr("*", "true AS live")
    principals = spark.createDataFrame([(u, "USER") for u in "abcde"], "principal_name string, principal_type string")
    members = spark.createDataFrame(
        [("g", "a"), ("g", "b"), ("g", "c"), ("h", "c"), ("h", "d"), ("solo", "e")], "group_name string, member_name string"
    )
    return states, principals, members


def test_readers_through_wide_groups(spark):
    grants = spark.createDataFrame(
        [("C", "account users", "USE_CATALOG"), ("S", "g", "USE_SCHEMA"), ("S", "h", "USE_SCHEMA"), ("S", "solo", "USE_SCHEMA"),
         ("T1", "h", "SELECT"), ("S", "a", "SELECT"), ("T2", "solo", "SELECT")],
        "object_id string, grantee string, privilege_type string",
    )
    found = access.table_reader_counts(grants, *_estate(spark), wide_group=1).collect()
    assert sorted(map(tuple, found)) == [("T1", 3, False), ("T2", 3, False)]  # a, c, d and a, d, e


def test_only_what_a_group_holds_beyond_everyone_is_spread(spark):
    grants = spark.createDataFrame(
        [("C", "account users", "USE_CATALOG"), ("C", "g", "USE_CATALOG"), ("S", "g", "USE_SCHEMA"), ("S", "account users", "SELECT"),
         ("T1", "g", "SELECT"), ("T1", "h", "SELECT")],
        "object_id string, grantee string, privilege_type string",
    )
    sources = access.read_sources(grants, *_estate(spark))
    assert [row._b for row in sources.held.collect()] == [2] and sources.direct.isEmpty()
    found = access.reader_counts(sources, access.source_audiences(sources)).collect()
    assert sorted(map(tuple, found)) == [("T1", 3, False), ("T2", 3, False)]  # a, b, c


def test_changes_through_wide_groups(spark):
    events = spark.createDataFrame(
        [(1, "GRANT", "USE CATALOG", "C", "account users"), (2, "GRANT", "USE_SCHEMA", "S", "g"), (3, "GRANT", "SELECT", "T1", "g"),
         (4, "GRANT", "SELECT", "T1", "h"), (5, "GRANT", "USE_SCHEMA", "S", "h"), (6, "GRANT", "SELECT", "S", "a"),
         (7, "GRANT", "USE_SCHEMA", "S", "solo"), (8, "GRANT", "SELECT", "T2", "solo"), (9, "REVOKE", "SELECT", "T1", "g")],
        "seq bigint, action string, privilege_type string, object_id string, grantee string",
    )
    found = access_log.access_change_log(events, *_estate(spark), wide_group=1).collect()
    assert sorted(map(tuple, found)) == [(3, 3, 0), (5, 2, 0), (6, 1, 0), (8, 1, 0), (9, 0, 1)]


def test_members_of_a_wide_group_share_an_audience(spark):
    # Made-up logins: 300 members of one group, two of whom are also named on their own.
    users = spark.range(300).selectExpr("concat('user', id) AS user")
    parties = audiences.number_parties(users, users.selectExpr("'all_staff' AS group_name", "user AS member_name"))
    named = parties.names.where("grantee IN ('all_staff', 'user1', 'user2')").selectExpr("explode(sequence(1, 50)) AS schema_id", "party")
    found = audiences.audiences(parties, named).select("schema_id", "audience", "weight").distinct()
    per_schema = {}
    for row in found.collect():
        per_schema.setdefault(row.schema_id, []).append(row.weight)
    assert len(per_schema) == 50 and all(sorted(w) == [1, 1, 298] for w in per_schema.values())
