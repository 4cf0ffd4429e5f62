"""Audits over the event logs: grant periods, redundant grants, function drift and untagged copies."""

import pytest

from castellan.operators import grants
from castellan.plans import access, governance
from castellan.plans.estate import busiest_schema, states
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (access.grant_history, access.GRANT_HISTORY_SQL),
        (access.redundant_grants, access.REDUNDANT_GRANTS_SQL),
        (governance.policy_function_drift, governance.POLICY_FUNCTION_DRIFT_SQL),
        (governance.untagged_copies, governance.UNTAGGED_COPIES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audits_match_sql(spark, data_dir, query, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)


def test_periods_open_once_and_end_at_the_next_revoke(spark):
    # Made-up grant log: a repeated grant, a revoke of nothing, and a privilege granted again.
    events = spark.createDataFrame(
        [
            (1, "REVOKE", "t", "ann", "SELECT"), (2, "GRANT", "t", "ann", "select"), (3, "grant", "t", "ann", "SELECT"),
            (3, "grant", "t", "ann", "SELECT"), (4, "REVOKE", "t", "ann", " SELECT"), (5, "REVOKE", "t", "ann", "SELECT"),
            (6, "GRANT", "t", "ann", "SELECT"), (7, "GRANT", "t", "bob", "USE SCHEMA"),
        ],
        "seq long, action string, object_id string, grantee string, privilege_type string",
    ).selectExpr("*", "timestamp_ntz '2025-01-01' + make_interval(0, 0, 0, cast(seq as int)) AS event_time")
    periods = grants.grant_periods(events).select("grantee", "privilege_type", "granted_seq", "revoked_seq").collect()
    assert sorted(map(tuple, periods), key=lambda p: p[2]) == [
        ("ann", "SELECT", 2, 4), ("ann", "SELECT", 6, None), ("bob", "USE_SCHEMA", 7, None),
    ]


def test_audits_of_one_place_list_all_that_reaches_it(spark, sf001):
    objects = states(spark, sf001)
    reach = grants.inherited_privileges(access.current_grants(spark, sf001), objects)
    catalog, schema = busiest_schema(objects)
    for listed, whole in [
        (access.table_privileges(spark, sf001), grants.table_privileges(reach, objects, catalog, schema)),
        (access.schema_privileges(spark, sf001), grants.schema_privileges(reach, objects, catalog)),
        (access.show_grants(spark, sf001), grants.show_grants(reach, objects, catalog)),
    ]:
        assert sorted(map(repr, listed.collect())) == sorted(map(repr, whole.collect())) != []
