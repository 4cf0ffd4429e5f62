import pytest
from pyspark.sql import functions as F

from castellan.functions import rules
from castellan.functions.rules import MASK_TEXT
from castellan.operators import estate, grants, policies, tags
from castellan.plans import governance
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (governance.current_tags, governance.CURRENT_TAGS_SQL),
        (governance.dangling_tags, governance.DANGLING_TAGS_SQL),
        (governance.match_has_tag, governance.MATCH_HAS_TAG_SQL),
        (governance.match_has_tag_value, governance.MATCH_HAS_TAG_VALUE_SQL),
        (governance.policy_bindings, governance.POLICY_BINDINGS_SQL),
        (governance.unprotected_sensitive_columns, governance.UNPROTECTED_SENSITIVE_SQL),
        (governance.reader_visibility_matrix, governance.READER_VISIBILITY_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_reports_match_sql(spark, data_dir, query, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_for_a_plain_reader(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    reader = governance.plain_reader(spark, root)
    assert_same(governance.filter_nation_rule(spark, root, reader), root,
                governance.filter_nation_sql(False))
    assert_same(governance.mask_address_rule(spark, root, reader), root,
                governance.mask_address_sql(False))


def test_publish_governed_copies(spark, sf0001):
    out = {(r.reader_class, r.table_name): r for r in
           governance.publish_governed_copies(spark, sf0001).collect()}
    assert len(out) == 8
    assert out[("none", "customers")].raw_addresses == 0
    assert out[("geo", "customers")].raw_addresses == 0
    assert out[("hr_admin", "customers")].raw_addresses > 0
    assert out[("both", "suppliers")].row_count == out[("geo", "suppliers")].row_count
    assert out[("none", "suppliers")].row_count == out[("hr_admin", "suppliers")].row_count
    assert out[("none", "suppliers")].row_count <= out[("geo", "suppliers")].row_count


def _state(spark):
    # Made-up estate: one catalog, one schema, a suppliers and a customers table.
    cols = "array<struct<name:string,type:string,comment:string>>"
    objects = spark.createDataFrame(
        [
            (1, "CREATE", "c1", "CATALOG", "demo", None, "demo", "admin@x", None),
            (2, "CREATE", "s1", "SCHEMA", "demo", "sales", "sales", "admin@x", None),
            (3, "CREATE", "t1", "TABLE", "demo", "sales", "suppliers", "admin@x",
             [("s_suppkey", "bigint", None), ("N_NAME", "string", None)]),
            (4, "CREATE", "t2", "TABLE", "demo", "sales", "customers", "admin@x",
             [("c_custkey", "bigint", None), ("c_address", "string", None)]),
            (5, "CREATE", "f1", "FUNCTION", "demo", "sales", "filter_nation", "admin@x", None),
            (6, "CREATE", "f2", "FUNCTION", "demo", "sales", "mask_address", "admin@x", None),
        ],
        f"seq long, action string, object_id string, object_type string, catalog_name string, "
        f"schema_name string, object_name string, owner string, columns {cols}",
    ).withColumn("event_time", F.current_timestamp().cast("timestamp_ntz"))
    st = estate.object_states(objects)
    grant_events = spark.createDataFrame(
        [
            (1, "GRANT", "USE CATALOG", "c1", "account users"),
            (2, "GRANT", "use_schema", "s1", "account users"),
            (3, "GRANT", "SELECT", "s1", "account users"),
            (4, "REVOKE", "SELECT", "s1", "account users"),
            (5, "GRANT", "SELECT", "s1", "geo"),
            (6, "GRANT", "SELECT", "s1", "hr_admin"),
            (7, "GRANT", "SELECT", "s1", "ana@x"),
        ],
        "seq long, action string, privilege_type string, object_id string, grantee string",
    ).withColumn("event_time", F.current_timestamp().cast("timestamp_ntz"))
    tag_events = spark.createDataFrame(
        [
            (1, "SET", "t1", "n_name", "uc_geo", None),
            (2, "SET", "t2", "c_address", "uc_pii", "address"),
            (3, "SET", "t2", None, "uc_geo", None),
        ],
        "seq long, action string, object_id string, column_name string, tag_key string, tag_value string",
    )
    pol = spark.createDataFrame(
        [
            ("nation_filter", "demo", "sales", "ROW FILTER", "demo.sales.filter_nation",
             "account users", "uc_geo", None),
            ("mask_address", "demo", "sales", "COLUMN MASK", "demo.sales.mask_address",
             "account users", "uc_pii", "address"),
        ],
        "policy_name string, catalog_name string, schema_name string, kind string, "
        "function_name string, to_principal string, match_tag_key string, match_tag_value string",
    )
    members = spark.createDataFrame(
        [("geo", "gil@x"), ("hr_admin", "hal@x"), ("geo", "bea@x"), ("hr_admin", "bea@x")],
        "group_name string, member_name string",
    )
    return policies.GovernanceState(
        st, grants.current_grants(grant_events), tags.current_tags(tag_events), pol, members,
        {"demo.sales.filter_nation": rules.filter_nation, "demo.sales.mask_address": rules.mask_address},
    )


def test_governed_read_per_reader(spark):
    state = _state(spark)
    # Made-up supplier and customer rows, including nulls and odd spellings.
    suppliers = spark.createDataFrame(
        [(1, "CANADA"), (2, "UNITED STATES"), (3, "KELDOR"), (4, None), (5, " CANADA")],
        "s_suppkey long, n_name string",
    )
    customers = spark.createDataFrame(
        [(1, "1 Elm Street"), (2, None), (3, "3 Oak Road")], "c_custkey long, c_address string"
    )
    seen = {
        r: (
            policies.governed_read(suppliers, "t1", r, state).count(),
            sorted(x.c_address or "" for x in policies.governed_read(customers, "t2", r, state).collect()),
        )
        for r in ("ana@x", "gil@x", "hal@x", "bea@x")
    }
    masked = [MASK_TEXT] * 3
    raw = sorted(["1 Elm Street", "", "3 Oak Road"])
    assert seen["ana@x"] == (2, masked)
    assert seen["gil@x"] == (5, masked)
    assert seen["hal@x"] == (2, raw)
    assert seen["bea@x"] == (5, raw)

    with pytest.raises(policies.AccessDenied):
        policies.governed_read(suppliers, "t1", "nobody@x", state)

    # A filter the reader adds on the masked column sees the masked value.
    masked_view = policies.governed_read(customers, "t2", "ana@x", state)
    assert masked_view.where(F.col("c_address") == "1 Elm Street").count() == 0


def test_governed_read_plan_has_no_shuffle_or_python(spark, tmp_path):
    state = _state(spark)
    # Made-up supplier rows stored as Parquet, so the scan can take pushed filters.
    spark.range(10).select(F.col("id").alias("s_suppkey"), F.lit("CANADA").alias("n_name")).write.parquet(
        str(tmp_path / "s")
    )
    suppliers = spark.read.parquet(str(tmp_path / "s"))
    plan = policies.governed_read(suppliers, "t1", "ana@x", state)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(n_name" in plan


def test_conflicting_masks_fail_the_read(spark):
    state = _state(spark)
    extra = spark.createDataFrame(
        [("other_mask", "demo", "sales", "COLUMN MASK", "demo.sales.other", "account users",
          "uc_pii", None)],
        state.policies.schema,
    )
    state.policies = state.policies.unionByName(extra)
    customers = spark.createDataFrame([(1, "x")], "c_custkey long, c_address string")
    with pytest.raises(policies.PolicyError):
        policies.governed_read(customers, "t2", "ana@x", state)


def test_policies_call_functions_defined_in_the_session(spark):
    state = _state(spark)
    state.rules = {}
    # A rule and rows made up for this test.
    rules.define_function(
        spark, "demo.sales.filter_nation", "nation STRING, reader_groups ARRAY<STRING>",
        "array_contains(reader_groups, 'geo') OR nation = 'KELDOR'",
    )
    suppliers = spark.createDataFrame([(1, "CANADA"), (2, "KELDOR"), (3, None)], "s_suppkey long, n_name string")
    assert [r.s_suppkey for r in policies.governed_read(suppliers, "t1", "ana@x", state).collect()] == [2]
    assert policies.governed_read(suppliers, "t1", "gil@x", state).count() == 3
    customers = spark.createDataFrame([(1, "1 Elm Street")], "c_custkey long, c_address string")
    with pytest.raises(policies.PolicyError, match="mask_address"):
        policies.governed_read(customers, "t2", "ana@x", state)


def test_sql_rule_functions_match_column_rules(spark):
    from castellan.functions.rules import define_function, filter_nation, mask_address

    define_function(
        spark, "filter_nation_rule", "nation STRING, groups ARRAY<STRING>",
        "IF(array_contains(groups, 'geo'), true, nation IN ('UNITED STATES', 'CANADA'))",
    )
    define_function(
        spark, "mask_address_rule", "address STRING, groups ARRAY<STRING>",
        "IF(array_contains(groups, 'hr_admin'), address, 'XXX Masked Address')",
    )
    # Made-up rows.
    df = spark.createDataFrame([("CANADA",), ("KELDOR",), (None,)], "v string")
    df.createOrReplaceTempView("rule_input")
    for groups in ([], ["geo"], ["hr_admin"]):
        literal = "array(" + ", ".join(f"'{g}'" for g in groups) + ")" if groups else "array()"
        via_sql = spark.sql(
            f"SELECT v, filter_nation_rule(v, {literal}) AS f, mask_address_rule(v, {literal}) AS m "
            "FROM rule_input"
        ).collect()
        via_py = df.select("v", filter_nation(F.col("v"), groups).alias("f"),
                           mask_address(F.col("v"), groups).alias("m")).collect()
        assert sorted(map(tuple, via_sql), key=repr) == sorted(map(tuple, via_py), key=repr)


def test_schema_drift_alerts(spark):
    from castellan.operators import estate, tags as tag_ops

    cols = "array<struct<name:string,type:string,comment:string>>"
    # Made-up history: a replace drops 'email' and retypes 'zip'.
    objects = spark.createDataFrame(
        [
            (1, "CREATE", "t1", "TABLE", "demo", "sales", "people",
             [("id", "bigint", None), ("email", "string", None), ("zip", "int", None)]),
            (2, "REPLACE", "t1", "TABLE", "demo", "sales", "people",
             [("id", "bigint", None), ("zip", "string", None)]),
        ],
        f"seq long, action string, object_id string, object_type string, catalog_name string, "
        f"schema_name string, object_name string, columns {cols}",
    ).withColumn("event_time", F.current_timestamp().cast("timestamp_ntz"))
    tag_events = spark.createDataFrame(
        [(1, "SET", "t1", "Email", "uc_pii", "email"), (2, "SET", "t1", "zip", "class", "internal"),
         (3, "SET", "t1", "id", "class", "public")],
        "seq long, action string, object_id string, column_name string, tag_key string, tag_value string",
    )
    policies_df = spark.createDataFrame(
        [("mask_email", "DEMO", "sales", "COLUMN MASK", "demo.sales.m", "account users", "uc_pii", None)],
        "policy_name string, catalog_name string, schema_name string, kind string, "
        "function_name string, to_principal string, match_tag_key string, match_tag_value string",
    )
    changes = estate.column_changes(objects)
    got = sorted(
        (r.column_name, r.change, r.tag_key, r.bound_policies)
        for r in tag_ops.schema_drift_alerts(
            changes, tag_ops.current_tags(tag_events), estate.object_states(objects), policies_df
        ).collect()
    )
    assert got == [("email", "removed", "uc_pii", 1), ("zip", "retyped", "class", 0)]
    other_value = policies_df.withColumn("match_tag_value", F.lit("phone"))
    got = sorted(
        (r.column_name, r.bound_policies)
        for r in tag_ops.schema_drift_alerts(
            changes, tag_ops.current_tags(tag_events), estate.object_states(objects), other_value
        ).collect()
    )
    assert got == [("email", 0), ("zip", 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift_alerts_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(governance.schema_drift_alerts(spark, root), root, governance.SCHEMA_DRIFT_ALERTS_SQL)
