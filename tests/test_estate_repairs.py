"""Jobs that repair the estate, and what landing files fed."""

import pytest
from pyspark.sql import functions as F

from castellan.operators import impact, quality
from castellan.plans import access, estate
from castellan.session import job_folder
from castellan.sources.event_logs import new_log
from castellan.sources.landing import with_stored_folder
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run_repairs_all_lineage(spark, data_dir, scale):
    root, log = f"{data_dir}/{scale}", new_log()
    restored = estate.restore_broken_upstreams(spark, root, log)
    assert_same(restored, root, estate.BROKEN_UPSTREAMS_SQL)
    assert estate.drop_impact(spark, root, log).isEmpty()
    live = estate.table_inventory(spark, root, log=log)
    assert restored.join(live, "object_id", "left_anti").isEmpty()
    assert estate.restore_broken_upstreams(spark, root, log).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_active_user_gets_a_workspace(spark, data_dir, scale):
    root, log = f"{data_dir}/{scale}", new_log()
    created = estate.provision_workspaces(spark, root, log)
    assert_same(created, root, estate.MISSING_WORKSPACE_SQL)
    setup = estate.workspace_setup_check(spark, root, log)
    assert setup.where("NOT (has_catalog AND has_sales_schema AND has_tracking_volume)").isEmpty()
    before, after = access.current_grants(spark, root), access.current_grants(spark, root, log=log)
    added = after.select("object_id", "grantee", "privilege_type").exceptAll(before.select("object_id", "grantee", "privilege_type"))
    catalogs = estate.states(spark, root, log).where("kind = 'CATALOG'").select("object_id", "object_name")
    got = {(r.object_name, r.grantee, r.privilege_type) for r in added.join(catalogs, "object_id").collect()}
    new = created.where("object_type = 'CATALOG'").collect()
    assert got == {(r.catalog_name, r.owner, right) for r in new for right in ("USE_CATALOG", "BROWSE")}
    assert estate.provision_workspaces(spark, root, log).isEmpty()


def test_tables_without_file_names_report_the_files_they_are_stored_in(spark):
    folder = job_folder(spark, "test-stored-files")
    for name, rows in {"a": [1, 1, 2], "b": [None, 3]}.items():
        spark.createDataFrame([(k,) for k in rows], "k long").coalesce(1).write.parquet(f"{folder}/delivery={name}")
    stored = spark.read.parquet(folder)
    found = quality.file_lineage(stored.select("k"), "numbers", "k").collect()
    assert sorted((r.source_file.split("delivery=")[1][0], r.rows, r.distinct_keys) for r in found) == [("a", 3, 2), ("b", 2, 1)]
    assert all(r.file_time for r in found)
    per_folder = with_stored_folder(stored).groupBy("source_file").count().collect()
    assert {r.source_file: r["count"] for r in per_folder} == {"a": 3, "b": 2}


def test_files_and_what_they_fed(spark):
    """Made-up deliveries: order 1 came twice, order 2 has no customer, and one line has no price."""
    make = spark.createDataFrame
    lines = make([(1, 7, "5.00", "l1"), (1, 7, None, "l2"), (2, 7, "9.00", "l2"), (None, 7, "1.00", "l3")],
                 "l_orderkey long, l_suppkey long, l_extendedprice string, source_file string")
    orders = make([(1, 4, "o1"), (1, 4, "o2"), (2, None, "o2")], "o_orderkey long, o_custkey long, source_file string")
    customers = make([(4, "c1"), (5, "c2")], "c_custkey long, source_file string")
    suppliers = make([(7, None)], "s_suppkey long, source_file string")
    found = impact.landing_file_impact(lines, orders, customers, suppliers).withColumn("sales_amount", F.col("sales_amount").cast("int"))
    assert {tuple(r) for r in found.collect()} == {
        ("lineitem", "l1", 1, 2, 1, 10), ("lineitem", "l2", 2, 2, 1, 0), ("lineitem", "l3", 1, 0, 0, 0),
        ("orders", "o1", 1, 2, 1, 5), ("orders", "o2", 2, 2, 1, 5),
        ("customers", "c1", 1, 4, 1, 10), ("customers", "c2", 1, 0, 0, 0), ("suppliers", None, 1, 4, 1, 10),
    }
