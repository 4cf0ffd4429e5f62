"""Publishing protected customers, reports for one reader, and the exposure of personal data."""

import pytest
from pyspark.sql import functions as F

from castellan.functions.rules import define_function
from castellan.operators import policies
from castellan.plans import exposure, protection, star
from castellan.plans.governance import plain_reader
from castellan.sources.event_logs import new_log, whole_log
from castellan.sources.landing import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_customers_hold_no_personal_data(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    published = protection.publish_protected_customers(spark, root)
    assert published.schema == read_table(spark, root, "landed_customers").schema
    assert_same(published, root, protection.PROTECTED_CUSTOMERS_SQL)


def test_publishing_again_adds_no_events(spark, sf0001):
    log = new_log()
    counts = []
    for _ in range(2):
        protection.publish_protected_customers(spark, sf0001, log=log)
        counts.append([whole_log(spark, sf0001, name, log).count() for name in ("object_events", "tag_events", "access_policies")])
    assert counts[0] == counts[1]


def test_unknown_mask_function_fails_before_publishing(spark, sf0001):
    """A policy on the schema that calls a function nobody created must not let raw rows through."""
    log = new_log()
    earlier = protection.publish_protected_customers(spark, sf0001, log=log, schema="strict").collect()
    broken = whole_log(spark, sf0001, "access_policies", log).where("policy_name = 'mask_phone' AND schema_name = 'strict'")
    protection.add_events(
        broken.withColumns({"policy_name": F.lit("mask_again"), "function_name": F.lit("governed.strict.gone")}), "access_policies", log
    )
    with pytest.raises(policies.PolicyError):
        protection.publish_protected_customers(spark, sf0001, log=log, schema="strict")
    assert sorted(spark.table("governed__strict.customers_published").collect(), key=str) == sorted(earlier, key=str)


def test_masks_exempt_members_and_quote_text(spark):
    protection.define_mask(spark, "a.b.mask_it", "it's \\ masked")
    define_function(spark, "a.b.plain", "x STRING", "x")
    rule = policies.defined_rule(spark, "A.B.mask_it")
    row = spark.createDataFrame([("raw",)], "v string").select(rule(F.col("v"), ["hr_admin"]), rule(F.col("v"), ["geo"])).first()
    assert tuple(row) == ("raw", "it's \\ masked")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_report_hides_suppliers(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(star.governed_sales_report(spark, root), root, star.GOVERNED_SALES_SQL)
    member = read_table(spark, root, "group_members").where("group_name = 'geo'").agg(F.min("member_name")).first()[0]
    whole = star.governed_sales_report(spark, root, reader=member)
    assert_same(whole, root, star.governed_sales_sql(True))
    assert whole.agg(F.sum("sales_rows")).first()[0] == spark.table("main__sales.sales_fact").count()
    assert plain_reader(spark, root) != member


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exposure_matches_trying_every_user(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = exposure.personal_data_exposure(spark, root)
    assert_same(found, root, exposure.PERSONAL_DATA_EXPOSURE_SQL)
    assert not found.where("raw_readers > 0 AND raw_readers < readers").isEmpty()
