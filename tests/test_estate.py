import pytest

from castellan.operators import estate as estate_ops
from castellan.plans import estate
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql,ordered",
    [
        (estate.catalog_inventory, estate.CATALOG_INVENTORY_SQL, True),
        (estate.schema_inventory, estate.SCHEMA_INVENTORY_SQL, False),
        (estate.table_inventory, estate.TABLE_INVENTORY_SQL, False),
        (estate.table_details, estate.TABLE_DETAILS_SQL, False),
        (estate.dropped_tables, estate.DROPPED_TABLES_SQL, False),
        (estate.comment_coverage, estate.COMMENT_COVERAGE_SQL, False),
        (estate.ownership_report, estate.OWNERSHIP_REPORT_SQL, False),
        (estate.user_catalog_names, estate.USER_CATALOG_NAMES_SQL, False),
        (estate.workspace_setup_check, estate.WORKSPACE_SETUP_SQL, False),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estate_reports_match_sql(spark, data_dir, query, sql, ordered, scale):
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql, ordered=ordered)


def test_listing_pattern():
    import re

    rx = estate_ops.listing_pattern_regex("sales*|Cust%_x")
    assert re.match(rx, "sales_fact") and re.match(rx, "cust%_x")
    assert not re.match(rx, "customers") and not re.match(rx, "my_sales")
