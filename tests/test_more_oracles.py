import pytest

from castellan.plans import access, governance, ingest
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (ingest.load_landing_tables, ingest.LOAD_LANDING_TABLES_SQL),
        (ingest.create_or_replace_nations, ingest.STORED_NATIONS_SQL),
        (ingest.store_in_second_format, ingest.STORED_SUPPLIERS_SQL),
        (access.approx_readers_per_table, access.APPROX_READERS_SQL),
        (governance.publish_governed_copies, governance.PUBLISH_GOVERNED_COPIES_SQL),
    ],
)
def test_stored_results_match_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
