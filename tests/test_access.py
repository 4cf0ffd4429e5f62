import pytest

from castellan.plans import access
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (access.current_grants, access.CURRENT_GRANTS_SQL),
        (access.inherited_privileges, access.INHERITED_PRIVILEGES_SQL),
        (access.ineffective_grants, access.INEFFECTIVE_GRANTS_SQL),
        (access.orphan_grants, access.ORPHAN_GRANTS_SQL),
        (access.principal_groups, access.PRINCIPAL_GROUPS_SQL),
        (access.table_reader_counts, access.TABLE_READER_COUNTS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grant_reports_match_sql(spark, data_dir, query, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_access_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    login = access.most_granted_user(spark, root)
    assert_same(access.user_access(spark, root, login), root, access.user_access_sql(login))
