import collections
import datetime as dt

import pytest

from castellan.plans import access, estate, quality
from castellan.sources.tables import create_or_replace_table, drop_table, restore_dropped_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("as_of", ["2025-09-01 00:00:00", "2026-08-01 12:30:00"])
def test_freshness_and_completeness_match_sql(spark, data_dir, scale, as_of):
    root = f"{data_dir}/{scale}"
    when = dt.datetime.fromisoformat(as_of)
    assert_same(quality.table_freshness(spark, root, when), root, quality.freshness_sql(as_of))
    assert_same(quality.table_completeness(spark, root, when), root, quality.completeness_sql(as_of))


def _closure_brute_force(root):
    _, rows = duck(root, estate.OBJECT_STATE_CTE + """
        SELECT object_id, lower(concat_ws('.', catalog_name, schema_name, object_name)), live, seq, sources,
               concat_ws('.', catalog_name, schema_name, object_name)
        FROM state WHERE kind IN ('TABLE', 'VIEW')""")
    by_name = {}
    for oid, key, live, seq, _, _ in rows:
        best = by_name.get(key)
        if best is None or (live, seq) > best[1]:
            by_name[key] = (oid, (live, seq))
    edges = collections.defaultdict(set)
    for oid, _, _, _, sources, _ in rows:
        for s in sources or []:
            if s.lower() in by_name:
                edges[oid].add(by_name[s.lower()][0])
    names = {r[0]: r[5] for r in rows}
    out = set()
    for oid, _, live, _, _, _ in rows:
        if not live:
            continue
        depth, frontier, seen = 1, set(edges[oid]), set()
        while frontier:
            new = frontier - seen
            for u in new:
                out.add((oid, u, names[u], depth))
            seen |= new
            frontier = set().union(*(edges[u] for u in new)) if new else set()
            depth += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lineage_closure_matches_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {tuple(r) for r in estate.lineage_closure(spark, root).collect()}
    assert got == _closure_brute_force(root)


def test_audits_are_sorted(spark, sf001):
    rows = access.table_privileges(spark, sf001).collect()
    keys = [(r.table_schema, r.table_name, r.privilege_type) for r in rows]
    assert keys == sorted(keys) and rows
    rows = access.schema_privileges(spark, sf001).collect()
    keys = [(r.schema_name, r.privilege_type) for r in rows]
    assert keys == sorted(keys) and rows
    cats = [r.catalog_name for r in estate.catalog_inventory(spark, sf001).collect()]
    assert cats == sorted(cats)


def test_drop_and_restore_keep_rows(spark):
    # Made-up rows for a stored table.
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    stored = create_or_replace_table(df, "demo", "sales", "restore_me")
    before = sorted(map(tuple, stored.collect()))
    location = drop_table(spark, "demo", "sales", "restore_me")
    assert "restore_me" not in [t.name for t in spark.catalog.listTables("demo__sales")]
    back = restore_dropped_table(spark, "demo", "sales", "restore_me", location)
    assert sorted(map(tuple, back.collect())) == before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monitoring_at_latest_arrival_matches_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(quality.table_freshness(spark, root), root, quality.freshness_sql())
    assert_same(quality.table_completeness(spark, root), root, quality.completeness_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_changes_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(estate.column_changes(spark, root), root, estate.COLUMN_CHANGES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_find_tables_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    catalog, schema = estate.busiest_schema(estate.states(spark, root))
    for pattern, regex in [("*", ".*"), ("s*|*s", "s.*|.*s"), ("*_*", ".*_.*"), ("nope", "nope")]:
        got = estate.find_tables(spark, root, catalog, schema, pattern)
        assert_same(got, root, estate.find_tables_sql(catalog, schema, regex))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drop_impact_and_restore(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    closure = _closure_brute_force(root)
    _, dropped = duck(root, estate.OBJECT_STATE_CTE + """
        SELECT object_id, concat_ws('.', catalog_name, schema_name, object_name) FROM state
        WHERE NOT live AND kind IN ('TABLE', 'VIEW')""")
    dropped = dict(dropped)
    _, names = duck(root, estate.OBJECT_STATE_CTE + """
        SELECT object_id, concat_ws('.', catalog_name, schema_name, object_name) FROM state""")
    names = dict(names)
    want = {(u, dropped[u], x, names[x], d) for (x, u, _, d) in closure if u in dropped}
    got = {tuple(r) for r in estate.drop_impact(spark, root).collect()}
    assert got == want
    assert_same(estate.restore_table(spark, root), root, estate.RESTORE_LAST_DROP_SQL)
