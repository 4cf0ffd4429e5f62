"""The access change log against a plain replay of every grant event."""

import collections

import pytest

from castellan.operators import access_log
from castellan.operators import estate as estate_ops
from castellan.plans.estate import OBJECT_STATE_CTE
from castellan.sources.landing import read_table
from tests.oracle import duck


def _replay(root):
    _, users = duck(root, "SELECT principal_name FROM principals WHERE upper(trim(principal_type)) = 'USER'")
    users = {u for (u,) in users}
    _, gm = duck(root, "SELECT DISTINCT group_name, member_name FROM group_members")
    members = collections.defaultdict(set)
    for g, m in gm:
        if m in users:
            members[g].add(m)
    _, objs = duck(root, OBJECT_STATE_CTE + """
        SELECT object_id, kind, lower(catalog_name),
               lower(CASE WHEN kind = 'SCHEMA' THEN object_name ELSE schema_name END), owner
        FROM state WHERE live""")
    catalogs = collections.defaultdict(list)
    schemas = collections.defaultdict(list)
    tables = {}
    kind_of = {}
    for oid, kind, ck, sk, owner in objs:
        kind_of[oid] = (kind, ck, sk)
        if kind == "CATALOG":
            catalogs[ck].append((oid, owner))
        elif kind == "SCHEMA":
            schemas[(ck, sk)].append((oid, owner))
        elif kind in ("TABLE", "VIEW"):
            tables[oid] = (ck, sk, owner)
    _, events = duck(root, """
        SELECT seq, object_id, grantee, regexp_replace(upper(trim(privilege_type)), ' ', '_', 'g'),
               upper(trim(action)) = 'GRANT'
        FROM (SELECT DISTINCT ON (seq) * FROM grant_events) ORDER BY seq""")

    state = set()

    def covered(u, grantee):
        return grantee == "account users" or grantee == u or u in members.get(grantee, ())

    def holds(u, oid, priv):
        return any(covered(u, g) for (o, g, p) in state_index.get((oid, priv), ()))

    state_index = collections.defaultdict(set)

    def readable(u, t):
        ck, sk, towner = tables[t]
        cats = catalogs.get(ck, [])
        schs = schemas.get((ck, sk), [])
        cat_owner = any(o == u for _, o in cats)
        uc = cat_owner or any(holds(u, c, "USE_CATALOG") for c, _ in cats)
        us = bool(schs) and (cat_owner or any(o == u for _, o in schs)
                             or any(holds(u, s, "USE_SCHEMA") for s, _ in schs)
                             or any(holds(u, c, "USE_SCHEMA") for c, _ in cats))
        sel = (towner == u or cat_owner or any(o == u for _, o in schs) or holds(u, t, "SELECT")
               or any(holds(u, s, "SELECT") for s, _ in schs) or any(holds(u, c, "SELECT") for c, _ in cats))
        return uc and us and sel

    out = {}
    for seq, oid, grantee, priv, on in events:
        key = (oid, grantee, priv)
        if (key in state) == on:
            continue
        scope = []
        if priv in ("USE_CATALOG", "USE_SCHEMA", "SELECT") and oid in kind_of:
            kind, ck, sk = kind_of[oid]
            if kind == "CATALOG":
                scope = [t for t, (c, _, _) in tables.items() if c == ck]
            elif kind == "SCHEMA" and priv != "USE_CATALOG":
                scope = [t for t, (c, s, _) in tables.items() if (c, s) == (ck, sk)]
            elif kind in ("TABLE", "VIEW") and priv == "SELECT":
                scope = [oid]
        who = users if grantee == "account users" else {u for u in users if covered(u, grantee)}
        before = {(u, t) for t in scope for u in who if readable(u, t)}
        (state.add if on else state.discard)(key)
        (state_index[(oid, priv)].add if on else state_index[(oid, priv)].discard)(key)
        after = {(u, t) for t in scope for u in who if readable(u, t)}
        if before != after:
            out[seq] = (len(after - before), len(before - after))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_access_change_log_matches_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {
        r.seq: (r.gained, r.lost)
        for r in access_log.access_change_log(
            read_table(spark, root, "grant_events"),
            estate_ops.object_states(read_table(spark, root, "object_events")),
            read_table(spark, root, "principals"),
            read_table(spark, root, "group_members"),
        ).collect()
    }
    want = _replay(root)
    assert got == want
