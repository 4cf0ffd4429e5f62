"""Grant folding, privilege audits and reader analytics over the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators import access, grants
from castellan.plans.estate import OBJECT_STATE_CTE, busiest_schema, states
from castellan.sources.event_logs import whole_log
from castellan.sources.landing import read_table

# DuckDB CTEs: grants in force, live objects with name keys, and inherited reach.
GRANT_CTES = OBJECT_STATE_CTE + """
, g AS (
  SELECT object_id, grantee, priv AS privilege_type, seq AS granted_seq, event_time AS granted_at
  FROM (SELECT *, regexp_replace(upper(trim(privilege_type)), ' ', '_', 'g') AS priv,
          row_number() OVER (PARTITION BY object_id, grantee,
            regexp_replace(upper(trim(privilege_type)), ' ', '_', 'g') ORDER BY seq DESC) AS rn
        FROM grant_events)
  WHERE rn = 1 AND upper(trim(action)) = 'GRANT'
), live AS (
  SELECT *, lower(catalog_name) AS ck,
         lower(CASE WHEN kind = 'SCHEMA' THEN object_name ELSE schema_name END) AS sk
  FROM state WHERE live
), reach(priv, rkind) AS (VALUES ('SELECT', 'TABLE'), ('SELECT', 'VIEW'), ('MODIFY', 'TABLE'),
  ('MODIFY', 'VIEW'), ('READ_VOLUME', 'VOLUME'), ('WRITE_VOLUME', 'VOLUME'),
  ('EXECUTE', 'FUNCTION'), ('USE_SCHEMA', 'SCHEMA'), ('CREATE_TABLE', 'SCHEMA'),
  ('CREATE_VOLUME', 'SCHEMA')
), inh AS (
  SELECT g.object_id, g.grantee, g.privilege_type, NULL::VARCHAR AS inherited_from
  FROM g JOIN live USING (object_id)
  UNION ALL
  SELECT d.object_id, g.grantee, g.privilege_type, a.object_name
  FROM g JOIN live a ON a.object_id = g.object_id AND a.kind = 'CATALOG'
  JOIN reach r ON r.priv = g.privilege_type
  JOIN live d ON d.ck = a.ck AND d.kind = r.rkind AND d.kind <> 'CATALOG'
  UNION ALL
  SELECT d.object_id, g.grantee, g.privilege_type, a.catalog_name || '.' || a.object_name
  FROM g JOIN live a ON a.object_id = g.object_id AND a.kind = 'SCHEMA'
  JOIN reach r ON r.priv = g.privilege_type
  JOIN live d ON d.ck = a.ck AND d.sk = a.sk AND d.kind = r.rkind
    AND d.kind NOT IN ('CATALOG', 'SCHEMA')
)
"""

# Reference SQL (DuckDB): grants in force.
CURRENT_GRANTS_SQL = GRANT_CTES + "SELECT * FROM g"

# Reference SQL (DuckDB): grants extended to the objects they reach.
INHERITED_PRIVILEGES_SQL = GRANT_CTES + "SELECT * FROM inh"

# Reference SQL (DuckDB): periods of privileges, with the objects they reach.
GRANT_HISTORY_SQL = GRANT_CTES + """
, events AS (
  SELECT DISTINCT ON (seq) seq, event_time, object_id, grantee, upper(trim(action)) = 'GRANT' AS is_on,
         regexp_replace(upper(trim(privilege_type)), ' ', '_', 'g') AS privilege_type
  FROM grant_events
), marked AS (
  SELECT *, is_on <> coalesce(lag(is_on) OVER w, false) AS switches
  FROM events WINDOW w AS (PARTITION BY object_id, grantee, privilege_type ORDER BY seq)
), paired AS (
  SELECT *, lead(seq) OVER w AS revoked_seq, lead(event_time) OVER w AS revoked_at
  FROM marked WHERE switches WINDOW w AS (PARTITION BY object_id, grantee, privilege_type ORDER BY seq)
), periods AS (
  SELECT object_id, grantee, privilege_type, seq AS granted_seq, event_time AS granted_at, revoked_seq, revoked_at
  FROM paired WHERE is_on
)
SELECT object_id, grantee, privilege_type, NULL::VARCHAR AS inherited_from, granted_seq, granted_at, revoked_seq, revoked_at
FROM periods
UNION ALL
SELECT d.object_id, p.grantee, p.privilege_type,
       CASE WHEN a.kind = 'CATALOG' THEN a.object_name ELSE a.catalog_name || '.' || a.object_name END,
       p.granted_seq, p.granted_at, p.revoked_seq, p.revoked_at
FROM periods p JOIN live a ON a.object_id = p.object_id JOIN reach r ON r.priv = p.privilege_type
JOIN live d ON d.ck = a.ck AND d.kind = r.rkind
WHERE a.kind = 'CATALOG' OR (a.kind = 'SCHEMA' AND d.sk = a.sk AND d.kind <> 'SCHEMA')
"""

# Reference SQL (DuckDB): grants covered by wider ones, by comparing all grants that reach an object.
REDUNDANT_GRANTS_SQL = GRANT_CTES + """
, reaching AS (
  SELECT g.object_id, g.object_id AS from_id, g.grantee, g.privilege_type FROM g JOIN live USING (object_id)
  UNION ALL
  SELECT d.object_id, a.object_id, g.grantee, g.privilege_type
  FROM g JOIN live a USING (object_id) JOIN reach r ON r.priv = g.privilege_type
  JOIN live d ON d.ck = a.ck AND d.kind = r.rkind
  WHERE a.kind = 'CATALOG' OR (a.kind = 'SCHEMA' AND d.sk = a.sk AND d.kind <> 'SCHEMA')
)
SELECT DISTINCT o.object_id, o.grantee, o.privilege_type, w.from_id AS covering_object_id, w.grantee AS covering_grantee
FROM reaching o JOIN reaching w USING (object_id, privilege_type)
WHERE o.from_id = o.object_id AND (w.from_id, w.grantee) <> (o.from_id, o.grantee)
  AND (w.grantee = o.grantee OR (o.grantee <> 'account users' AND (w.grantee = 'account users'
       OR (w.grantee, o.grantee) IN (SELECT (group_name, member_name) FROM group_members))))
"""

# Reference SQL (DuckDB): SELECT grants lacking schema or catalog use.
INEFFECTIVE_GRANTS_SQL = GRANT_CTES + """
, sel AS (SELECT i.*, t.ck, t.sk FROM inh i JOIN live t ON t.object_id = i.object_id
          AND t.kind IN ('TABLE', 'VIEW') WHERE i.privilege_type = 'SELECT'),
us AS (SELECT DISTINCT s.ck, s.sk, i.grantee FROM inh i JOIN live s ON s.object_id = i.object_id
       AND s.kind = 'SCHEMA' WHERE i.privilege_type = 'USE_SCHEMA'),
uc AS (SELECT DISTINCT c.ck, i.grantee FROM inh i JOIN live c ON c.object_id = i.object_id
       AND c.kind = 'CATALOG' WHERE i.privilege_type = 'USE_CATALOG')
SELECT object_id, grantee, inherited_from, 'no_use_schema' AS reason FROM sel
WHERE NOT EXISTS (SELECT 1 FROM us WHERE us.ck = sel.ck AND us.sk = sel.sk
                  AND us.grantee IN (sel.grantee, 'account users'))
UNION ALL
SELECT object_id, grantee, inherited_from, 'no_use_catalog' FROM sel
WHERE NOT EXISTS (SELECT 1 FROM uc WHERE uc.ck = sel.ck AND uc.grantee IN (sel.grantee, 'account users'))
"""

# Reference SQL (DuckDB): grants pointing at unknown or dropped objects or principals.
ORPHAN_GRANTS_SQL = GRANT_CTES + """
, x AS (SELECT g.*, st.live, p.active, p.principal_name IS NOT NULL AS known
        FROM g LEFT JOIN state st USING (object_id)
        LEFT JOIN principals p ON p.principal_name = g.grantee)
SELECT object_id, grantee, privilege_type, 'unknown_object' AS reason FROM x WHERE live IS NULL
UNION ALL SELECT object_id, grantee, privilege_type, 'dropped_object' FROM x WHERE NOT live
UNION ALL SELECT object_id, grantee, privilege_type, 'unknown_principal' FROM x
  WHERE grantee <> 'account users' AND NOT known
UNION ALL SELECT object_id, grantee, privilege_type, 'inactive_principal' FROM x WHERE NOT active
"""

# Reference SQL (DuckDB): each principal's groups.
PRINCIPAL_GROUPS_SQL = """
SELECT p.principal_name,
  list_sort(list_distinct(list_concat(
    coalesce((SELECT list(DISTINCT group_name) FROM group_members m
              WHERE m.member_name = p.principal_name), []), ['account users']))) AS groups
FROM principals p WHERE upper(trim(principal_type)) IN ('USER', 'SERVICE_PRINCIPAL')
"""

# DuckDB: brute-force readability of every (user, live table) pair.
READABLE_CTES = GRANT_CTES + """
, users AS (SELECT principal_name AS u FROM principals WHERE upper(trim(principal_type)) = 'USER'),
gm AS (SELECT DISTINCT group_name, member_name FROM group_members),
holds AS (
  SELECT DISTINCT i.object_id, i.privilege_type, users.u FROM inh i JOIN users
  ON i.grantee = users.u OR i.grantee = 'account users'
  OR EXISTS (SELECT 1 FROM gm WHERE gm.group_name = i.grantee AND gm.member_name = users.u)
), t AS (SELECT * FROM live WHERE kind IN ('TABLE', 'VIEW')),
c AS (SELECT * FROM live WHERE kind = 'CATALOG'),
s AS (SELECT * FROM live WHERE kind = 'SCHEMA'),
pairs AS (
  SELECT t.object_id, users.u,
    EXISTS (SELECT 1 FROM c WHERE c.ck = t.ck AND (c.owner = users.u OR EXISTS (SELECT 1 FROM holds h
            WHERE h.object_id = c.object_id AND h.privilege_type = 'USE_CATALOG' AND h.u = users.u)))
      AS has_uc,
    EXISTS (SELECT 1 FROM s WHERE s.ck = t.ck AND s.sk = t.sk AND (s.owner = users.u
            OR EXISTS (SELECT 1 FROM c WHERE c.ck = t.ck AND c.owner = users.u)
            OR EXISTS (SELECT 1 FROM holds h WHERE h.object_id = s.object_id
                       AND h.privilege_type = 'USE_SCHEMA' AND h.u = users.u))) AS has_us,
    (t.owner = users.u
     OR EXISTS (SELECT 1 FROM s WHERE s.ck = t.ck AND s.sk = t.sk AND s.owner = users.u)
     OR EXISTS (SELECT 1 FROM c WHERE c.ck = t.ck AND c.owner = users.u)
     OR EXISTS (SELECT 1 FROM holds h WHERE h.object_id = t.object_id
                AND h.privilege_type = 'SELECT' AND h.u = users.u)) AS has_sel
  FROM t, users
)
"""

# Reference SQL (DuckDB): readers of every live table, by brute force over all pairs.
TABLE_READER_COUNTS_SQL = READABLE_CTES + """
, everyone AS (
  SELECT t.object_id,
    EXISTS (SELECT 1 FROM c JOIN inh i ON i.object_id = c.object_id WHERE c.ck = t.ck
            AND i.privilege_type = 'USE_CATALOG' AND i.grantee = 'account users')
    AND EXISTS (SELECT 1 FROM s JOIN inh i ON i.object_id = s.object_id WHERE s.ck = t.ck
            AND s.sk = t.sk AND i.privilege_type = 'USE_SCHEMA' AND i.grantee = 'account users')
    AND EXISTS (SELECT 1 FROM inh i WHERE i.object_id = t.object_id
            AND i.privilege_type = 'SELECT' AND i.grantee = 'account users') AS open_to_all
  FROM t
)
SELECT e.object_id,
  CAST((SELECT count(*) FROM pairs p WHERE p.object_id = e.object_id AND has_uc AND has_us
        AND has_sel) AS BIGINT) AS readers,
  e.open_to_all
FROM everyone e
"""


def _grants_and_states(spark: SparkSession, root: str):
    return grants.current_grants(read_table(spark, root, "grant_events")), states(spark, root)


def _within(objects: DataFrame, catalog: str, schema: str | None = None) -> DataFrame:
    """The catalog and what lies in it, or in one schema of it, so that only grants on these are expanded."""
    inside = objects.where(F.col("cat_key") == catalog.lower())
    return inside if schema is None else inside.where((F.col("kind") == "CATALOG") | (F.col("sch_key") == schema.lower()))


def most_granted_user(spark: SparkSession, root: str) -> str:
    """The active user named in the most grant events; ties go to the smaller name."""
    users = read_table(spark, root, "principals").where(
        (F.upper(F.trim("principal_type")) == "USER") & F.col("active")
    ).select(F.col("principal_name").alias("grantee"))
    row = (
        read_table(spark, root, "grant_events").join(users, "grantee")
        .groupBy("grantee").count().orderBy(F.col("count").desc(), "grantee").first()
    )
    if row is None:
        raise ValueError("no active user is named in a grant")
    return row["grantee"]


def current_grants(spark: SparkSession, root: str, as_of: int | None = None, log: str | None = None) -> DataFrame:
    """Grants in force from the grant log, optionally as of event ``as_of``."""
    return grants.current_grants(whole_log(spark, root, "grant_events", log), as_of)


def inherited_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Every grant in force extended to the live objects it reaches."""
    g, st = _grants_and_states(spark, root)
    return grants.inherited_privileges(g, st)


def grant_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each privilege was held, for audits as of any grant event."""
    return grants.grant_history(read_table(spark, root, "grant_events"), states(spark, root))


def redundant_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants that can be revoked without anyone losing a privilege."""
    return grants.redundant_grants(*_grants_and_states(spark, root), read_table(spark, root, "group_members"))


def table_privileges(spark: SparkSession, root: str, catalog: str | None = None,
                     schema: str | None = None) -> DataFrame:
    """Privilege audit of the tables of one schema (default: the busiest schema)."""
    g, st = _grants_and_states(spark, root)
    if catalog is None or schema is None:
        catalog, schema = busiest_schema(st)
    st = _within(st, catalog, schema)
    return grants.table_privileges(grants.inherited_privileges(g, st), st, catalog, schema)


def schema_privileges(spark: SparkSession, root: str, catalog: str | None = None,
                      schema: str | None = None) -> DataFrame:
    """Privilege audit of the schemas of one catalog (default: the busiest schema's catalog)."""
    g, st = _grants_and_states(spark, root)
    if catalog is None:
        catalog, _ = busiest_schema(st)
    st = _within(st, catalog, schema)
    return grants.schema_privileges(grants.inherited_privileges(g, st), st, catalog, schema)


def show_grants(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Grants bearing on the live objects of one catalog, direct or inherited."""
    g, st = _grants_and_states(spark, root)
    if catalog is None:
        catalog, _ = busiest_schema(st)
    st = _within(st, catalog)
    return grants.show_grants(grants.inherited_privileges(g, st), st, catalog)


def ineffective_grants(spark: SparkSession, root: str) -> DataFrame:
    """SELECT grants that give nothing because schema or catalog use is missing."""
    g, st = _grants_and_states(spark, root)
    return grants.ineffective_grants(grants.inherited_privileges(g, st), st)


def orphan_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants in force on unknown or dropped objects, or to unknown or inactive principals."""
    g, st = _grants_and_states(spark, root)
    return grants.orphan_grants(g, st, read_table(spark, root, "principals"))


def principal_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every user and service principal with its groups, everyone included."""
    return access.principal_groups(
        read_table(spark, root, "principals"), read_table(spark, root, "group_members")
    )


def table_reader_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many users can read each live table, and whether everyone can."""
    g, st = _grants_and_states(spark, root)
    return access.table_reader_counts(
        g, st, read_table(spark, root, "principals"), read_table(spark, root, "group_members")
    )


def approx_readers_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Readers per table; counting users whom a schema treats alike together is cheap, so it is exact."""
    return table_reader_counts(spark, root).select(
        "object_id", F.col("readers").alias("readers_estimate")
    )


def user_access(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """One user's access to every live table (default: the user named in most grants)."""
    g, st = _grants_and_states(spark, root)
    login = login or most_granted_user(spark, root)
    return access.user_access(g, st, read_table(spark, root, "group_members"), login)


def user_access_sql(login: str) -> str:
    """Reference SQL (DuckDB): one user's access to every live table, by brute force."""
    quoted = login.replace("'", "''")
    return READABLE_CTES + f"""
, mine AS (
  SELECT t.object_id, p.has_uc, p.has_us, p.has_sel FROM t JOIN pairs p USING (object_id)
  WHERE p.u = '{quoted}'
)
SELECT object_id, has_uc AND has_us AND has_sel AS can_read,
  CASE WHEN NOT has_uc THEN 'USE_CATALOG' WHEN NOT has_us THEN 'USE_SCHEMA'
       WHEN NOT has_sel THEN 'SELECT' END AS missing
FROM mine WHERE has_uc OR has_us OR has_sel
"""



def access_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per grant event: readable (user, table) pairs gained or lost."""
    from castellan.operators import access_log

    return access_log.access_change_log(
        read_table(spark, root, "grant_events"),
        states(spark, root),
        read_table(spark, root, "principals"),
        read_table(spark, root, "group_members"),
    )


# Reference SQL (DuckDB): reader estimates, which are the exact reader counts.
APPROX_READERS_SQL = f"SELECT object_id, readers AS readers_estimate FROM ({TABLE_READER_COUNTS_SQL})"
