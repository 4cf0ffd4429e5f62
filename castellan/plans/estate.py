"""Estate reports over the object event log under a root folder.

Parameters that pick a scope (catalog, schema, table) default to values read
from the log itself, so each report runs over the whole estate it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators import estate, lineage
from castellan.session import materialize
from castellan.sources.event_logs import add_events, new_log, whole_log
from castellan.sources.landing import read_table

# DuckDB: the latest event of every object, with its first creation time.
OBJECT_STATE_CTE = """
WITH st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY object_id ORDER BY seq DESC) AS rn
    FROM object_events e) WHERE rn = 1
), cr AS (
  SELECT object_id, arg_min(event_time, seq) AS created
  FROM object_events WHERE upper(trim(action)) = 'CREATE' GROUP BY object_id
), state AS (
  SELECT st.*, cr.created, upper(trim(object_type)) AS kind,
         upper(trim(action)) <> 'DROP' AS live
  FROM st LEFT JOIN cr USING (object_id)
)
"""

# Reference SQL (DuckDB): live catalogs sorted by name.
CATALOG_INVENTORY_SQL = OBJECT_STATE_CTE + """
SELECT object_name AS catalog_name, owner AS catalog_owner, comment
FROM state WHERE live AND kind = 'CATALOG' ORDER BY catalog_name
"""

# Reference SQL (DuckDB): live schemas.
SCHEMA_INVENTORY_SQL = OBJECT_STATE_CTE + """
SELECT object_id, catalog_name, coalesce(schema_name, object_name) AS schema_name,
       owner AS schema_owner, comment, created, event_time AS last_altered
FROM state WHERE live AND kind = 'SCHEMA'
"""

# Reference SQL (DuckDB): live tables and views of every schema.
TABLE_INVENTORY_SQL = OBJECT_STATE_CTE + """
SELECT object_id, catalog_name AS table_catalog, schema_name AS table_schema,
       object_name AS table_name, table_type, owner AS table_owner, comment, created,
       event_time AS last_altered
FROM state WHERE live AND kind IN ('TABLE', 'VIEW')
"""

# Reference SQL (DuckDB): column and property entries of live tables.
TABLE_DETAILS_SQL = OBJECT_STATE_CTE + """
, t AS (SELECT * FROM state WHERE live AND kind IN ('TABLE', 'VIEW'))
SELECT object_id, concat_ws('.', catalog_name, schema_name, object_name) AS table_name,
       'column' AS entry, CAST(i AS INTEGER) AS position, columns[i].name AS name,
       columns[i].type AS value, columns[i].comment AS comment, table_type, format, location
FROM t, range(1, coalesce(len(columns), 0) + 1) r(i)
UNION ALL
SELECT object_id, concat_ws('.', catalog_name, schema_name, object_name),
       'property', CAST(i AS INTEGER), properties[i].key, properties[i].value, NULL,
       table_type, format, location
FROM t, range(1, coalesce(len(properties), 0) + 1) r(i)
"""

# Reference SQL (DuckDB): drop history with restorability.
DROPPED_TABLES_SQL = OBJECT_STATE_CTE + """
, d AS (SELECT DISTINCT ON (seq) * FROM object_events
        WHERE upper(trim(action)) = 'DROP' AND upper(trim(object_type)) IN ('TABLE', 'VIEW'))
, taken AS (SELECT DISTINCT lower(catalog_name) c, lower(schema_name) s, lower(object_name) o
            FROM state WHERE live AND kind IN ('TABLE', 'VIEW'))
SELECT d.object_id, d.catalog_name, d.schema_name, d.object_name AS table_name,
       d.event_time AS dropped_at, d.seq AS drop_seq,
       (st.seq = d.seq AND NOT EXISTS (SELECT 1 FROM taken WHERE c = lower(d.catalog_name)
          AND s = lower(d.schema_name) AND o = lower(d.object_name))) AS restorable
FROM d LEFT JOIN state st USING (object_id)
"""

# Reference SQL (DuckDB): documented tables and columns per schema.
COMMENT_COVERAGE_SQL = OBJECT_STATE_CTE + """
SELECT catalog_name, schema_name, CAST(count(*) AS BIGINT) AS tables,
  CAST(sum(CASE WHEN length(trim(comment)) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS tables_commented,
  CAST(sum(coalesce(len(columns), 0)) AS BIGINT) AS columns,
  CAST(sum(coalesce(len(list_filter(columns, lambda c: length(trim(c.comment)) > 0)), 0)) AS BIGINT)
    AS columns_commented
FROM state WHERE live AND kind IN ('TABLE', 'VIEW') GROUP BY catalog_name, schema_name
"""

# Reference SQL (DuckDB): live objects owned by unknown or inactive principals.
OWNERSHIP_REPORT_SQL = OBJECT_STATE_CTE + """
SELECT object_id, object_type,
  CASE kind WHEN 'CATALOG' THEN object_name WHEN 'SCHEMA' THEN catalog_name || '.' || object_name
       ELSE concat_ws('.', catalog_name, schema_name, object_name) END AS full_name,
  owner,
  CASE WHEN p.principal_name IS NULL THEN 'unknown_owner' ELSE 'inactive_owner' END AS reason
FROM state LEFT JOIN principals p ON p.principal_name = state.owner
WHERE live AND (p.principal_name IS NULL OR NOT p.active)
"""

# Reference SQL (DuckDB): personal catalog names of users.
USER_CATALOG_NAMES_SQL = """
WITH u AS (
  SELECT principal_name,
         CASE WHEN strpos(principal_name, '@') > 0
              THEN substr(principal_name, 1, strpos(principal_name, '@') - 1)
              ELSE principal_name END AS handle
  FROM principals WHERE upper(trim(principal_type)) = 'USER'
), n AS (SELECT *, lower(replace(handle, '.', '_')) AS catalog_name FROM u)
SELECT principal_name, handle, catalog_name,
       count(*) OVER (PARTITION BY catalog_name) > 1 AS shared
FROM n
"""

# Reference SQL (DuckDB): workspace readiness of every active user.
WORKSPACE_SETUP_SQL = OBJECT_STATE_CTE + """
, u AS (
  SELECT principal_name, lower(replace(CASE WHEN strpos(principal_name, '@') > 0
      THEN substr(principal_name, 1, strpos(principal_name, '@') - 1) ELSE principal_name END,
      '.', '_')) AS catalog_name
  FROM principals WHERE upper(trim(principal_type)) = 'USER' AND active
), live AS (SELECT * FROM state WHERE live)
SELECT principal_name, catalog_name,
  EXISTS (SELECT 1 FROM live WHERE kind = 'CATALOG' AND lower(object_name) = u.catalog_name)
    AS has_catalog,
  EXISTS (SELECT 1 FROM live WHERE kind = 'CATALOG' AND lower(object_name) = u.catalog_name
          AND owner = u.principal_name) AS owned,
  EXISTS (SELECT 1 FROM live WHERE kind = 'CATALOG' AND lower(object_name) = u.catalog_name)
  AND EXISTS (SELECT 1 FROM live WHERE kind = 'SCHEMA' AND lower(catalog_name) = u.catalog_name
          AND lower(object_name) = 'sales') AS has_sales_schema,
  EXISTS (SELECT 1 FROM live WHERE kind = 'CATALOG' AND lower(object_name) = u.catalog_name)
  AND EXISTS (SELECT 1 FROM live WHERE kind = 'VOLUME' AND lower(catalog_name) = u.catalog_name
          AND lower(schema_name) = 'sales' AND lower(object_name) = 'tracking')
    AS has_tracking_volume
FROM u
"""


def states(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """The folded state of every object in the object log under ``root``."""
    return estate.object_states(whole_log(spark, root, "object_events", log))


def busiest_schema(object_states: DataFrame) -> tuple[str, str]:
    """The (catalog, schema) holding the most live tables; ties go to the smaller name."""
    row = (
        estate.live_tables(object_states)
        .groupBy("cat_key", "sch_key")
        .count()
        .orderBy(F.col("count").desc(), "cat_key", "sch_key")
        .first()
    )
    if row is None:
        raise ValueError("the estate has no live table")
    return row["cat_key"], row["sch_key"]


def catalog_inventory(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Live catalogs with owners and comments, sorted by name."""
    return estate.catalog_inventory(states(spark, root, log))


def schema_inventory(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Live schemas with owner, comment, creation and last change."""
    return estate.schema_inventory(states(spark, root, log))


def table_inventory(spark: SparkSession, root: str, catalog: str | None = None,
                    schema: str | None = None, log: str | None = None) -> DataFrame:
    """Live tables and views of one schema, or of all schemas."""
    return estate.table_inventory(states(spark, root, log), catalog, schema)


def find_tables(spark: SparkSession, root: str, catalog: str | None = None,
                schema: str | None = None, pattern: str = "*", log: str | None = None) -> DataFrame:
    """Live tables of a schema matching a listing pattern (default: busiest schema, '*')."""
    st = states(spark, root, log)
    if catalog is None or schema is None:
        catalog, schema = busiest_schema(st)
    return estate.find_tables(st, catalog, schema, pattern)


def table_details(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Columns and properties of every live table, one row per entry."""
    return estate.table_details(states(spark, root, log))


def dropped_tables(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Drop history of tables and views with restorability."""
    events = whole_log(spark, root, "object_events", log)
    return estate.dropped_tables(events, estate.object_states(events))


def restore_table(spark: SparkSession, root: str, catalog: str | None = None,
                  schema: str | None = None, name: str | None = None,
                  object_id: str | None = None, log: str | None = None) -> DataFrame:
    """Restore a dropped table, by default the restorable one dropped last, by adding a RESTORE event to ``log``."""
    if (name or object_id) and not (catalog and schema):
        raise ValueError("a table to restore needs its catalog and schema beside its name or id")
    log = log or new_log()
    events = whole_log(spark, root, "object_events", log)
    st = estate.object_states(events)
    if catalog is None or schema is None or (name is None and object_id is None):
        last = (
            estate.dropped_tables(events, st)
            .where("restorable")
            .orderBy(F.col("drop_seq").desc())
            .first()
        )
        if last is None:
            raise ValueError("no dropped table can be restored")
        catalog, schema, name = last["catalog_name"], last["schema_name"], last["table_name"]
    candidate = estate.restore_candidate(st, catalog, schema, name=name, object_id=object_id)
    if candidate.isEmpty():
        raise ValueError(f"nothing to restore as {catalog}.{schema}.{name or object_id}")
    restored = materialize(estate.restored_object(candidate))  # before the event makes it live
    add_events(estate.restore_event(candidate, events), "object_events", log)
    return restored


def restore_broken_upstreams(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Restore every dropped table that live tables were built from, at any depth, by adding RESTORE events to ``log``."""
    log = log or new_log()
    events = whole_log(spark, root, "object_events", log)
    st = materialize(estate.object_states(events))
    broken = materialize(estate.broken_upstreams(st, lineage.drop_impact(st, lineage.lineage_closure(st))))
    if not broken.isEmpty():
        add_events(estate.numbered_events(broken, events, "RESTORE"), "object_events", log)
    return broken.select("object_id", "catalog_name", "schema_name", F.col("object_name").alias("table_name"), "table_type", "dependents")


def provision_workspaces(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Create what active users' workspaces lack: a personal catalog, its sales schema and a tracking volume.

    Owners may use and browse their new catalogs. These grants are added first: if a run
    fails after them, the next one creates the objects anew, with grants of their own.
    """
    log = log or new_log()
    events, granted = (whole_log(spark, root, name, log) for name in ("object_events", "grant_events"))
    missing = estate.missing_workspace_objects(estate.object_states(events), read_table(spark, root, "principals"))
    missing = materialize(missing.withColumn("object_id", F.uuid()))  # the ids must not change from here on
    if not missing.isEmpty():
        rights = missing.where("object_type = 'CATALOG'").select(
            "object_id", F.col("owner").alias("grantee"), F.col("owner").alias("granted_by"),
            F.explode(F.array(F.lit("USE_CATALOG"), F.lit("BROWSE"))).alias("privilege_type"),
        )
        if not rights.isEmpty():
            add_events(estate.numbered_events(rights, granted, "GRANT"), "grant_events", log)
        add_events(estate.numbered_events(missing, events, "CREATE"), "object_events", log)
    return missing.select("object_type", "catalog_name", "schema_name", "object_name", "owner", "comment")


# Reference SQL (DuckDB): what active users' workspaces lack.
MISSING_WORKSPACE_SQL = f"""
WITH checked AS ({WORKSPACE_SETUP_SQL}),
per_catalog AS (SELECT catalog_name, min(principal_name) AS owner, bool_or(has_catalog) AS c,
  bool_or(has_sales_schema) AS s, bool_or(has_sales_schema AND has_tracking_volume) AS v FROM checked GROUP BY catalog_name)
SELECT 'CATALOG' AS object_type, catalog_name, NULL AS schema_name, catalog_name AS object_name, owner, NULL AS comment
FROM per_catalog WHERE NOT c
UNION ALL SELECT 'SCHEMA', catalog_name, 'sales', 'sales', owner, 'Sales schema to review customers and orders.' FROM per_catalog WHERE NOT s
UNION ALL SELECT 'VOLUME', catalog_name, 'sales', 'tracking', owner, 'Volume for checkpoint files and schema tracking' FROM per_catalog WHERE NOT v
"""

# Reference SQL (DuckDB): dropped tables that live ones were built from, at any depth.
BROKEN_UPSTREAMS_SQL = OBJECT_STATE_CTE.replace("WITH st", "WITH RECURSIVE st", 1) + """
, tables AS (SELECT *, lower(concat_ws('.', catalog_name, schema_name, object_name)) AS name FROM state WHERE kind IN ('TABLE', 'VIEW')),
named AS (SELECT name, object_id AS dst FROM tables QUALIFY row_number() OVER (PARTITION BY name ORDER BY live DESC, seq DESC) = 1),
edges AS (SELECT DISTINCT src, dst FROM (SELECT object_id AS src, lower(unnest(sources)) AS name FROM tables) JOIN named USING (name)),
reach AS (SELECT src, dst FROM edges WHERE src IN (SELECT object_id FROM tables WHERE live)
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT object_id, catalog_name, schema_name, object_name AS table_name, table_type, count(*) AS dependents
FROM reach JOIN tables ON dst = object_id WHERE NOT live GROUP BY ALL
"""


def comment_coverage(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Documented tables and columns per schema."""
    return estate.comment_coverage(states(spark, root, log))


def ownership_report(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Live objects whose owner is unknown or inactive."""
    return estate.ownership_report(states(spark, root, log), read_table(spark, root, "principals"))


def column_changes(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Columns added, removed or retyped at every replace."""
    return estate.column_changes(whole_log(spark, root, "object_events", log))


def user_catalog_names(spark: SparkSession, root: str) -> DataFrame:
    """Each user's personal catalog name, flagging names two users would share."""
    return estate.user_catalog_names(read_table(spark, root, "principals"))


def workspace_setup_check(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Whether each active user has a personal catalog, sales schema and tracking volume."""
    return estate.workspace_setup_check(states(spark, root, log), read_table(spark, root, "principals"))


def lineage_closure(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Every upstream table of every live table, with the shortest depth."""
    st = states(spark, root, log)
    return lineage.lineage_report(st, lineage.lineage_closure(st))


def drop_impact(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Live tables that depend, at any depth, on each dropped table."""
    st = states(spark, root, log)
    return lineage.drop_impact(st, lineage.lineage_closure(st))


# Reference SQL (DuckDB): column changes at every replace of a table or view.
COLUMN_CHANGES_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) * FROM object_events
            WHERE upper(trim(object_type)) IN ('TABLE', 'VIEW')),
p AS (SELECT object_id, seq, action, columns,
        lag(columns) OVER (PARTITION BY object_id ORDER BY seq) AS old_columns,
        lag(seq) OVER (PARTITION BY object_id ORDER BY seq) AS prev_seq FROM ev),
r AS (SELECT * FROM p WHERE upper(trim(action)) = 'REPLACE' AND prev_seq IS NOT NULL),
n AS (SELECT object_id, seq, lower(c.name) AS k, first(c.name) AS name, first(c.type) AS type
      FROM r, unnest(r.columns) AS u(c) GROUP BY ALL),
o AS (SELECT object_id, seq, lower(c.name) AS k, first(c.name) AS name, first(c.type) AS type
      FROM r, unnest(r.old_columns) AS u(c) GROUP BY ALL)
SELECT coalesce(n.object_id, o.object_id) AS object_id, coalesce(n.seq, o.seq) AS replace_seq,
  coalesce(n.name, o.name) AS column_name,
  CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'retyped' END AS change,
  o.type AS old_type, n.type AS new_type
FROM n FULL OUTER JOIN o ON n.object_id = o.object_id AND n.seq = o.seq AND n.k = o.k
WHERE o.k IS NULL OR n.k IS NULL OR n.type IS DISTINCT FROM o.type
"""


def find_tables_sql(catalog: str, schema: str, like: str) -> str:
    """Reference SQL (DuckDB): live tables of catalog.schema whose lower-case name matches ``like``."""
    return OBJECT_STATE_CTE + f"""
SELECT catalog_name, schema_name, object_name AS table_name FROM state
WHERE live AND kind IN ('TABLE', 'VIEW') AND lower(catalog_name) = '{catalog.lower()}'
  AND lower(schema_name) = '{schema.lower()}' AND regexp_full_match(lower(object_name), '{like}')
"""


# Reference SQL (DuckDB): the restorable table dropped last.
RESTORE_LAST_DROP_SQL = OBJECT_STATE_CTE + """
, taken AS (SELECT DISTINCT lower(catalog_name) c, lower(schema_name) s, lower(object_name) o
            FROM state WHERE live AND kind IN ('TABLE', 'VIEW'))
SELECT object_id, catalog_name, schema_name, object_name AS table_name, table_type, format,
       location, CAST(len(columns) AS INTEGER) AS column_count
FROM state WHERE upper(trim(action)) = 'DROP' AND kind IN ('TABLE', 'VIEW')
  AND (lower(catalog_name), lower(schema_name), lower(object_name)) NOT IN (SELECT (c, s, o) FROM taken)
ORDER BY seq DESC LIMIT 1
"""
