"""Tags, policy bindings and per-reader views of the landed sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.rules import MASK_TEXT
from castellan.operators import lineage, policies, tags
from castellan.plans.estate import OBJECT_STATE_CTE, states
from castellan.sources.event_logs import whole_log
from castellan.sources.landing import read_table
from castellan.sources.tables import create_or_replace_table

# DuckDB CTEs: tags in force and the tagged columns of live tables.
TAG_CTES = OBJECT_STATE_CTE + """
, tg AS (
  SELECT object_id, column_name, tag_key, tag_value FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, column_name, tag_key ORDER BY seq DESC) rn
    FROM tag_events) WHERE rn = 1 AND upper(trim(action)) = 'SET'
), lt AS (SELECT * FROM state WHERE live AND kind IN ('TABLE', 'VIEW')),
tc AS (
  SELECT lt.object_id, lower(lt.catalog_name) AS ck, lower(lt.schema_name) AS sk, lt.catalog_name,
         lt.schema_name, lt.object_name, c.name AS column_name, tg.tag_key, tg.tag_value
  FROM lt, unnest(lt.columns) AS u(c)
  JOIN tg ON tg.object_id = lt.object_id AND lower(tg.column_name) = lower(c.name)
), pm AS (
  SELECT p.policy_name, p.catalog_name, p.schema_name, p.kind, p.function_name, p.to_principal,
         p.match_tag_value, tc.object_id, tc.object_name, tc.column_name, tc.tag_value
  FROM access_policies p JOIN tc ON lower(p.catalog_name) = tc.ck AND lower(p.schema_name) = tc.sk
   AND p.match_tag_key = tc.tag_key AND (p.match_tag_value IS NULL OR p.match_tag_value = tc.tag_value)
)
"""

# Reference SQL (DuckDB): tags in force.
CURRENT_TAGS_SQL = TAG_CTES + "SELECT * FROM tg"

# Reference SQL (DuckDB): tags on unknown or dropped objects or missing columns.
DANGLING_TAGS_SQL = TAG_CTES + """
SELECT tg.*, CASE WHEN st.object_id IS NULL THEN 'unknown_object'
  WHEN NOT st.live THEN 'dropped_object' ELSE 'missing_column' END AS reason
FROM tg LEFT JOIN state st USING (object_id)
WHERE st.object_id IS NULL OR NOT st.live OR (tg.column_name IS NOT NULL AND NOT coalesce(
  list_bool_or(list_transform(st.columns, lambda c: lower(c.name) = lower(tg.column_name))), false))
"""

# Reference SQL (DuckDB): policies matching a tag key.
MATCH_HAS_TAG_SQL = TAG_CTES + """
SELECT policy_name, catalog_name, schema_name, object_id, object_name, column_name, tag_value
FROM pm WHERE match_tag_value IS NULL
"""

# Reference SQL (DuckDB): policies matching a tag key and value.
MATCH_HAS_TAG_VALUE_SQL = TAG_CTES + """
SELECT policy_name, catalog_name, schema_name, object_id, object_name, column_name, tag_value
FROM pm WHERE match_tag_value IS NOT NULL
"""

# Reference SQL (DuckDB): policy bindings with their status.
POLICY_BINDINGS_SQL = TAG_CTES + """
, fn AS (SELECT DISTINCT lower(concat_ws('.', catalog_name, schema_name, object_name)) AS f
         FROM state WHERE live AND kind = 'FUNCTION'),
b AS (SELECT pm.*,
  count(DISTINCT lower(column_name)) OVER (PARTITION BY object_id, policy_name, catalog_name,
    schema_name) AS ncols,
  count(DISTINCT CASE WHEN upper(trim(kind)) = 'COLUMN MASK' THEN lower(trim(function_name)) END)
    OVER (PARTITION BY object_id, lower(column_name)) AS nfns
  FROM pm)
SELECT object_id, column_name, policy_name, kind, function_name, to_principal,
  CASE WHEN upper(trim(kind)) = 'ROW FILTER' AND ncols >= 2 THEN 'conflict'
       WHEN upper(trim(kind)) = 'COLUMN MASK' AND nfns >= 2 THEN 'conflict'
       WHEN lower(trim(function_name)) NOT IN (SELECT f FROM fn) THEN 'missing_function'
       ELSE 'ok' END AS status
FROM b
"""

# Reference SQL (DuckDB): policy functions that take another type than the column they are bound to.
POLICY_FUNCTION_DRIFT_SQL = POLICY_BINDINGS_SQL.replace("SELECT object_id, column_name, policy_name, kind, function_name, to_principal,", ", bound AS (SELECT *,") + """
), functions AS (
  SELECT lower(concat_ws('.', catalog_name, schema_name, object_name)) AS f, arg_max(object_id, seq) AS function_id
  FROM state WHERE live AND kind = 'FUNCTION' GROUP BY 1
), latest AS (SELECT DISTINCT ON (object_id) object_id AS function_id, parameters FROM function_events ORDER BY object_id, seq DESC),
checked AS (
  SELECT b.object_id, b.column_name, b.policy_name, b.kind, b.function_name, c.type AS column_type,
         l.parameters[1].type AS argument_type
  FROM bound b JOIN functions ON f = lower(trim(b.function_name)) JOIN latest l USING (function_id)
  JOIN lt ON lt.object_id = b.object_id, unnest(lt.columns) AS u(c) WHERE c.name = b.column_name
)
SELECT * FROM checked WHERE regexp_replace(lower(column_type), '\\s', '', 'g')
  IS DISTINCT FROM regexp_replace(lower(argument_type), '\\s', '', 'g')
"""

# Reference SQL (DuckDB): columns without the tag that a column they copy carries.
UNTAGGED_COPIES_SQL = TAG_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + """
, named AS (
  SELECT *, lower(concat_ws('.', catalog_name, schema_name, object_name)) AS n FROM state WHERE kind IN ('TABLE', 'VIEW')
), resolved AS (SELECT DISTINCT ON (n) n, object_id FROM named ORDER BY n, live DESC, seq DESC),
columns_of AS (SELECT object_id, live, c.name AS column_name, lower(c.name) AS k FROM named, unnest(columns) AS u(c)),
edges AS (
  SELECT DISTINCT s.object_id AS src, r.object_id AS dst FROM (SELECT object_id, unnest(sources) AS source FROM named) s
  JOIN resolved r ON r.n = lower(s.source)
), steps AS (
  SELECT DISTINCT e.src, e.dst, a.k FROM edges e JOIN columns_of a ON a.object_id = e.src
  JOIN columns_of b ON b.object_id = e.dst AND b.k = a.k
), walk AS (
  SELECT src, dst, k, 1 AS depth FROM steps
  UNION
  SELECT w.src, s.dst, w.k, w.depth + 1 FROM walk w JOIN steps s ON s.src = w.dst AND s.k = w.k WHERE w.depth < 60
), copies AS (SELECT src, dst, k, min(depth) AS depth FROM walk WHERE src <> dst GROUP BY ALL)
SELECT DISTINCT x.object_id, x.column_name, c.dst AS upstream_id, t.tag_key, t.tag_value, c.depth
FROM copies c JOIN columns_of x ON x.object_id = c.src AND x.k = c.k AND x.live
JOIN tg t ON t.object_id = c.dst AND lower(t.column_name) = c.k AND t.tag_key IN ('uc_pii', 'uc_geo')
WHERE NOT EXISTS (SELECT 1 FROM tg o WHERE o.object_id = c.src AND lower(o.column_name) = c.k AND o.tag_key = t.tag_key)
"""

# Reference SQL (DuckDB): personal-data columns no mask policy protects.
UNPROTECTED_SENSITIVE_SQL = TAG_CTES + """
SELECT object_id, catalog_name, schema_name, object_name, column_name, tag_value FROM tc
WHERE tag_key = 'uc_pii' AND NOT EXISTS (
  SELECT 1 FROM access_policies p WHERE upper(trim(p.kind)) = 'COLUMN MASK'
  AND lower(p.catalog_name) = tc.ck AND lower(p.schema_name) = tc.sk AND p.match_tag_key = 'uc_pii'
  AND (p.match_tag_value IS NULL OR p.match_tag_value = tc.tag_value))
"""

# Reference SQL (DuckDB): supplier rows and raw addresses each user receives.
READER_VISIBILITY_SQL = """
WITH u AS (SELECT principal_name FROM principals WHERE upper(trim(principal_type)) = 'USER'),
f AS (SELECT u.principal_name,
  EXISTS (SELECT 1 FROM group_members m WHERE m.member_name = u.principal_name
          AND m.group_name = 'geo') AS in_geo,
  EXISTS (SELECT 1 FROM group_members m WHERE m.member_name = u.principal_name
          AND m.group_name = 'hr_admin') AS in_hr_admin FROM u)
SELECT principal_name, in_geo, in_hr_admin,
  CAST(CASE WHEN in_geo THEN (SELECT count(*) FROM landed_suppliers)
       ELSE (SELECT count(*) FROM landed_suppliers WHERE n_name IN ('UNITED STATES', 'CANADA'))
       END AS BIGINT) AS visible_suppliers,
  CAST(CASE WHEN in_hr_admin THEN (SELECT count(c_address) FROM landed_customers) ELSE 0 END
       AS BIGINT) AS raw_addresses
FROM f
"""


def filter_nation_sql(in_geo: bool) -> str:
    """Reference SQL (DuckDB): suppliers a reader sees under the nation filter."""
    where = "" if in_geo else "WHERE n_name IN ('UNITED STATES', 'CANADA')"
    return f"SELECT * FROM landed_suppliers {where}"


def mask_address_sql(in_hr_admin: bool) -> str:
    """Reference SQL (DuckDB): customers a reader sees under the address mask."""
    if in_hr_admin:
        return "SELECT * FROM landed_customers"
    return f"SELECT * REPLACE ('{MASK_TEXT}' AS c_address) FROM landed_customers"


def _tag_inputs(spark: SparkSession, root: str, log: str | None = None):
    return tags.current_tags(whole_log(spark, root, "tag_events", log)), states(spark, root, log)


def plain_reader(spark: SparkSession, root: str) -> str:
    """The first user (byte order) who is in neither geo nor hr_admin."""
    members = read_table(spark, root, "group_members").where(
        F.col("group_name").isin("geo", "hr_admin")
    ).select(F.col("member_name").alias("principal_name"))
    row = (
        read_table(spark, root, "principals")
        .where(F.upper(F.trim("principal_type")) == "USER")
        .join(members, "principal_name", "left_anti")
        .agg(F.min("principal_name").alias("r"))
        .first()
    )
    if row is None or row["r"] is None:
        raise ValueError("every user is in geo or hr_admin")
    return row["r"]


def current_tags(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Tags in force on tables and columns."""
    return tags.current_tags(whole_log(spark, root, "tag_events", log))


def dangling_tags(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Tags in force on unknown or dropped objects or on missing columns."""
    return tags.dangling_tags(*_tag_inputs(spark, root, log))


def match_has_tag(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Columns matched by policies that name a tag key only."""
    return tags.match_has_tag(whole_log(spark, root, "access_policies", log), *_tag_inputs(spark, root, log))


def match_has_tag_value(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Columns matched by policies that name a tag key and value."""
    return tags.match_has_tag_value(
        whole_log(spark, root, "access_policies", log), *_tag_inputs(spark, root, log)
    )


def policy_bindings(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Policy-to-column bindings with conflict and missing-function status."""
    return tags.policy_bindings(whole_log(spark, root, "access_policies", log), *_tag_inputs(spark, root, log))


def policy_function_drift(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Policy functions whose argument type no longer matches the columns they are bound to."""
    return tags.policy_function_drift(
        policy_bindings(spark, root, log), states(spark, root, log), read_table(spark, root, "function_events")
    )


def untagged_copies(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Columns copied from tagged columns that masks and filters miss for want of the tag."""
    in_force, objects = _tag_inputs(spark, root, log)
    return lineage.untagged_copies(objects, in_force)


def unprotected_sensitive_columns(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Personal-data columns no column mask policy of their schema covers."""
    return tags.unprotected_sensitive_columns(
        whole_log(spark, root, "access_policies", log), *_tag_inputs(spark, root, log)
    )


def filter_nation_rule(spark: SparkSession, root: str, reader: str | None = None) -> DataFrame:
    """Landed suppliers under the nation filter, for one reader."""
    reader = reader or plain_reader(spark, root)
    groups = policies.reader_groups(read_table(spark, root, "group_members"), reader)
    return policies.apply_nation_filter(read_table(spark, root, "landed_suppliers"), groups)


def mask_address_rule(spark: SparkSession, root: str, reader: str | None = None) -> DataFrame:
    """Landed customers under the address mask, for one reader."""
    reader = reader or plain_reader(spark, root)
    groups = policies.reader_groups(read_table(spark, root, "group_members"), reader)
    return policies.apply_address_mask(read_table(spark, root, "landed_customers"), groups)


def reader_visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Supplier rows seen and raw addresses received by every user."""
    return policies.reader_visibility_matrix(
        read_table(spark, root, "principals"),
        read_table(spark, root, "group_members"),
        read_table(spark, root, "landed_suppliers"),
        read_table(spark, root, "landed_customers"),
    )


def publish_governed_copies(
    spark: SparkSession, root: str, catalog: str = "governed", schema: str = "published",
    warehouse: str | None = None,
) -> DataFrame:
    """Store customers and suppliers once per reader class and report what each copy holds."""
    customers = read_table(spark, root, "landed_customers")
    suppliers = read_table(spark, root, "landed_suppliers")
    reports = []
    for reader_class, groups in policies.READER_CLASSES.items():
        stored_customers = create_or_replace_table(
            policies.apply_address_mask(customers, groups), catalog, schema,
            f"customers_{reader_class}", root=warehouse,
        )
        stored_suppliers = create_or_replace_table(
            policies.apply_nation_filter(suppliers, groups), catalog, schema,
            f"suppliers_{reader_class}", root=warehouse,
        )
        reports.append(
            stored_customers.agg(
                F.lit(reader_class).alias("reader_class"),
                F.lit("customers").alias("table_name"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                policies.raw_address_count().alias("raw_addresses"),
            )
        )
        reports.append(
            stored_suppliers.agg(
                F.lit(reader_class).alias("reader_class"),
                F.lit("suppliers").alias("table_name"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.lit(0).cast("bigint").alias("raw_addresses"),
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def schema_drift_alerts(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Removed or retyped columns of live tables that still carry tags in force."""
    from castellan.operators import estate as estate_ops

    changes = estate_ops.column_changes(whole_log(spark, root, "object_events", log))
    return tags.schema_drift_alerts(
        changes, *_tag_inputs(spark, root, log), whole_log(spark, root, "access_policies", log)
    )


def _schema_drift_sql() -> str:
    from castellan.plans.estate import COLUMN_CHANGES_SQL

    return TAG_CTES + f"""
, cc AS ({COLUMN_CHANGES_SQL})
SELECT cc.object_id, cc.replace_seq, cc.column_name, cc.change, cc.old_type, cc.new_type,
       tg.tag_key, tg.tag_value, CAST(count(p.policy_name) AS BIGINT) AS bound_policies
FROM cc JOIN lt ON lt.object_id = cc.object_id
JOIN tg ON tg.object_id = cc.object_id AND lower(tg.column_name) = lower(cc.column_name)
LEFT JOIN access_policies p ON lower(p.catalog_name) = lower(lt.catalog_name)
  AND lower(p.schema_name) = lower(lt.schema_name) AND p.match_tag_key = tg.tag_key
  AND (p.match_tag_value IS NULL OR p.match_tag_value = tg.tag_value)
WHERE cc.change IN ('removed', 'retyped')
GROUP BY ALL
"""


# Reference SQL (DuckDB): removed or retyped columns of live tables still carrying tags.
SCHEMA_DRIFT_ALERTS_SQL = _schema_drift_sql()


# Reference SQL (DuckDB): what each reader class's stored copies hold.
PUBLISH_GOVERNED_COPIES_SQL = f"""
WITH classes(reader_class, geo, hr) AS (VALUES ('none', false, false), ('geo', true, false),
  ('hr_admin', false, true), ('both', true, true))
SELECT reader_class, 'customers' AS table_name,
  (SELECT CAST(count(*) AS BIGINT) FROM landed_customers) AS row_count,
  CASE WHEN hr THEN (SELECT CAST(count(*) AS BIGINT) FROM landed_customers
                     WHERE c_address IS NOT NULL AND c_address <> '{MASK_TEXT}')
       ELSE CAST(0 AS BIGINT) END AS raw_addresses
FROM classes
UNION ALL
SELECT reader_class, 'suppliers',
  CASE WHEN geo THEN (SELECT CAST(count(*) AS BIGINT) FROM landed_suppliers)
       ELSE (SELECT CAST(count(*) AS BIGINT) FROM landed_suppliers
             WHERE n_name IN ('UNITED STATES', 'CANADA')) END,
  CAST(0 AS BIGINT)
FROM classes
"""
