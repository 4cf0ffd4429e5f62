"""Quality, monitoring and classification jobs over the landed tables."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators import classify, monitoring, quality, records
from castellan.operators.tags import current_tags
from castellan.session import materialize, warehouse_root
from castellan.sources.event_logs import add_events, new_log, whole_log
from castellan.sources.landing import ARRIVING_TABLES, LANDED_KEYS, read_table
from castellan.sources.tables import create_or_replace_table

# Reference SQL (DuckDB): repeated rows and keys per landed table.
DUPLICATE_RECORD_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS BIGINT) AS null_keys,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t}
        WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)})) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT {', '.join(keys)} FROM (SELECT DISTINCT * FROM {t})
        WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}
        GROUP BY ALL HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys
FROM {t}"""
    for t, keys in LANDED_KEYS.items()
)

# Reference SQL (DuckDB): files, rows and arrival range per landing folder.
VOLUME_INVENTORY_SQL = """
WITH a AS (SELECT source_file, file_time FROM landed_customers UNION ALL
           SELECT source_file, file_time FROM landed_suppliers UNION ALL
           SELECT source_file, file_time FROM landed_orders)
SELECT regexp_extract(source_file, '^/landing/([^/]+)/', 1) AS folder,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
  min(file_time) AS first_arrival, max(file_time) AS last_arrival
FROM a GROUP BY folder
"""

# Reference SQL (DuckDB): rows and keys each landing file gave.
FILE_LINEAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT {LANDED_KEYS[t][0]}) AS BIGINT) AS distinct_keys, min(file_time) AS file_time
FROM {t} GROUP BY source_file"""
    for t, name in ARRIVING_TABLES.items()
)

# Reference SQL (DuckDB): quarantined line items with their failing rules.
QUARANTINE_SQL = """
WITH x AS (
  SELECT l_orderkey, l_linenumber, l_suppkey, l_quantity, l_extendedprice,
    list_sort(list_filter([
      CASE WHEN l_quantity IS NOT NULL AND l_quantity <= 0 THEN 'bad_quantity' END,
      CASE WHEN l_quantity IS NULL OR l_extendedprice IS NULL THEN 'null_measure' END,
      CASE WHEN NOT coalesce(l_orderkey IN (SELECT o_orderkey FROM landed_orders
                WHERE o_orderkey IS NOT NULL), false) THEN 'orphan_order' END,
      CASE WHEN NOT coalesce(l_suppkey IN (SELECT s_suppkey FROM landed_suppliers
                WHERE s_suppkey IS NOT NULL), false) THEN 'orphan_supplier' END
    ], lambda r: r IS NOT NULL)) AS reasons
  FROM landed_lines)
SELECT * FROM x WHERE len(reasons) > 0
"""


def _latest_sql(table: str, key: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key}
      ORDER BY file_time DESC, source_file DESC) AS rn FROM {table} WHERE {key} IS NOT NULL)
    WHERE rn = 1"""


# Reference SQL (DuckDB): latest version of every customer.
CURRENT_CUSTOMERS_SQL = _latest_sql("landed_customers", "c_custkey")
# Reference SQL (DuckDB): latest version of every supplier.
CURRENT_SUPPLIERS_SQL = _latest_sql("landed_suppliers", "s_suppkey")


def landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five landed tables under ``root`` by name."""
    return {name: read_table(spark, root, name) for name in LANDED_KEYS}


def arriving(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed tables with arrival times, by the table name they feed."""
    return {label: read_table(spark, root, name) for name, label in ARRIVING_TABLES.items()}


def latest_arrival(spark: SparkSession, root: str) -> datetime:
    """The greatest file_time over the arriving tables: the default monitoring time."""
    frames = [read_table(spark, root, n).select("file_time") for n in ARRIVING_TABLES]
    union = frames[0].unionByName(frames[1]).unionByName(frames[2])
    value = union.agg(F.max("file_time")).first()[0]
    if value is None:
        raise ValueError("no arrival time in the landed tables")
    return value


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and keys and null keys per landed table."""
    tables = {name: (df, LANDED_KEYS[name]) for name, df in landed(spark, root).items()}
    return quality.duplicate_record_report(tables)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every column of the landed tables."""
    frames = [quality.column_profile(df, name) for name, df in landed(spark, root).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts for every column of the landed tables."""
    return quality.approx_column_profiles(landed(spark, root))


def volume_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and arrival range per landing folder."""
    frames = [read_table(spark, root, n).select("source_file", "file_time") for n in ARRIVING_TABLES]
    return quality.volume_inventory(frames[0].unionByName(frames[1]).unionByName(frames[2]))


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and keys each landing file gave to each table."""
    frames = [
        quality.file_lineage(read_table(spark, root, name), label, LANDED_KEYS[name][0])
        for name, label in ARRIVING_TABLES.items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def quarantine_invalid_lines(
    spark: SparkSession, root: str, catalog: str = "main", schema: str = "sales",
    warehouse: str | None = None,
) -> DataFrame:
    """Store valid line items and quarantined ones (with reasons); return the quarantined."""
    # Checked once per table: that reads the lines again, but never stores them a second time.
    flagged = quality.flag_invalid_lines(
        read_table(spark, root, "landed_lines"),
        read_table(spark, root, "landed_orders"),
        read_table(spark, root, "landed_suppliers"),
    )
    create_or_replace_table(
        flagged.where(F.size("reasons") == 0).drop("reasons"), catalog, schema, "lineitem_valid", root=warehouse
    )
    return create_or_replace_table(
        flagged.where(F.size("reasons") > 0).select(
            "l_orderkey", "l_linenumber", "l_suppkey", "l_quantity", "l_extendedprice", "reasons"
        ),
        catalog, schema, "lineitem_quarantine", root=warehouse,
    )


def current_customers(spark: SparkSession, root: str, table_folder: str | None = None) -> DataFrame:
    """Merge customer files that have not been loaded yet into the current customers, and return those."""
    return _current_records(spark, root, "landed_customers", "c_custkey", table_folder)


def current_suppliers(spark: SparkSession, root: str, table_folder: str | None = None) -> DataFrame:
    """Merge supplier files that have not been loaded yet into the current suppliers, and return those."""
    return _current_records(spark, root, "landed_suppliers", "s_suppkey", table_folder)


def _current_records(spark: SparkSession, root: str, name: str, key: str, table_folder: str | None) -> DataFrame:
    """Keep the latest version per key in ``table_folder``, by default one for each root folder and landed table."""
    estate = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    folder = (table_folder or f"{warehouse_root(spark)}/current/{estate}/{name}").rstrip("/")
    return records.merge_new_files(read_table(spark, root, name), key, folder)


def table_freshness(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Freshness of each arriving table at ``as_of`` (default: latest arrival)."""
    return monitoring.table_freshness(arriving(spark, root), as_of or latest_arrival(spark, root))


def table_completeness(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Daily completeness of each arriving table at ``as_of`` (default: latest arrival)."""
    return monitoring.table_completeness(arriving(spark, root), as_of or latest_arrival(spark, root))


def schema_health(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """One health status per arriving table from freshness and completeness."""
    return monitoring.monitor(arriving(spark, root), as_of or latest_arrival(spark, root))


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Detector shares and flags for the string columns of landed customers."""
    return classify.classify_columns(read_table(spark, root, "landed_customers"))


def sampled_column_classification(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Detector shares estimated from a sample of landed customers."""
    return classify.sampled_classification(read_table(spark, root, "landed_customers"), fraction)


def add_tags(spark: SparkSession, root: str, tags: DataFrame, log: str) -> None:
    """Set those tags that are not in force yet."""
    events = whole_log(spark, root, "tag_events", log)
    missing = materialize(classify.missing_tags(tags, current_tags(events)))
    if not missing.isEmpty():
        add_events(classify.tag_set_events(missing, events), "tag_events", log)


def auto_protect(spark: SparkSession, root: str, object_id: str = "customers", log: str | None = None) -> DataFrame:
    """Tag the columns of landed customers that classification flags; tags not in force yet go to ``log`` as SET events."""
    log = log or new_log()
    found = classify.classify_columns(read_table(spark, root, "landed_customers"))
    tags = materialize(classify.protection_tags(found, object_id))
    add_tags(spark, root, tags, log)
    return tags


# DuckDB: the latest arrival over the arriving tables, the default monitoring time.
LATEST_ARRIVAL_EXPR = "(SELECT max(file_time) FROM (" + " UNION ALL ".join(
    f"SELECT file_time FROM {name}" for name in ARRIVING_TABLES
) + "))"


def _as_of_expr(as_of: str | None) -> str:
    return LATEST_ARRIVAL_EXPR if as_of is None else f"TIMESTAMP '{as_of}'"


def freshness_sql(as_of: str | None = None) -> str:
    """Reference SQL (DuckDB): freshness of the arriving tables at ``as_of`` (default: latest arrival)."""
    at = _as_of_expr(as_of)
    parts = " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, file_time FROM {name} "
        f"WHERE file_time <= {at}"
        for name, label in ARRIVING_TABLES.items()
    )
    names = " UNION ALL ".join(f"SELECT '{label}' AS table_name" for label in ARRIVING_TABLES.values())
    return f"""
WITH a AS ({parts}),
d AS (SELECT table_name, CAST(file_time AS DATE) AS day, max(file_time) AS last_time FROM a GROUP BY ALL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY table_name ORDER BY day) AS gap FROM d),
s AS (SELECT table_name, max(last_time) AS last_arrival, count(*) AS days, median(gap) AS med FROM g
      GROUP BY table_name),
n AS ({names})
SELECT n.table_name, last_arrival,
  CASE WHEN days >= 2 THEN CAST(med AS DOUBLE) END AS median_gap_days,
  CASE WHEN days >= 2 THEN epoch_us({at} - last_arrival) / 86400000000.0 END AS age_days,
  CASE WHEN coalesce(days, 0) < 2 THEN 'unknown'
       WHEN epoch_us({at} - last_arrival) / 86400000000.0 > 3 * med THEN 'stale'
       ELSE 'fresh' END AS status
FROM n LEFT JOIN s USING (table_name)
"""


def completeness_sql(as_of: str | None = None) -> str:
    """Reference SQL (DuckDB): daily completeness of the arriving tables at ``as_of`` (default: latest arrival)."""
    at = _as_of_expr(as_of)
    parts = " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, file_time FROM {name}" for name, label in ARRIVING_TABLES.items()
    )
    return f"""
WITH a AS ({parts}),
f AS (SELECT table_name, min(CAST(file_time AS DATE)) AS first_day FROM a GROUP BY table_name),
cal AS (SELECT table_name, CAST(unnest(generate_series(first_day,
          CAST({at} AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS day
        FROM f WHERE first_day <= CAST({at} AS DATE) - 1),
c AS (SELECT table_name, CAST(file_time AS DATE) AS day, count(*) AS n FROM a GROUP BY ALL),
j AS (SELECT cal.table_name, cal.day, CAST(coalesce(n, 0) AS BIGINT) AS row_count,
        row_number() OVER w AS rn, avg(coalesce(n, 0)) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS b
      FROM cal LEFT JOIN c USING (table_name, day)
      WINDOW w AS (PARTITION BY cal.table_name ORDER BY cal.day))
SELECT table_name, day, row_count, CASE WHEN rn > 7 THEN b END AS baseline,
  CASE WHEN rn <= 7 THEN 'unknown' WHEN row_count < b / 2 THEN 'incomplete' ELSE 'complete' END AS status
FROM j
"""
