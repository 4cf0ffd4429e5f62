"""Jobs of the sales star, each reading the landed tables under a root folder."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from castellan.operators import fact_updates, impact, policies, records, star
from castellan.plans.governance import plain_reader
from castellan.session import warehouse_root
from castellan.sources.landing import read_table, with_stored_folder
from castellan.sources.tables import create_or_replace_table

# Reference SQL (DuckDB) for the sales fact over the landed tables.
SALES_FACT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.o_orderkey NULLS FIRST, l.l_linenumber NULLS FIRST,
              s.s_suppkey NULLS FIRST, l.l_extendedprice NULLS FIRST, l.l_quantity NULLS FIRST)
            AS BIGINT) AS sales_key,
       o.o_orderkey AS order_key, l.l_linenumber AS lineitem_key, c.c_custkey AS customer_key,
       s.s_suppkey AS supplier_key, o.o_orderdate AS date_key,
       l.l_extendedprice AS sales_amount, l.l_quantity AS quantity
FROM landed_lines l
JOIN landed_orders o ON l.l_orderkey = o.o_orderkey
JOIN landed_customers c ON o.o_custkey = c.c_custkey
JOIN landed_suppliers s ON l.l_suppkey = s.s_suppkey
"""

# Reference SQL (DuckDB) for numbering every landed line item.
LINE_NUMBERING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l_orderkey NULLS FIRST, l_linenumber NULLS FIRST,
              l_suppkey NULLS FIRST, l_extendedprice NULLS FIRST, l_quantity NULLS FIRST)
            AS BIGINT) AS row_num,
       l_orderkey, l_linenumber, l_suppkey, l_extendedprice, l_quantity
FROM landed_lines
"""

# Reference SQL (DuckDB) for the line-to-order join.
ORDER_LINE_JOIN_SQL = """
SELECT l_orderkey, l_linenumber, l_suppkey, l_extendedprice, o_custkey, o_orderdate, o_orderstatus
FROM landed_lines JOIN landed_orders ON l_orderkey = o_orderkey
"""

# Reference SQL (DuckDB) for the rows each fact join drops.
REFERENTIAL_INTEGRITY_SQL = """
WITH checks AS (
  SELECT 'line_order' AS "check", l_orderkey AS k,
         l_orderkey IN (SELECT o_orderkey FROM landed_orders WHERE o_orderkey IS NOT NULL) AS hit
  FROM landed_lines
  UNION ALL
  SELECT 'order_customer', o_custkey,
         o_custkey IN (SELECT c_custkey FROM landed_customers WHERE c_custkey IS NOT NULL)
  FROM landed_orders
  UNION ALL
  SELECT 'line_supplier', l_suppkey,
         l_suppkey IN (SELECT s_suppkey FROM landed_suppliers WHERE s_suppkey IS NOT NULL)
  FROM landed_lines
)
SELECT "check", CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT hit) AS BIGINT) AS orphan_keys
FROM checks GROUP BY "check"
"""


def sales_fact_from_tables(
    spark: SparkSession,
    lines_table: str,
    orders_table: str,
    customers_table: str,
    suppliers_table: str,
    catalog: str,
    schema: str,
    target: str = "sales_fact",
    root: str | None = None,
) -> DataFrame:
    """Build the sales fact from four named tables and store it, replacing any earlier one."""
    fact = star.sales_fact(
        spark.table(lines_table),
        spark.table(orders_table),
        spark.table(customers_table),
        spark.table(suppliers_table),
    )
    return create_or_replace_table(fact, catalog, schema, target, root=root)


def build_sales_fact(
    spark: SparkSession, root: str, catalog: str = "main", schema: str = "sales",
    warehouse: str | None = None,
) -> DataFrame:
    """Build the sales fact from the landed tables and store it as ``catalog.schema.sales_fact``."""
    fact = star.sales_fact(
        read_table(spark, root, "landed_lines"),
        read_table(spark, root, "landed_orders"),
        read_table(spark, root, "landed_customers"),
        read_table(spark, root, "landed_suppliers"),
    )
    return create_or_replace_table(fact, catalog, schema, "sales_fact", root=warehouse)


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Number every landed line item 1..N in one global order."""
    lines = read_table(spark, root, "landed_lines").select(
        "l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_quantity"
    )
    return star.number_rows(lines, list(lines.columns), "row_num")


def order_line_join(spark: SparkSession, root: str) -> DataFrame:
    """Landed line items joined to their orders."""
    return star.order_line_join(
        read_table(spark, root, "landed_lines"), read_table(spark, root, "landed_orders")
    )


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Null keys and orphans for each join of the sales fact."""
    return star.referential_integrity_report(
        read_table(spark, root, "landed_lines"),
        read_table(spark, root, "landed_orders"),
        read_table(spark, root, "landed_customers"),
        read_table(spark, root, "landed_suppliers"),
    )


def governed_sales_sql(in_geo: bool) -> str:
    """Reference SQL (DuckDB): sales per supplier nation and month as a reader in or outside geo may see them."""
    visible = "" if in_geo else "WHERE n_name IN ('UNITED STATES', 'CANADA')"
    return f"""
WITH fact AS ({SALES_FACT_SQL}),
latest AS (SELECT * FROM landed_suppliers QUALIFY row_number() OVER (PARTITION BY s_suppkey
  ORDER BY file_time DESC, source_file DESC, s_nationkey DESC NULLS LAST, n_name DESC NULLS LAST) = 1),
visible AS (SELECT s_suppkey, s_nationkey FROM latest {visible})
SELECT n.n_name AS nation, CAST(date_trunc('month', date_key) AS DATE) AS month, count(*) AS sales_rows,
       CAST(sum(quantity) AS DECIMAL(25,2)) AS quantity, CAST(sum(sales_amount) AS DECIMAL(25,2)) AS sales_amount
FROM fact JOIN visible ON supplier_key = s_suppkey LEFT JOIN landed_nations n ON n_nationkey = s_nationkey
GROUP BY ALL
"""


# Reference SQL (DuckDB): what the default reader, who is outside geo, may see.
GOVERNED_SALES_SQL = governed_sales_sql(False)


def governed_sales_report(spark: SparkSession, root: str, reader: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Sales per supplier nation and month from the stored fact, without suppliers that are hidden from the reader."""
    fact = build_sales_fact(spark, root, warehouse=warehouse)
    groups = policies.reader_groups(read_table(spark, root, "group_members"), reader or plain_reader(spark, root))
    latest = records.latest_versions(
        read_table(spark, root, "landed_suppliers").select("s_suppkey", "s_nationkey", "n_name", "file_time", "source_file"),
        "s_suppkey", ("file_time", "source_file", "s_nationkey", "n_name"),
    )
    return star.sales_by_nation(fact, policies.apply_nation_filter(latest, groups), read_table(spark, root, "landed_nations"))


def landing_file_impact(spark: SparkSession, root: str, lines_folder: str) -> DataFrame:
    """What each landing file fed into the sales fact; line items lie in one folder per delivery under ``lines_folder``."""
    return impact.landing_file_impact(
        with_stored_folder(spark.read.parquet(lines_folder)),
        read_table(spark, root, "landed_orders"),
        read_table(spark, root, "landed_customers"),
        read_table(spark, root, "landed_suppliers"),
    )


# Reference SQL (DuckDB): the sales fact numbered by the day on which each match became complete.
GROWING_FACT_SQL = """
WITH m AS (
  SELECT o_orderkey AS order_key, l_linenumber AS lineitem_key, c_custkey AS customer_key, s_suppkey AS supplier_key,
    o_orderdate AS date_key, l_extendedprice AS sales_amount, l_quantity AS quantity,
    CAST(greatest(o.file_time, c.file_time, s.file_time) AS DATE) AS arrival_day
  FROM landed_lines JOIN landed_orders o ON l_orderkey = o_orderkey
  JOIN landed_customers c ON o_custkey = c_custkey JOIN landed_suppliers s ON l_suppkey = s_suppkey)
SELECT row_number() OVER (ORDER BY arrival_day, order_key, lineitem_key NULLS FIRST, supplier_key,
  sales_amount NULLS FIRST, quantity NULLS FIRST) AS sales_key, * FROM m
"""


def incremental_sales_fact(spark: SparkSession, root: str, fact_folder: str | None = None, until: date | None = None) -> DataFrame:
    """Add what new landing days complete to the stored sales fact, by default one for each root folder, and return all of it."""
    estate = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return fact_updates.update_fact(
        *(read_table(spark, root, name) for name in ("landed_lines", "landed_orders", "landed_customers", "landed_suppliers")),
        (fact_folder or f"{warehouse_root(spark)}/growing-fact/{estate}").rstrip("/"), until,
    )
