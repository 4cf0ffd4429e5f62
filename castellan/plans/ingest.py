"""Loading landing folders into tables, and storing tables in another format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.sources.landing import read_mixed_files, read_table
from castellan.sources.tables import create_or_replace_table, table_format

# Landed tables and the table each is stored as.
LOAD_TARGETS: dict[str, str] = {
    "landed_customers": "customers",
    "landed_suppliers": "suppliers",
    "landed_nations": "nations",
    "landed_orders": "orders",
    "landed_lines": "lineitem",
}

SECOND_FORMAT = "orc"  # the second table format: suppliers are stored in it


def load_landing_tables(
    spark: SparkSession, root: str, catalog: str = "main", schema: str = "sales",
    warehouse: str | None = None,
) -> DataFrame:
    """Store each landing folder as its own table, replacing earlier versions.

    Suppliers are stored in the second format. Returns (table_name, row_count,
    column_count) of the tables read back.
    """
    reports = []
    for source, target in LOAD_TARGETS.items():
        fmt = SECOND_FORMAT if target == "suppliers" else "parquet"
        stored = create_or_replace_table(
            read_table(spark, root, source), catalog, schema, target, format=fmt, root=warehouse
        )
        reports.append(
            stored.agg(
                F.lit(target).alias("table_name"),
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.lit(len(stored.columns)).cast("int").alias("column_count"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def create_or_replace_nations(
    spark: SparkSession, root: str, catalog: str = "main", schema: str = "sales",
    table: str = "nations_snapshot", warehouse: str | None = None,
) -> DataFrame:
    """Store landed nations under a name, replacing any earlier table, and read it back."""
    return create_or_replace_table(
        read_table(spark, root, "landed_nations"), catalog, schema, table, root=warehouse
    )


def load_mixed_folder(
    spark: SparkSession, folder: str, catalog: str, schema: str, table: str, columns: str | None = None, warehouse: str | None = None,
) -> DataFrame:
    """Store the files of a landing folder, whatever their formats, as one table that replaces any earlier one."""
    return create_or_replace_table(read_mixed_files(spark, folder, columns), catalog, schema, table, root=warehouse)


def store_in_second_format(
    spark: SparkSession, root: str, catalog: str = "main", schema: str = "sales",
    table: str = "suppliers_orc", warehouse: str | None = None,
) -> DataFrame:
    """Store landed suppliers in the second format and read them back."""
    stored = create_or_replace_table(
        read_table(spark, root, "landed_suppliers"), catalog, schema, table,
        format=SECOND_FORMAT, root=warehouse,
    )
    if table_format(spark, catalog, schema, table) != SECOND_FORMAT:
        raise RuntimeError("stored table does not report the second format")
    return stored


def stamp_context(df: DataFrame, principal: str | None = None, catalog: str | None = None,
                  schema: str | None = None) -> DataFrame:
    """Add acting_user, acting_catalog and acting_schema; missing parts come from the session."""
    return df.withColumns(
        {
            "acting_user": F.lit(principal) if principal is not None else F.current_user(),
            "acting_catalog": F.lit(catalog) if catalog is not None else F.current_catalog(),
            "acting_schema": F.lit(schema) if schema is not None else F.current_schema(),
        }
    )


def stamp_audit_context(spark: SparkSession, root: str, principal: str | None = None,
                        catalog: str | None = None, schema: str | None = None) -> DataFrame:
    """Landed nations with the acting user, catalog and schema on every row."""
    return stamp_context(read_table(spark, root, "landed_nations"), principal, catalog, schema)


# Reference SQL (DuckDB): rows and columns of each stored landing table.
LOAD_LANDING_TABLES_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 13 AS column_count
FROM landed_customers
UNION ALL SELECT 'suppliers', CAST(count(*) AS BIGINT), 10 FROM landed_suppliers
UNION ALL SELECT 'nations', CAST(count(*) AS BIGINT), 4 FROM landed_nations
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT), 11 FROM landed_orders
UNION ALL SELECT 'lineitem', CAST(count(*) AS BIGINT), 16 FROM landed_lines
"""

# Reference SQL (DuckDB): the stored nations table equals its input.
STORED_NATIONS_SQL = "SELECT * FROM landed_nations"

# Reference SQL (DuckDB): suppliers stored in the second format equal their input.
STORED_SUPPLIERS_SQL = "SELECT * FROM landed_suppliers"
