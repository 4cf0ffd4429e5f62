"""Storing query results as named tables, safely.

A table name has three parts, catalog.schema.table, compared without regard
to case. Spark's session catalog has one level of databases, so a name maps to
the database ``<catalog>__<schema>`` and the table inside it.

Replacing a table never overwrites its files in place: the new content is
written to a fresh folder first and the name is pointed at it only after the
write succeeded. If the write fails, the earlier table stays registered and
readable with its earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from castellan.session import warehouse_root


def database_name(catalog: str, schema: str) -> str:
    """The Spark database holding tables of ``catalog.schema``."""
    parts = [catalog.strip().lower(), schema.strip().lower()]
    for part in parts:
        if not part or "__" in part or "." in part or "`" in part:
            raise ValueError(f"invalid catalog or schema name part: {part!r}")
    return "__".join(parts)


def table_identifier(catalog: str, schema: str, table: str) -> str:
    """The quoted Spark identifier of a three-part table name."""
    name = table.strip().lower()
    if not name or "`" in name:
        raise ValueError(f"invalid table name: {table!r}")
    return f"`{database_name(catalog, schema)}`.`{name}`"


def create_or_replace_table(
    df: DataFrame,
    catalog: str,
    schema: str,
    table: str,
    format: str = "parquet",
    root: str | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Store ``df`` under catalog.schema.table, replacing any earlier table.

    The rows are written to a new folder first; only then is the name
    re-registered as an external table over that folder. A failure while
    writing leaves the previous table as it was. Returns the stored table.
    """
    spark = df.sparkSession
    root = (root or warehouse_root(spark)).rstrip("/")
    ident = table_identifier(catalog, schema, table)
    location = (
        f"{root}/{database_name(catalog, schema)}/{table.strip().lower()}/"
        f"v-{uuid.uuid4().hex}"
    )
    df.write.format(format).mode("errorifexists").save(location)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_name(catalog, schema)}`")
    name = ident.replace("`", "")
    earlier = None
    if spark.catalog.tableExists(name):
        earlier = table_location(spark, catalog, schema, table), table_format(spark, catalog, schema, table)
    spark.sql(f"DROP TABLE IF EXISTS {ident}")
    try:
        spark.catalog.createTable(name, source=format, schema=df.schema, description=comment, path=location)
    except Exception:
        if earlier:
            spark.catalog.createTable(name, path=earlier[0], source=earlier[1])
        raise
    return spark.table(ident)


def append_rows(df: DataFrame, catalog: str, schema: str, table: str, root: str | None = None) -> DataFrame:
    """Add rows to a stored table, which is made when there is none yet. Returns the stored table."""
    spark = df.sparkSession
    ident = table_identifier(catalog, schema, table)
    if not spark.catalog.tableExists(ident.replace("`", "")):
        return create_or_replace_table(df, catalog, schema, table, root=root)
    df.select(*spark.table(ident).columns).write.insertInto(ident)
    return spark.table(ident)


def table_scan(spark: SparkSession, name: str, catalog: str | None = None,
               schema: str | None = None) -> DataFrame:
    """Read a stored table by three-part name, or by bare name within catalog.schema."""
    parts = [p.strip().strip("`") for p in name.split(".")]
    if len(parts) == 3:
        catalog, schema, table = parts
    elif len(parts) == 1 and catalog and schema:
        table = parts[0]
    else:
        raise ValueError(f"give a three-part name or a catalog and schema: {name!r}")
    return spark.table(table_identifier(catalog, schema, table))


def create_table_using(
    df: DataFrame, catalog: str, schema: str, table: str, format: str, root: str | None = None
) -> DataFrame:
    """Store ``df`` in a chosen table format; tables of any format join freely."""
    return create_or_replace_table(df, catalog, schema, table, format=format, root=root)


def table_format(spark: SparkSession, catalog: str, schema: str, table: str) -> str:
    """The storage format a stored table reports in its detailed description."""
    ident = table_identifier(catalog, schema, table)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Provider'").collect()
    return rows[0]["data_type"].lower() if rows else ""


def table_location(spark: SparkSession, catalog: str, schema: str, table: str) -> str:
    """The folder a stored table reads from."""
    ident = table_identifier(catalog, schema, table)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def drop_table(spark: SparkSession, catalog: str, schema: str, table: str) -> str:
    """Drop a stored table's name and return its folder; the files stay for a restore."""
    location = table_location(spark, catalog, schema, table)
    spark.sql(f"DROP TABLE {table_identifier(catalog, schema, table)}")
    return location


def restore_dropped_table(
    spark: SparkSession, catalog: str, schema: str, table: str, location: str, format: str = "parquet"
) -> DataFrame:
    """Register a dropped table's folder under its name again; fails if the name is in use."""
    ident = table_identifier(catalog, schema, table)
    if spark.catalog.tableExists(ident.replace("`", "")):
        raise ValueError(f"{catalog}.{schema}.{table} already exists")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_name(catalog, schema)}`")
    spark.catalog.createTable(ident.replace("`", ""), path=location, source=format)
    return spark.table(ident)
