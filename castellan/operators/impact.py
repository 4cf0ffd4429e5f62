"""What each landing file fed into the sales fact.

Every fact row comes from one line, order, customer and supplier row, and so from four
files. The join runs on rows that are already added up per key and file, and carries how
many fact rows each combination stands for, so repeated deliveries are never written out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize


#: Line items whose orders one task adds up, so that its memory doesn't grow with the tables.
LINES_PER_TASK = 100_000


def _per_file(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Rows per key and file; rows with a null key match nothing."""
    return df.dropna(subset=list(keys)).groupBy(*keys, F.col("source_file").alias(f"{name}_file")).agg(F.count("*").alias(f"{name}_rows"))


def landing_file_impact(lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per table and ``source_file``: its rows, and the fact rows, orders and sales amount it fed. Files that fed nothing stay."""
    tables = {"lineitem": lines, "orders": orders, "customers": customers, "suppliers": suppliers}
    amount = F.coalesce(F.col("l_extendedprice").cast("decimal(15,2)"), F.lit(0))
    parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_PER_TASK + 1)
    line_side = lines.dropna(subset=["l_orderkey", "l_suppkey"]).repartition(parts, "l_orderkey").groupBy(
        "l_orderkey", "l_suppkey", F.col("source_file").alias("lineitem_file")
    ).agg(F.count("*").alias("lineitem_rows"), F.sum(amount).alias("amount"))
    # Stored first, so that Spark can split the rows of a key that very many lines or orders share.
    customer_side = materialize(_per_file(customers, "customers", "c_custkey"))
    supplier_side = materialize(_per_file(suppliers, "suppliers", "s_suppkey"))
    order_side = _per_file(orders, "orders", "o_orderkey", "o_custkey").join(customer_side, F.col("o_custkey") == F.col("c_custkey"))
    copies = F.col("orders_rows") * F.col("customers_rows") * F.col("suppliers_rows")
    fed = line_side.join(order_side, F.col("l_orderkey") == F.col("o_orderkey")).join(
        supplier_side, F.col("l_suppkey") == F.col("s_suppkey")
    ).select(
        "o_orderkey",
        (copies * F.col("lineitem_rows")).alias("fact_rows"),
        (copies * F.col("amount")).cast("decimal(38,2)").alias("sales_amount"),
        *[f"{name}_file" for name in tables],
    ).repartition(parts, "o_orderkey").select(
        "o_orderkey", "fact_rows", "sales_amount",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"{name}_file").alias("source_file")) for name in tables])
        ).alias("file"),
    )
    per_order = fed.groupBy("file", "o_orderkey").agg(F.sum("fact_rows").alias("fact_rows"), F.sum("sales_amount").alias("sales_amount"))
    per_file = per_order.groupBy("file").agg(
        F.sum("fact_rows").alias("fact_rows"), F.count("*").alias("orders"), F.sum("sales_amount").alias("sales_amount")
    ).select(F.col("file.table_name").alias("fed_table"), F.col("file.source_file").alias("fed_file"), "fact_rows", "orders", "sales_amount")
    files = reduce(
        DataFrame.unionByName,
        [df.groupBy("source_file").agg(F.count("*").alias("file_rows")).withColumn("table_name", F.lit(name)) for name, df in tables.items()],
    )
    same = (F.col("table_name") == F.col("fed_table")) & F.col("source_file").eqNullSafe(F.col("fed_file"))
    return files.join(per_file, same, "left").select(
        "table_name", "source_file", "file_rows",
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("sales_amount", F.lit(0)).cast("decimal(25,2)").alias("sales_amount"),
    )
