"""A sales fact that grows by what each day's landing files add.

A match of a line, order, customer and supplier exists from the day on which the last of
its order, customer and supplier rows arrived. So a run joins only combinations with a row
that is new, and numbers them after the stored ones: stored rows are never touched, and how
many days one run takes in changes nothing.

Every run writes a folder named by the last day it took in. A run counts once Spark has
marked its folder as complete; one that stopped before is ignored and done again. A day is
taken in whole, so run after its last file has landed, and one run at a time.
"""

from __future__ import annotations

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators.star import SALES_FACT_ORDER, number_rows
from castellan.session import materialize, temporary_stages
from castellan.sources.volumes import matching_paths

FACT_SCHEMA = (
    "sales_key bigint, order_key bigint, lineitem_key int, customer_key bigint, supplier_key bigint, date_key date, "
    "sales_amount decimal(15,2), quantity decimal(15,2), arrival_day date"
)
_THROUGH = re.compile(r"/through=([0-9-]+)/")


def _complete_runs(spark: SparkSession, folder: str) -> dict[date, str]:
    """The folder of each complete run by the last day it took in."""
    paths = matching_paths(spark, f"{folder}/through=*/attempt=*/_SUCCESS")
    return {date.fromisoformat(_THROUGH.search(path).group(1)): path.removesuffix("/_SUCCESS") for path in paths}


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as of the last complete run."""
    paths = list(_complete_runs(spark, folder).values())
    return spark.read.schema(FACT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FACT_SCHEMA)


def _arrivals(df: DataFrame, name: str, until: date, *columns: str) -> DataFrame:
    """How many equal rows arrived on each day up to ``until``; rows with a null key match nothing."""
    day = F.to_date("file_time")
    return df.where(day <= F.lit(until)).dropna(subset=[columns[0]]).groupBy(*columns, day.alias(f"{name}_day")).agg(
        F.count("*").alias(f"{name}_copies")
    )


def new_matches(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame, after: date | None, until: date
) -> DataFrame:
    """Fact rows, not numbered, that became complete after day ``after`` and up to ``until``."""
    # Stored first: each is read twice, and Spark can split the rows of a key that very many lines or orders share.
    order_side = materialize(_arrivals(orders, "order", until, "o_orderkey", "o_custkey", "o_orderdate"))
    customer_side = materialize(_arrivals(customers, "customer", until, "c_custkey"))
    supplier_side = materialize(_arrivals(suppliers, "supplier", until, "s_suppkey"))
    line_side = lines.select("l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_quantity")

    is_new = lambda name: F.lit(True) if after is None else F.col(f"{name}_day") > F.lit(after)
    of_customer, of_order, of_supplier = (
        F.col(a) == F.col(b) for a, b in (("o_custkey", "c_custkey"), ("l_orderkey", "o_orderkey"), ("l_suppkey", "s_suppkey"))
    )
    new_orders, old_orders = order_side.where(is_new("order")), order_side.where(~is_new("order"))
    new_customers, old_customers = customer_side.where(is_new("customer")), customer_side.where(~is_new("customer"))
    fresh = new_orders.join(customer_side, of_customer).unionByName(old_orders.join(new_customers, of_customer))
    known = old_orders.join(old_customers, of_customer)
    matches = line_side.join(fresh, of_order).join(supplier_side, of_supplier).unionByName(
        line_side.join(supplier_side.where(is_new("supplier")), of_supplier).join(known, of_order), allowMissingColumns=True
    )
    copies = F.col("order_copies") * F.col("customer_copies") * F.col("supplier_copies")
    return matches.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("l_linenumber").cast("int").alias("lineitem_key"),
        F.col("o_custkey").cast("bigint").alias("customer_key"),
        F.col("s_suppkey").cast("bigint").alias("supplier_key"),
        F.col("o_orderdate").cast("date").alias("date_key"),
        F.col("l_extendedprice").cast("decimal(15,2)").alias("sales_amount"),
        F.col("l_quantity").cast("decimal(15,2)").alias("quantity"),
        F.greatest("order_day", "customer_day", "supplier_day").alias("arrival_day"),
    )


def update_fact(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame, folder: str, until: date | None = None
) -> DataFrame:
    """Add the matches of all days that are new, up to ``until``, to the fact in ``folder``, and return all of it."""
    spark = lines.sparkSession
    after = max(_complete_runs(spark, folder), default=None)
    newest = [df.agg(F.to_date(F.max("file_time"))).first()[0] for df in (orders, customers, suppliers)]
    last = max((day for day in newest if day), default=None)
    last = min(last, until) if last and until else last
    if last and (after is None or last > after):
        with temporary_stages(spark):
            start = stored_fact(spark, folder).agg(F.coalesce(F.max("sales_key"), F.lit(0))).first()[0]
            added = number_rows(new_matches(lines, orders, customers, suppliers, after, last), ["arrival_day", *SALES_FACT_ORDER], "sales_key")
            added.withColumn("sales_key", F.col("sales_key") + F.lit(start)).write.parquet(f"{folder}/through={last}/attempt={uuid.uuid4().hex}")
    return stored_fact(spark, folder)
