"""The sales star: joins of landed records and gapless surrogate keys.

``number_rows`` gives every row a number 1..N in one global order without
sending all rows through one task. Rows are range-partitioned on the full sort
key (so one hot leading value is still split by the later keys), sorted inside
each partition, and given their position in the partition. That intermediate
result is checkpointed, which fixes the range bounds once; per-partition counts
(one row per partition) then give each partition its offset.

``sales_fact`` joins line items to orders, customers and suppliers. Each
dimension side is first reduced to one row per key with a multiplicity, so no
join can multiply rows inside a shuffle; the multiplicities are expanded once
at the end, which gives exactly the rows of the plain inner joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import ensure_checkpoint_dir, materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(
    df: DataFrame,
    order_by: list[str],
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..N without gaps, ascending by ``order_by`` with nulls first.

    Equal to ``row_number().over(Window.orderBy(*order_by))`` cast to bigint,
    but computed in parallel. Rows equal in every sort column may swap numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys: list[Column] = [F.col(c).asc_nulls_first() for c in order_by]
    positioned = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        )
    )
    fixed = positioned.checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per range partition: a size fixed by ``n``, so broadcasting is safe.
    numbered = fixed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.select(name, *df.columns)


def _key_counts(df: DataFrame, key: str, *carry: str) -> DataFrame:
    """One row per distinct (key, carry...) with how many rows share it."""
    return df.where(F.col(key).isNotNull()).groupBy(key, *carry).agg(
        F.count(F.lit(1)).alias(f"_m_{key}")
    )


SALES_FACT_ORDER = ["order_key", "lineitem_key", "supplier_key", "sales_amount", "quantity"]


def sales_fact_rows(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Matched fact rows without the surrogate key.

    Inner joins: line to order on the order key, order to customer on the
    customer key, line to supplier on the supplier key. A key present k times
    on a side multiplies its matches by k, as a plain join would.
    """
    order_side = _key_counts(orders, "o_orderkey", "o_custkey", "o_orderdate")
    # Stored first, so that Spark can split the rows of a key that very many lines or orders share.
    customer_side = materialize(_key_counts(customers, "c_custkey"))
    supplier_side = materialize(_key_counts(suppliers, "s_suppkey"))

    orders_with_customers = order_side.join(
        customer_side, order_side["o_custkey"] == customer_side["c_custkey"]
    ).select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        (F.col("_m_o_orderkey") * F.col("_m_c_custkey")).alias("_m_order"),
    )
    line_cols = lines.select("l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_quantity")
    joined = line_cols.join(
        orders_with_customers, line_cols["l_orderkey"] == orders_with_customers["o_orderkey"]
    ).join(supplier_side, F.col("l_suppkey") == supplier_side["s_suppkey"])
    multiplicity = F.col("_m_order") * F.col("_m_s_suppkey")
    expanded = joined.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), multiplicity.cast("int")))
    )
    return expanded.select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("l_linenumber").cast("int").alias("lineitem_key"),
        F.col("o_custkey").cast("bigint").alias("customer_key"),
        F.col("s_suppkey").cast("bigint").alias("supplier_key"),
        F.col("o_orderdate").cast("date").alias("date_key"),
        F.col("l_extendedprice").cast("decimal(15,2)").alias("sales_amount"),
        F.col("l_quantity").cast("decimal(15,2)").alias("quantity"),
    )


def sales_fact(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """The sales fact: matched rows numbered by ``sales_key`` 1..N.

    The key ascends by order key, line number, supplier key, amount and
    quantity, nulls first.
    """
    rows = sales_fact_rows(lines, orders, customers, suppliers)
    return number_rows(rows, SALES_FACT_ORDER, "sales_key", partitions)


def order_line_join(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line items joined to their orders on the order key; unmatched rows drop out."""
    left = lines.select("l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice")
    right = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus")
    return left.join(right, left["l_orderkey"] == right["o_orderkey"]).select(
        "l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice",
        "o_custkey", "o_orderdate", "o_orderstatus",
    )


def _reference_check(
    name: str, referring: DataFrame, fk: str, referred: DataFrame, pk: str
) -> DataFrame:
    """Rows of ``referring`` whose ``fk`` is null or matches no ``referred.pk``.

    The referring side is reduced to one row per key first, so a hot key costs
    one row in the join, never a skewed partition.
    """
    per_key = referring.groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    known = referred.select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = known.withColumn("_known", F.lit(True))
    flagged = per_key.join(known, "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.lit(name).alias("check"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    )


def referential_integrity_report(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Rows each join of the sales fact would silently drop: null keys and orphans."""
    return (
        _reference_check("line_order", lines, "l_orderkey", orders, "o_orderkey")
        .unionByName(_reference_check("order_customer", orders, "o_custkey", customers, "c_custkey"))
        .unionByName(_reference_check("line_supplier", lines, "l_suppkey", suppliers, "s_suppkey"))
    )


def sales_by_nation(fact: DataFrame, suppliers: DataFrame, nations: DataFrame) -> DataFrame:
    """Sales rows, quantity and amount per supplier nation and month.

    ``suppliers`` has one record per supplier the reader may see; sales of others don't
    count, so that a row filter on suppliers also holds for the fact built from them. The
    fact is added up per supplier and month first, which leaves little to join.
    """
    month = F.trunc("date_key", "month").alias("month")
    monthly = fact.groupBy("supplier_key", month).agg(
        F.count("*").alias("sales_rows"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )
    visible = suppliers.select(F.col("s_suppkey").alias("supplier_key"), F.col("s_nationkey").alias("n_nationkey"))
    named = monthly.join(visible, "supplier_key").join(nations.select("n_nationkey", F.col("n_name").alias("nation")), "n_nationkey", "left")
    return named.groupBy("nation", "month").agg(
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("quantity").cast("decimal(25,2)").alias("quantity"),
        F.sum("sales_amount").cast("decimal(25,2)").alias("sales_amount"),
    )
