from pyspark.sql import Window
from pyspark.sql import functions as F

from castellan.operators import star as star_ops
from castellan.plans import star
from tests.oracle import assert_same


def test_sales_fact_matches_sql(spark, sf001):
    fact = star.build_sales_fact(spark, sf001)
    assert fact.schema.simpleString() == (
        "struct<sales_key:bigint,order_key:bigint,lineitem_key:int,customer_key:bigint,"
        "supplier_key:bigint,date_key:date,sales_amount:decimal(15,2),quantity:decimal(15,2)>"
    )
    assert_same(fact, sf001, star.SALES_FACT_SQL)


def test_line_numbering_matches_sql(spark, sf001):
    assert_same(star.surrogate_key(spark, sf001), sf001, star.LINE_NUMBERING_SQL)


def test_order_line_join_and_integrity(spark, odd_dir):
    assert_same(star.order_line_join(spark, odd_dir), odd_dir, star.ORDER_LINE_JOIN_SQL)
    assert_same(
        star.referential_integrity_report(spark, odd_dir), odd_dir, star.REFERENTIAL_INTEGRITY_SQL
    )


def test_numbering_equals_plain_window_under_any_partitioning(spark):
    # Made-up rows with nulls, ties and a hot leading key.
    data = [(k % 3 if k % 7 else None, k % 5, (k * 7) % 4) for k in range(500)]
    df = spark.createDataFrame(data, "a int, b int, c int")
    order = ["a", "b", "c"]
    plain = df.withColumn(
        "n", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    for parts in (1, 3, 17):
        mine = star_ops.number_rows(df.repartition(parts), order, "n", partitions=parts)
        got = sorted(tuple(r) for r in mine.select("n", *order).collect())
        want = sorted(tuple(r) for r in plain.select("n", *order).collect())
        assert got == want


def test_fact_plan_has_no_single_partition_window(spark, sf0001):
    from castellan.sources.landing import read_table

    rows = star_ops.sales_fact_rows(
        read_table(spark, sf0001, "landed_lines"), read_table(spark, sf0001, "landed_orders"),
        read_table(spark, sf0001, "landed_customers"), read_table(spark, sf0001, "landed_suppliers"),
    )
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_fact_from_named_tables_equals_fact_from_files(spark, sf0001):
    from castellan.plans import ingest

    ingest.load_landing_tables(spark, sf0001, catalog="main", schema="landing")
    named = star.sales_fact_from_tables(
        spark, "main__landing.lineitem", "main__landing.orders", "main__landing.customers",
        "main__landing.suppliers", catalog="main", schema="marts",
    )
    direct = star.build_sales_fact(spark, sf0001, catalog="main", schema="marts_direct")
    assert named.exceptAll(direct).count() == 0 and direct.exceptAll(named).count() == 0
    assert spark.table("main__marts.sales_fact").count() == direct.count()
