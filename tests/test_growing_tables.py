"""What keeps the work of one task, and what is stored on the way, small on large tables."""

from decimal import Decimal

from castellan.operators import impact, quality


def test_only_keys_without_a_match_are_stored_to_check_lines(spark, monkeypatch):
    stored = []
    keep = quality.materialize
    monkeypatch.setattr(quality, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    lines = spark.range(100).selectExpr(
        "nullif(id, 0) AS l_orderkey", "id % 5 AS l_suppkey", "cast(1 AS decimal(15,2)) AS l_quantity", "cast(1 AS decimal(15,2)) AS l_extendedprice"
    )
    orders, suppliers = spark.range(1, 99).toDF("o_orderkey"), spark.range(5).toDF("s_suppkey")
    flagged = quality.flag_invalid_lines(lines, orders, suppliers).where("size(reasons) > 0")
    assert {(r.l_orderkey, *r.reasons) for r in flagged.collect()} == {(None, "orphan_order"), (99, "orphan_order")}
    assert sorted(df.count() for df in stored) == [0, 1]


def test_file_impact_takes_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(impact, "LINES_PER_TASK", 10)
    lines = spark.range(200).selectExpr("id % 50 AS l_orderkey", "1L AS l_suppkey", "cast(2 AS decimal(15,2)) AS l_extendedprice", "'l' AS source_file")
    orders = spark.range(50).selectExpr("id AS o_orderkey", "1L AS o_custkey", "if(id < 20, 'o1', 'o2') AS source_file")
    customers = spark.createDataFrame([(1, "c")], "c_custkey bigint, source_file string")
    suppliers = spark.createDataFrame([(1, "s"), (2, "unused")], "s_suppkey bigint, source_file string")
    found = impact.landing_file_impact(lines, orders, customers, suppliers)
    assert "hashpartitioning(o_orderkey#" in (plan := found._jdf.queryExecution().toString()) and ", 21), REPARTITION_BY_NUM" in plan
    assert {tuple(r) for r in found.collect()} == {
        ("lineitem", "l", 200, 200, 50, Decimal(400)), ("orders", "o1", 20, 80, 20, Decimal(160)), ("orders", "o2", 30, 120, 30, Decimal(240)),
        ("customers", "c", 1, 200, 50, Decimal(400)), ("suppliers", "s", 1, 200, 50, Decimal(400)), ("suppliers", "unused", 1, 0, 0, Decimal(0)),
    }
