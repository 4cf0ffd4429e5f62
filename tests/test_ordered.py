from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from castellan.operators.ordered import _split, running_by_key, running_totals

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    keys=st.lists(st.sampled_from(["a", "b", None]), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_running_by_key_equals_windows(spark, keys, parts):
    # Made-up events: a hot key, a null key, and unique orders within each key.
    rows = [(k, i, (i * 7) % 5 - 2, f"v{i}") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, seq long, d int, v string")
    got = running_by_key(df.repartition(3), ["k"], "seq", sums=("d",), lags=("v",), partitions=parts)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select(
        "*",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("d_run"),
        F.lag("v").over(w).alias("v_prev"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@SETTINGS
@given(
    changes=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_running_totals_equal_sums_and_windows(spark, changes, parts):
    # Made-up changes: some fall on the same key and order, some keys are null or hot, and there may be none.
    rows = [(k, seq, (i * 7) % 5 - 2) for i, (k, seq) in enumerate(changes)]
    df = spark.createDataFrame(rows, "k string, seq long, d int")
    got = running_totals(df.repartition(3), ["k"], "seq", ("d",), partitions=parts)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.groupBy("k", "seq").agg(F.sum("d").alias("d")).select(
        "*", F.sum("d").over(w).alias("d_run"), F.lag("seq").over(w).alias("seq_prev")
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_usual_keys_are_shuffled_once(spark):
    events = spark.range(4000).selectExpr("id % 500 AS k", "id AS seq", "1 AS d")
    for running in (running_by_key(events, ["k"], "seq", sums=("d",)), running_totals(events, ["k"], "seq", ("d",))):
        plan = running._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan


def test_hot_keys_are_dealt_to_many_tasks(spark):
    events = spark.range(4000).selectExpr("if(id % 5 = 0, -1, id % 500) AS k", "id AS seq")  # a fifth lies on one key
    usual, hot, _ = _split(events, ["k"], 8)
    assert {row.k for row in hot.select("k").distinct().collect()} == {-1}
    assert usual.count() == 3200 and hot.count() == 800
