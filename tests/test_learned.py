import datetime as dt

import pytest
from pyspark.sql import functions as F

from castellan.operators import learned
from castellan.plans import learned as learned_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tagger_held_out_accuracy(spark, data_dir, scale):
    row = learned_jobs.tagger_held_out_accuracy(spark, f"{data_dir}/{scale}").first()
    assert row.held_out_columns > 0 and row.accuracy >= 0.85


def test_tagger_proposes_for_every_unlabelled_column(spark, sf001):
    from castellan.operators import estate, tags

    proposals = learned_jobs.learned_sensitive_column_tagger(spark, sf001)
    assert proposals.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    assert proposals.where(F.col("predicted").isNull()).count() == 0
    examples = learned.column_examples(
        tags.current_tags(spark.read.parquet(f"{sf001}/tag_events.parquet")),
        estate.object_states(spark.read.parquet(f"{sf001}/object_events.parquet")),
    )
    unlabelled = examples.where(F.col("label").isNull()).select("object_id", "column_name")
    assert sorted(map(tuple, proposals.select("object_id", "column_name").collect())) == sorted(
        map(tuple, unlabelled.collect())
    )


def test_columns_of_one_type_are_scored_in_many_tasks(spark):
    # Made-up columns that share their only token.
    columns = spark.range(400).selectExpr("concat('t', id) AS object_id", "'c' AS column_name", "array('y:string') AS tokens")
    weights = spark.createDataFrame([("y:string", "email", 0.5), ("y:string", "none", 1.5)], "token string, label string, log_count double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with weights too large to send to every task
    try:
        evidence = learned.token_evidence(columns, weights, columns_per_task=50)
        per_task = [row["count"] for row in evidence.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(per_task) == 800 and max(per_task) < 400


def test_volume_anomalies_find_a_planted_drop(spark):
    # Made-up daily counts: steady weekly rhythm with one collapsed day.
    start = dt.date(2024, 1, 1)
    rows = []
    for d in range(70):
        day = start + dt.timedelta(days=d)
        n = 100 if day.weekday() < 5 else 20
        if d == 40:
            n = 3
        rows.append(("t", day, n))
    daily = spark.createDataFrame(rows, "table_name string, day date, row_count long")
    flagged = [r.day for r in learned.volume_anomalies(daily).where("anomaly").collect()]
    assert flagged == [start + dt.timedelta(days=40)]


def test_arrival_forecast(spark):
    # Made-up arrivals every second day.
    base = dt.datetime(2024, 1, 1, 8)
    days = spark.createDataFrame(
        [("t", (base + dt.timedelta(days=2 * i)).date(), base + dt.timedelta(days=2 * i)) for i in range(10)],
        "table_name string, day date, last_time timestamp_ntz",
    )
    on_time = learned.arrival_forecast(days, base + dt.timedelta(days=19)).first()
    late = learned.arrival_forecast(days, base + dt.timedelta(days=40)).first()
    assert on_time.typical_gap_days == 2.0 and on_time.status == "on_time"
    assert late.status == "late"
