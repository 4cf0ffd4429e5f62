"""Upserts rewrite only what their changes touch."""

import pytest
from pyspark.sql import functions as F

from castellan.operators import records
from castellan.plans import access, governance, quality
from castellan.session import job_folder
from castellan.sources import buckets
from castellan.sources.landing import read_table
from castellan.streaming import state
from tests.oracle import assert_same


def test_a_run_loads_new_files_only(spark, sf001):
    landed = read_table(spark, sf001, "landed_customers")
    folder = job_folder(spark, "test-current")
    last = landed.agg(F.max("source_file")).first()[0]
    first = records.merge_new_files(landed.where(F.col("source_file") != last), "c_custkey", folder)
    assert first.count() == landed.where(F.col("source_file") != last).select("c_custkey").distinct().count()
    before = buckets.newest_versions(spark, f"{folder}/rows")
    one_key = landed.where(F.col("source_file") == last).limit(1)
    keys = {r["c_custkey"] for r in one_key.collect()}
    records.merge_new_files(landed.where(F.col("source_file") != last).unionByName(one_key), "c_custkey", folder)
    after = buckets.newest_versions(spark, f"{folder}/rows")
    assert len(keys) == 1 and sum(before.get(b) != path for b, path in after.items()) == 1
    records.merge_new_files(landed.where(F.col("source_file") != last), "c_custkey", folder)  # no new file
    assert buckets.newest_versions(spark, f"{folder}/rows") == after


def test_an_unfinished_run_is_done_again(spark, sf0001):
    landed = read_table(spark, sf0001, "landed_suppliers")
    folder = job_folder(spark, "test-unfinished")
    some = landed.where("s_suppkey % 2 = 0")
    fold = lambda df: records.latest_versions(df, "s_suppkey")
    buckets.upsert(some, f"{folder}/rows", ["s_suppkey"], 1, fold)  # rows were written, the list of loaded files was not
    merged = records.merge_new_files(landed, "s_suppkey", folder)
    assert_same(merged.select("s_suppkey", "file_time"), sf0001, "SELECT s_suppkey, max(file_time) AS file_time FROM landed_suppliers GROUP BY 1")


def test_estates_have_current_tables_of_their_own(spark, sf001, sf0001):
    sizes = {root: quality.current_suppliers(spark, root).count() for root in (sf001, sf0001)}
    for root, size in sizes.items():
        assert quality.current_suppliers(spark, root).count() == size == read_table(spark, root, "landed_suppliers").select("s_suppkey").distinct().count()


@pytest.mark.parametrize("table, stream, sql", [
    ("grant_events", state.stream_current_grants, access.CURRENT_GRANTS_SQL),
    ("tag_events", state.stream_current_tags, governance.CURRENT_TAGS_SQL),
])
def test_streamed_state_survives_restarts_and_late_events(spark, odd_dir, table, stream, sql):
    events, base = read_table(spark, odd_dir, table), job_folder(spark, "test-stream")
    middle = events.agg((F.min("seq") + F.max("seq")) / 2).first()[0]
    run = lambda: stream(spark, f"{base}/events", events.schema, f"{base}/table", f"{base}/checkpoint")
    for number, wave in enumerate((events.where(F.col("seq") > middle), events)):  # later events first, then all again
        wave.write.parquet(f"{base}/events/{number}")
        run()
    assert_same(run(), odd_dir, sql)
    before = buckets.newest_versions(spark, f"{base}/table")
    newest = events.orderBy(F.desc("seq")).limit(1).withColumn("seq", F.col("seq") + 1)
    newest.write.parquet(f"{base}/events/2")
    run()
    after = buckets.newest_versions(spark, f"{base}/table")
    assert sum(before.get(bucket) != path for bucket, path in after.items()) == 1
