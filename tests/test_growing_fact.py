"""The sales fact grows day by day and ends up as if built at once."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from castellan.plans import star
from castellan.session import job_folder
from castellan.sources.landing import read_table
from tests.oracle import assert_same, rows


def test_a_run_that_stopped_is_done_again(spark, sf0001):
    folder = job_folder(spark, "test-fact-stopped")
    day = read_table(spark, sf0001, "landed_orders").agg(F.to_date(F.max("file_time"))).first()[0] + timedelta(days=900)
    partial = spark.createDataFrame([(1,)], "sales_key long")  # made up: what a stopped run left behind
    partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/through={day}/attempt=stopped")
    assert_same(star.incremental_sales_fact(spark, sf0001, folder), sf0001, star.GROWING_FACT_SQL)
