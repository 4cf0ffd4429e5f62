"""Current-state tables keep their newest version, and lineage and names lose nothing."""

import pytest
from pyspark.sql import functions as F

from castellan.functions.names import qualified_name
from castellan.operators.lineage import lineage_closure
from castellan.plans.estate import restore_table
from castellan.session import job_folder
from castellan.streaming.state import latest_version, read_latest_version


def test_an_empty_newest_version_is_the_current_one(spark):
    folder = job_folder(spark, "test-versions")
    spark.range(3).write.parquet(f"{folder}/batch=0")
    spark.range(3).where("id > 5").write.parquet(f"{folder}/batch=10")
    assert read_latest_version(spark, folder).count() == 0
    assert latest_version(spark, folder, before=10) == 0 and latest_version(spark, folder, before=0) is None


def test_lineage_of_a_chain_has_every_pair(spark):
    names = [f"t{i}" for i in range(7)]
    rows = [(n, "c", "s", n, "TABLE", True, i, [f"c.s.{names[i - 1]}"] if i else None) for i, n in enumerate(names)]
    states = spark.createDataFrame(
        rows, "object_id string, catalog_name string, schema_name string, object_name string, kind string, live boolean, seq long, sources array<string>")
    closure = lineage_closure(states)
    assert closure.count() == 21 and closure.agg(F.max("depth")).first()[0] == 6


def test_a_name_with_a_missing_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(qualified_name("x", "y")).collect()] == ["a.b", None]


def test_restoring_by_name_needs_catalog_and_schema(spark, sf0001):
    with pytest.raises(ValueError):
        restore_table(spark, sf0001, name="orders")
