"""Governance state kept current as events stream in.

Of the grant and tag events, the one with the greatest ``seq`` decides for each (object,
principal, privilege) or (object, column, key). These deciding events are kept in a table
of buckets: a micro-batch rewrites only the buckets of keys it has events for. Repeated
events change nothing and a late event with a smaller ``seq`` loses, so arrival order
does not matter, and a batch that is replayed after a restart writes the same version.

Freshness is small: each micro-batch writes it whole, as the version named by its batch id.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castellan.functions.names import normalize_action, normalize_privilege
from castellan.operators import monitoring
from castellan.sources.buckets import read_buckets, upsert

_VERSION_COLUMN = "batch"


def read_latest_version(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest version written by a versioned streaming job, even if it has no rows."""
    latest = latest_version(spark, target_dir)
    return spark.read.parquet(f"{target_dir}/{_VERSION_COLUMN}={latest}")


def latest_version(spark: SparkSession, target_dir: str, before: int | None = None) -> int | None:
    """The greatest version in a folder (below ``before``), by the names of its subfolders."""
    files = spark.read.parquet(target_dir).inputFiles()
    found = [int(re.search(rf"/{_VERSION_COLUMN}=(\d+)/", file)[1]) for file in files]
    return max((version for version in found if before is None or version < before), default=None)


def _write_version(df: DataFrame, batch_id: int, target_dir: str) -> None:
    df.write.mode("overwrite").parquet(f"{target_dir}/{_VERSION_COLUMN}={batch_id}")


def _run(stream: DataFrame, target_dir: str, checkpoint: str, project) -> None:
    def each_batch(df: DataFrame, batch_id: int) -> None:
        _write_version(project(df), batch_id, target_dir)

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _events(spark: SparkSession, events_dir: str, schema: StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(events_dir)
    )


def _keep_latest_events(events: DataFrame, keys: list[str], target_dir: str, checkpoint: str) -> DataFrame:
    """Keep the deciding event of every key in ``target_dir`` as events arrive; returns those events.

    Revoking events stay too, so that an older grant which arrives late can't win.
    """
    carried = [c for c in events.columns if c not in keys]

    def fold(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*carried), "seq").alias("latest"))
        return latest.select(*keys, "latest.*").select(*df.columns)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, target_dir, keys, batch_id, fold)

    query = (
        events.writeStream.outputMode("append")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_buckets(events.sparkSession, target_dir, events.schema)


def stream_current_grants(spark: SparkSession, events_dir: str, schema: StructType,
                          target_dir: str, checkpoint: str) -> DataFrame:
    """Keep the grants in force current as grant events arrive, and return them."""
    events = _events(spark, events_dir, schema).select(
        "object_id", "grantee", normalize_privilege("privilege_type").alias("privilege_type"),
        normalize_action("action").alias("action"), "seq", "event_time",
    )
    latest = _keep_latest_events(events, ["object_id", "grantee", "privilege_type"], target_dir, checkpoint)
    return latest.where(F.col("action") == "GRANT").select(
        "object_id", "grantee", "privilege_type", F.col("seq").alias("granted_seq"), F.col("event_time").alias("granted_at")
    )


def stream_current_tags(spark: SparkSession, events_dir: str, schema: StructType,
                        target_dir: str, checkpoint: str) -> DataFrame:
    """Keep the tags in force current as tag events arrive, and return them."""
    events = _events(spark, events_dir, schema).select(
        "object_id", "column_name", "tag_key", normalize_action("action").alias("action"), "tag_value", "seq"
    )
    latest = _keep_latest_events(events, ["object_id", "column_name", "tag_key"], target_dir, checkpoint)
    return latest.where(F.col("action") == "SET").select("object_id", "column_name", "tag_key", "tag_value")


def stream_freshness(spark: SparkSession, landing_dirs: dict[str, str], schema: StructType,
                     target_dir: str, checkpoint: str) -> DataFrame:
    """Per table: files, rows, last arrival and freshness, kept current as files land.

    State holds one entry per landing file, not per row. ``schema`` needs only
    ``source_file`` and ``file_time``.
    """
    streams = [
        spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        .parquet(path).select(F.lit(name).alias("table_name"), "source_file", "file_time")
        for name, path in landing_dirs.items()
    ]
    arrivals = streams[0]
    for s in streams[1:]:
        arrivals = arrivals.unionByName(s)
    per_file = arrivals.groupBy("table_name", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("file_time").alias("last_time"),
        F.collect_set(F.to_date("file_time")).alias("days"),
    )
    names = list(landing_dirs)

    def summarise(df: DataFrame) -> DataFrame:
        return freshness_from_files(df, names)

    _run(per_file, target_dir, checkpoint, summarise)
    return read_latest_version(spark, target_dir)


def freshness_from_files(per_file: DataFrame, names: list[str]) -> DataFrame:
    """Files, rows, last arrival and status per table from one row per landing file."""
    as_of = per_file.agg(F.max("last_time")).first()[0]
    days = per_file.select("table_name", F.explode("days").alias("day"), "last_time").groupBy(
        "table_name", "day"
    ).agg(F.max("last_time").alias("last_time"), F.lit(0).alias("rows"))
    status = monitoring.freshness_from_days(days, names, as_of).select("table_name", "status")
    totals = per_file.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max("last_time").alias("last_arrival"),
    )
    return status.join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "last_arrival",
        "status",
    )
