"""Tables of one row per key that change a few buckets at a time.

Rows are dealt to buckets by a hash of their key. An upsert reads and rewrites only the
buckets that its changes fall into, each as a new version beside the old one, and readers
take the newest version of every bucket. Files are never changed in place: a run that
fails loses nothing, and repeating it under the same version number writes the same rows.

Superseded versions stay until storage is cleaned up; a bucket should fit a few tasks, so
choose ``buckets`` by the size the table will reach.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.session import materialize

_VERSION = re.compile(r"/bucket=(\d+)/version=(\d+)$")


def newest_versions(spark: SparkSession, folder: str, before: int | None = None) -> dict[int, str]:
    """The folder of every bucket's newest version (older than ``before``)."""
    context = spark.sparkContext
    pattern = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/bucket=*/version=*")
    found: dict[int, tuple[int, str]] = {}
    for status in pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        path = status.getPath().toString()
        bucket, version = map(int, _VERSION.search(path).groups())
        if before is None or version < before:
            found[bucket] = max(found.get(bucket, (-1, "")), (version, path))
    return {bucket: path for bucket, (_, path) in found.items()}


def read_buckets(spark: SparkSession, folder: str, schema, before: int | None = None, only: list[int] | None = None) -> DataFrame:
    """The table's rows: those of every bucket's newest version, or of the buckets in ``only``."""
    newest = newest_versions(spark, folder, before)
    paths = [path for bucket, path in sorted(newest.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(
    changes: DataFrame, folder: str, keys: list[str], version: int, fold: Callable[[DataFrame], DataFrame], buckets: int = 64,
) -> list[int]:
    """Merge ``changes`` into the table as ``version`` and return the buckets that were rewritten.

    ``fold`` turns old and new rows together into one row per key, with the same columns.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = materialize(fold(changes))
    touched = sorted(r["bucket"] for r in changes.select(bucket.alias("bucket")).distinct().collect())
    if touched:
        earlier = read_buckets(spark, folder, changes.schema, version, touched)
        merged = fold(earlier.unionByName(changes)).withColumns({"bucket": bucket, "version": F.lit(version)})
        merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "version"
        ).parquet(folder)
    return touched
