"""Current records: one row per key, the latest delivered version winning.

Versions are ordered by arrival time, then by landing path. The fold is an
aggregation with ``max_by`` per key, which combines partially on every task,
so a key delivered many times never gathers all its versions in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize
from castellan.sources.buckets import newest_versions, read_buckets, upsert


def latest_versions(df: DataFrame, key: str, order_by: tuple[str, ...] = ("file_time", "source_file")) -> DataFrame:
    """One row per non-null ``key``: all columns of its greatest version by ``order_by``."""
    carried = [c for c in df.columns if c != key]
    folded = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*carried), F.struct(*order_by)).alias("_v")
    )
    return folded.select(key, "_v.*").select(*df.columns)


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str,
                  order_by: tuple[str, ...] = ("file_time", "source_file")) -> DataFrame:
    """Merge newly arrived versions into a current table; re-running with nothing new changes nothing."""
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_versions(merged, key, order_by)


def merge_new_files(landed: DataFrame, key: str, folder: str, order_by: tuple[str, ...] = ("file_time", "source_file")) -> DataFrame:
    """Merge the files of ``landed`` that are new into the current records in ``folder``, and return all of those.

    Only rows of new files are folded, only the buckets they fall into are rewritten, and
    nothing is written when no file is new. The list of loaded files is stored last, so a
    run that failed before is done again in full.
    """
    spark = landed.sparkSession
    rows, loaded = f"{folder}/rows", f"{folder}/loaded"
    versions = newest_versions(spark, loaded)
    seen = read_buckets(spark, loaded, "source_file string")
    new = materialize(landed.select("source_file").distinct().join(seen, "source_file", "left_anti"))
    if not new.isEmpty():
        # One list of files per run, kept as a bucket of its own.
        run = 1 + max(versions, default=0)
        upsert(landed.join(new, "source_file", "left_semi"), rows, [key], run, lambda df: latest_versions(df, key, order_by))
        new.write.mode("overwrite").parquet(f"{loaded}/bucket={run}/version=0")
    return read_buckets(spark, rows, landed.schema)
