"""Incremental loading of landing folders with Structured Streaming.

A landing folder is read as a file stream: every run processes only the files
that arrived since the last run and stops when it has caught up
(``availableNow``). Progress lives in a checkpoint, and the file sink commits
each micro-batch atomically through its metadata log, so a stop at any point
followed by a restart neither repeats nor loses rows. The input schema is saved
beside the checkpoint on the first run and reused on every later one, so a new
file with a drifting schema cannot silently change the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from castellan.operators.policies import apply_address_mask


def saved_schema(spark: SparkSession, schema_dir: str, schema: StructType | None) -> StructType:
    """The schema saved in ``schema_dir``; saved from ``schema`` on first use."""
    try:
        text = spark.read.text(schema_dir).first()
    except Exception:
        text = None
    if text is not None:
        return StructType.fromJson(__import__("json").loads(text[0]))
    if schema is None:
        raise ValueError(f"no schema saved in {schema_dir} and none given")
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(schema_dir)
    return schema


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    state_dir: str,
    schema: StructType | None = None,
    format: str = "parquet",
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the rows of newly arrived files to the table at ``target_dir``.

    ``state_dir`` holds the checkpoint and the saved schema. Returns the target
    table as read back after the run.
    """
    fixed = saved_schema(spark, f"{state_dir}/schema", schema)
    stream = (
        spark.readStream.schema(fixed)
        .format(format)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )
    if transform is not None:
        stream = transform(stream)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target_dir)
    )
    query.awaitTermination()
    return spark.read.parquet(target_dir)


def publish_masked_customers(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    state_dir: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Append newly landed customer records with every address masked.

    The mask is applied inside the stream, before the sink, so raw addresses
    never reach the published table.
    """
    return ingest_new_files(
        spark, landing_dir, target_dir, state_dir, schema,
        transform=lambda df: apply_address_mask(df, []),
    )


def upsert_current_records(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    state_dir: str,
    key: str,
    schema: StructType | None = None,
    order_by: tuple[str, ...] = ("file_time", "source_file"),
) -> DataFrame:
    """Merge newly landed versions into a table of current records keyed by ``key``.

    Each micro-batch folds its rows with the previous version of the table
    (latest version per key wins) and writes the result as the version named
    by its batch id. Replaying a batch after a failure recomputes the same
    version from the same inputs, and a run with no new file writes nothing.
    """
    from pyspark.errors import AnalysisException

    from castellan.operators.records import upsert_latest
    from castellan.streaming.state import latest_version, read_latest_version

    fixed = saved_schema(spark, f"{state_dir}/schema", schema)

    def previous(batch_id: int) -> DataFrame | None:
        try:
            latest = latest_version(spark, target_dir, before=batch_id)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if latest is None else spark.read.parquet(f"{target_dir}/batch={latest}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merged = upsert_latest(previous(batch_id), batch, key, order_by)
        merged.write.mode("overwrite").parquet(f"{target_dir}/batch={batch_id}")

    query = (
        spark.readStream.schema(fixed)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest_version(spark, target_dir)
