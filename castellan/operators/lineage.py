"""Table lineage: what each table was built from, at any depth.

Each table's state lists the three-part names of its sources. A name resolves
(case-insensitively) to the live table or view of that name, else to the one
of that name dropped last. The closure is computed breadth first: every round
joins the newest frontier to the edge list and keeps only pairs not reached
before, so each (table, upstream) pair is produced once with its shortest
distance, and cycles end. Each round's result is checkpointed to keep the plan
from growing with the depth of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.operators.estate import TABLE_KINDS
from castellan.session import ensure_checkpoint_dir


def _name_key(catalog: str, schema: str, name: str):
    return F.lower(F.concat_ws(".", catalog, schema, name))


def lineage_edges(states: DataFrame) -> DataFrame:
    """Edges (src, dst): table ``src`` was built from object ``dst``."""
    tables = states.where(F.col("kind").isin(*TABLE_KINDS))
    by_name = tables.select(
        "object_id",
        _name_key("catalog_name", "schema_name", "object_name").alias("_name"),
        F.col("live"),
        F.col("seq"),
    )
    pick = Window.partitionBy("_name").orderBy(F.col("live").desc(), F.col("seq").desc())
    resolver = (
        by_name.withColumn("_rank", F.row_number().over(pick))
        .where("_rank = 1")
        .select("_name", F.col("object_id").alias("dst"))
    )
    named = tables.select(
        F.col("object_id").alias("src"), F.explode("sources").alias("_source")
    ).select("src", F.lower("_source").alias("_name"))
    return named.join(resolver, "_name").select("src", "dst").distinct()


def reachable(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """(src, dst, depth): all that each ``src`` of ``starts`` reaches along ``edges`` of src and dst."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    frontier = edges.join(starts, "src", "left_semi").withColumn("depth", F.lit(1)).checkpoint(eager=True)
    reached = frontier
    onwards = edges.toDF("dst", "next")
    while True:
        step = (
            frontier.join(onwards, "dst")
            .select("src", F.col("next").alias("dst"), (F.col("depth") + 1).alias("depth"))
            .distinct()
            .join(reached, ["src", "dst"], "left_anti")
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint(eager=True)
        frontier = step
    return reached


def lineage_closure(states: DataFrame) -> DataFrame:
    """(object_id, upstream_id, depth) for every live table and everything upstream of it."""
    starts = states.where(F.col("live") & F.col("kind").isin(*TABLE_KINDS)).select(F.col("object_id").alias("src"))
    return reachable(lineage_edges(states), starts).toDF("object_id", "upstream_id", "depth")


def untagged_copies(states: DataFrame, tags: DataFrame, tag_keys: tuple[str, ...] = ("uc_pii", "uc_geo")) -> DataFrame:
    """Columns of live tables that lack a tag which a column they copy carries.

    A column copies the same-named column of each table its own was built from,
    at any depth. The walk starts at the tagged columns and goes downstream, so
    columns without tagged ancestors cost nothing.
    """
    columns = states.where(F.col("kind").isin(*TABLE_KINDS)).select(
        "object_id", "live", F.explode("columns.name").alias("column_name")
    ).withColumn("name_key", F.lower("column_name"))
    names = columns.select("object_id", "name_key").distinct()
    edges = (
        lineage_edges(states)
        .join(names.withColumnRenamed("object_id", "src"), "src")
        .join(names.withColumnRenamed("object_id", "dst"), ["dst", "name_key"])
        .select(F.struct(F.col("dst").alias("id"), "name_key").alias("src"), F.struct(F.col("src").alias("id"), "name_key").alias("dst"))
    )
    tagged = tags.where(F.col("tag_key").isin(*tag_keys) & F.col("column_name").isNotNull()).select(
        F.struct(F.col("object_id").alias("id"), F.lower("column_name").alias("name_key")).alias("src"), "tag_key", "tag_value"
    ).distinct()
    copies = reachable(edges, tagged.select("src")).where("src.id != dst.id").join(tagged, "src").select(
        F.col("dst.id").alias("object_id"), F.col("dst.name_key").alias("name_key"),
        F.col("src.id").alias("upstream_id"), "tag_key", "tag_value", "depth",
    )
    own = tagged.select(F.col("src.id").alias("object_id"), F.col("src.name_key").alias("name_key"), "tag_key")
    return (
        copies.join(own, ["object_id", "name_key", "tag_key"], "left_anti")
        .join(columns.where("live"), ["object_id", "name_key"])
        .select("object_id", "column_name", "upstream_id", "tag_key", "tag_value", "depth")
    )


def lineage_report(states: DataFrame, closure: DataFrame) -> DataFrame:
    """The closure with the upstream object's three-part name."""
    names = states.select(
        F.col("object_id").alias("upstream_id"),
        F.concat_ws(".", "catalog_name", "schema_name", "object_name").alias("upstream_name"),
    )
    return closure.join(names, "upstream_id", "left").select(
        "object_id", "upstream_id", "upstream_name", F.col("depth").cast("int").alias("depth")
    )


def drop_impact(states: DataFrame, closure: DataFrame) -> DataFrame:
    """For every dropped table, the live tables that depend on it at any depth."""
    dropped = states.where((F.col("act") == "DROP") & F.col("kind").isin(*TABLE_KINDS)).select(
        F.col("object_id").alias("dropped_id"),
        F.concat_ws(".", "catalog_name", "schema_name", "object_name").alias("dropped_name"),
    )
    dependents = states.select(
        F.col("object_id").alias("dependent_id"),
        F.concat_ws(".", "catalog_name", "schema_name", "object_name").alias("dependent_name"),
    )
    return (
        closure.select(
            F.col("upstream_id").alias("dropped_id"),
            F.col("object_id").alias("dependent_id"),
            "depth",
        )
        .join(dropped, "dropped_id")
        .join(dependents, "dependent_id")
        .select(
            "dropped_id", "dropped_name", "dependent_id", "dependent_name",
            F.col("depth").cast("int").alias("depth"),
        )
    )
