"""Drafting comments from data profiles, and merging reviewed drafts.

Drafts are built from a profile of what a reader may see, so a masked column
is described by its masked values and sensitive columns never show values.
Reviews decide per table or column: an edit wins with its text as typed, an
accepted draft comes next, and otherwise the existing comment stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.functions.names import normalize_action
from castellan.functions.render import type_name
from castellan.operators.estate import live_tables
from castellan.operators.quality import column_profile
from castellan.operators.star import number_rows


def _type_of(df: DataFrame) -> Column:
    expr = None
    for f in df.schema.fields:
        clause = (F.col("column_name") == f.name, F.lit(type_name(f.dataType)))
        expr = F.when(*clause) if expr is None else expr.when(*clause)
    return expr


def draft_comments(df: DataFrame, sensitive: set[str]) -> DataFrame:
    """A draft for the table (null column_name) and one for each column.

    Value ranges are left out for sensitive columns and for columns with no value.
    """
    profile = column_profile(df, "t")
    rows = F.col("rows").cast("string")
    column_draft = F.concat(
        _type_of(df), F.lit(" column with "), F.col("nulls").cast("string"), F.lit(" nulls and "),
        F.col("distinct_values").cast("string"), F.lit(" distinct values in "), rows, F.lit(" rows."),
        F.when(
            ~F.col("column_name").isin(*sorted(sensitive)) & F.col("min_value").isNotNull(),
            F.concat(F.lit(" Values range from "), F.col("min_value"), F.lit(" to "), F.col("max_value"),
                     F.lit(".")),
        ).otherwise(F.lit("")),
    )
    columns = profile.select("column_name", column_draft.alias("draft"))
    table = df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("string").alias("column_name"),
        F.concat(F.lit("Table with "), rows, F.lit(" rows and "), F.lit(str(len(df.columns))),
                 F.lit(" columns.")).alias("draft"),
    )
    return table.unionByName(columns)


def template_drafts(states: DataFrame) -> DataFrame:
    """Drafts for every live table and column from names and types alone."""
    tables = live_tables(states)
    full = F.concat_ws(".", "catalog_name", "schema_name", "object_name")
    table_drafts = tables.select(
        "object_id",
        F.lit(None).cast("string").alias("column_name"),
        F.concat(F.initcap(F.lower("kind")), F.lit(" "), full, F.lit(" with "),
                 F.coalesce(F.size("columns"), F.lit(0)).cast("string"), F.lit(" columns.")).alias("draft"),
    )
    column_drafts = tables.select("object_id", "object_name", F.explode("columns").alias("_c")).select(
        "object_id",
        F.col("_c.name").alias("column_name"),
        F.concat(F.col("_c.name"), F.lit(" ("), F.col("_c.type"), F.lit(") of "), F.col("object_name"),
                 F.lit(".")).alias("draft"),
    )
    return table_drafts.unionByName(column_drafts)


def curate_comments(reviews: DataFrame, states: DataFrame, drafts: DataFrame) -> DataFrame:
    """The comment each live table and column should carry after review."""
    tables = live_tables(states)
    targets = tables.select(
        "object_id", F.lit(None).cast("string").alias("column_name"), F.col("comment").alias("existing")
    ).unionByName(
        tables.select("object_id", F.explode("columns").alias("_c")).select(
            "object_id", F.col("_c.name").alias("column_name"), F.col("_c.comment").alias("existing")
        )
    ).withColumn("_k", F.lower("column_name"))
    deciding = reviews.groupBy("object_id", F.lower("column_name").alias("_k")).agg(
        F.max_by(
            F.struct(normalize_action("decision").alias("decision"), "edited_text"),
            F.struct("reviewed_at", "review_id"),
        ).alias("_r")
    )
    draft_keys = drafts.groupBy("object_id", F.lower("column_name").alias("_k")).agg(
        F.first("draft", ignorenulls=True).alias("_draft")
    )
    keys = [targets["object_id"] == deciding["object_id"], targets["_k"].eqNullSafe(deciding["_k"])]
    joined = targets.join(deciding, keys[0] & keys[1], "left").select(
        targets["object_id"], targets["column_name"], targets["existing"], targets["_k"], "_r"
    )
    joined = joined.join(
        draft_keys,
        (joined["object_id"] == draft_keys["object_id"]) & joined["_k"].eqNullSafe(draft_keys["_k"]),
        "left",
    ).select(joined["object_id"], "column_name", "existing", "_r", "_draft")
    edited = (F.col("_r.decision") == "EDIT") & F.col("_r.edited_text").isNotNull()
    accepted = (F.col("_r.decision") == "ACCEPT") & F.col("_draft").isNotNull()
    return joined.select(
        "object_id",
        "column_name",
        F.when(edited, F.col("_r.edited_text")).when(accepted, F.col("_draft")).otherwise(
            F.col("existing")
        ).alias("comment"),
        F.when(edited, "edited").when(accepted, "draft").otherwise("existing").alias("origin"),
    )


def comment_alter_events(curated: DataFrame, states: DataFrame, events: DataFrame) -> DataFrame:
    """ALTER events carrying the state of each live table whose comments change, with its curated comments."""
    start = events.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_s")).scalar()
    table_comments = curated.where(F.col("column_name").isNull()).select(
        "object_id", F.col("comment").alias("_table_comment")
    )
    column_comments = curated.where(F.col("column_name").isNotNull()).groupBy("object_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.lower("column_name"), "comment"))).alias("_cc")
    )
    tables = live_tables(states).join(table_comments, "object_id", "left").join(
        column_comments, "object_id", "left"
    )
    updated = F.transform(
        "columns",
        lambda c: F.struct(
            c["name"].alias("name"), c["type"].alias("type"),
            F.element_at(F.col("_cc"), F.lower(c["name"])).alias("comment"),
        ),
    )
    same = F.col("_table_comment").eqNullSafe(F.col("comment")) & updated.eqNullSafe(F.col("columns"))
    numbered = number_rows(tables.where(~same), ["object_id"], "_n")
    return numbered.select(
        *[
            (start + F.col("_n")).cast("bigint").alias("seq") if c == "seq"
            else F.localtimestamp().cast("timestamp_ntz").alias("event_time") if c == "event_time"
            else F.lit("ALTER").alias("action") if c == "action"
            else F.col("_table_comment").alias("comment") if c == "comment"
            else updated.alias("columns") if c == "columns"
            else F.col(c)
            for c in events.columns
        ]
    )


def reviewed_comment_corpus(reviews: DataFrame, states: DataFrame) -> DataFrame:
    """(name_key, text) pairs written by people: column comments of live tables and review edits."""
    tables = live_tables(states)
    existing = tables.select(F.explode("columns").alias("_c")).select(
        F.lower(F.col("_c.name")).alias("name_key"), F.col("_c.comment").alias("text")
    )
    edits = reviews.where(
        (normalize_action("decision") == "EDIT") & F.col("column_name").isNotNull()
    ).select(F.lower("column_name").alias("name_key"), F.trim("edited_text").alias("text"))
    return existing.unionByName(edits).where(F.length(F.trim("text")) > 0)


def learned_drafts(reviews: DataFrame, states: DataFrame) -> DataFrame:
    """Drafts for undocumented live columns, learned from how people describe columns of that name.

    For each column without a comment, the draft is the text most often used
    for columns of the same name elsewhere (ties go to the smaller text), with
    how many times it was used; columns whose name was never described get a
    template from their name, type and table. Drafts are for human review.
    """
    corpus = reviewed_comment_corpus(reviews, states)
    usage = corpus.groupBy("name_key", "text").agg(F.count(F.lit(1)).alias("_uses"))
    best = usage.groupBy("name_key").agg(
        F.max_by(F.struct("text", "_uses"), F.struct(F.col("_uses"), F.lit(0) - F.length("text"))).alias("_b")
    )
    columns = live_tables(states).select(
        "object_id", "object_name", F.explode("columns").alias("_c")
    ).where(F.col("_c.comment").isNull() | (F.length(F.trim(F.col("_c.comment"))) == 0)).select(
        "object_id", "object_name", F.col("_c.name").alias("column_name"),
        F.col("_c.type").alias("_type"), F.lower(F.col("_c.name")).alias("name_key"),
    )
    template = F.concat(F.col("column_name"), F.lit(" ("), F.col("_type"), F.lit(") of "),
                        F.col("object_name"), F.lit("."))
    return columns.join(best, "name_key", "left").select(
        "object_id",
        "column_name",
        F.coalesce(F.col("_b.text"), template).alias("draft"),
        F.when(F.col("_b.text").isNotNull(), "learned").otherwise("template").alias("basis"),
        F.coalesce(F.col("_b._uses"), F.lit(0)).cast("bigint").alias("support"),
    )
