"""Models learned from the estate's own governance data.

The sensitive-column tagger is a multinomial naive Bayes classifier over
tokens of a column's name, type and table name. Training is two group-bys
(token counts per label, tokens per label); scoring joins each column's tokens
to the token counts and sums log-probabilities per candidate label. Everything
runs as Spark aggregations and joins, so it scales with the number of columns.

The arrival and volume models learn each landed table's rhythm from its
arrival days: the usual gap between arrivals, and the usual rows per weekday.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castellan.operators.estate import live_tables
from castellan.session import materialize

NONE_LABEL = "none"

#: Scoring turns a column into a row per token and label, so few columns already fill a task.
COLUMNS_PER_TASK = 20_000


def _tokens(name: Column, dtype: Column, table: Column) -> Column:
    lowered = F.lower(name)
    words = F.filter(F.split(lowered, "[^a-z0-9]+"), lambda w: F.length(w) > 0)
    return F.array_distinct(
        F.concat(
            F.array(F.concat(F.lit("n:"), lowered), F.concat(F.lit("y:"), F.lower(dtype)),
                    F.concat(F.lit("tb:"), F.lower(table))),
            F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
        )
    )


def column_examples(tags: DataFrame, states: DataFrame) -> DataFrame:
    """Columns of live tables with tokens and a label where tags give one.

    Label: the value of a uc_pii tag in force, else 'none' if a 'class' tag is
    in force, else null (unlabelled).
    """
    columns = live_tables(states).select(
        "object_id", "object_name", F.explode("columns").alias("_c")
    ).select(
        "object_id",
        F.col("_c.name").alias("column_name"),
        F.lower(F.col("_c.name")).alias("_k"),
        _tokens(F.col("_c.name"), F.col("_c.type"), F.col("object_name")).alias("tokens"),
    )
    column_tags = tags.where(F.col("column_name").isNotNull()).select(
        "object_id", F.lower("column_name").alias("_k"), "tag_key", "tag_value"
    )
    labels = column_tags.groupBy("object_id", "_k").agg(
        F.max(F.when(F.col("tag_key") == "uc_pii", F.col("tag_value"))).alias("_pii"),
        F.bool_or(F.col("tag_key") == "class").alias("_class"),
        F.count_if(F.col("tag_key") == "uc_pii").alias("_pii_tags"),
    )
    label = F.when(F.col("_pii_tags") > 0, F.col("_pii")).when(F.col("_class"), F.lit(NONE_LABEL))
    return columns.join(labels, ["object_id", "_k"], "left").select(
        "object_id", "column_name", "tokens", label.alias("label")
    )


def train_tagger(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(token weights, label priors) from labelled examples, with add-one smoothing."""
    labelled = examples.where(F.col("label").isNotNull())
    token_label = labelled.select("label", F.explode("tokens").alias("token"))
    counts = token_label.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = token_label.select("token").distinct().agg(F.count(F.lit(1))).scalar()
    totals = token_label.groupBy("label").agg(F.count(F.lit(1)).alias("_tokens"))
    priors = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    documents = labelled.agg(F.count(F.lit(1))).scalar()
    label_stats = priors.join(totals, "label").select(
        "label",
        F.log(F.col("_docs") / documents).alias("log_prior"),
        F.log(F.col("_tokens") + vocabulary).alias("log_norm"),
    )
    weights = counts.select("label", "token", F.log1p("n").alias("log_count"))
    return weights, label_stats


def token_evidence(columns: DataFrame, weights: DataFrame, columns_per_task: int = COLUMNS_PER_TASK) -> DataFrame:
    """The weights of every column's tokens: a row for each token of a column and each label seen with it.

    A common type is a token of a large share of all columns. So the columns are cut into
    slices, and each slice looks up its tokens apart from the others.
    """
    tasks = columns.count() // columns_per_task + 1
    tokens = columns.select(
        "object_id", "column_name", F.pmod(F.xxhash64("object_id", "column_name"), F.lit(8 * tasks)).alias("slice"),
        F.size("tokens").alias("_t"), F.explode("tokens").alias("token"),
    )
    known = tokens.select("slice", "token").distinct().join(weights, "token")
    return tokens.repartition(tasks, "slice", "token").join(known, ["slice", "token"]).drop("slice")


def predict_tagger(columns: DataFrame, weights: DataFrame, label_stats: DataFrame) -> DataFrame:
    """Most likely label and its posterior probability for each column.

    Candidate labels are those sharing at least one token with the column; a
    token never seen with a label scores the smoothing floor, which the
    per-label normaliser already accounts for.
    """
    evidence = token_evidence(columns, weights.join(label_stats, "label")).groupBy("object_id", "column_name", "label").agg(
        F.sum("log_count").alias("_seen"), F.first("_t").alias("_t"),
        F.first("log_prior").alias("log_prior"), F.first("log_norm").alias("log_norm"),
    )
    scored = evidence.withColumn("_score", F.col("log_prior") + F.col("_seen") - F.col("_t") * F.col("log_norm"))
    per_column = Window.partitionBy("object_id", "column_name")
    shifted = scored.withColumn("_top", F.max("_score").over(per_column)).withColumn(
        "_p", F.exp(F.col("_score") - F.col("_top"))
    )
    return shifted.groupBy("object_id", "column_name").agg(
        F.max_by(F.struct(F.col("_score"), F.col("label")), F.struct(F.col("_score"), F.col("label")))
        .alias("_best"),
        F.sum("_p").alias("_z"),
    ).select(
        "object_id",
        "column_name",
        F.col("_best.label").alias("predicted"),
        (F.lit(1.0) / F.col("_z")).cast("double").alias("confidence"),
    )


def propose_sensitive_labels(tags: DataFrame, states: DataFrame) -> DataFrame:
    """Predicted labels for every unlabelled column of live tables (proposals, not tags).

    A column sharing no token with the training data gets the most frequent
    label, with that label's share of the training columns as confidence.
    """
    examples = materialize(column_examples(tags, states))
    weights, stats = train_tagger(examples)
    unlabelled = examples.where(F.col("label").isNull())
    predicted = predict_tagger(unlabelled, weights, stats)
    # One row per label seen in training: a bounded lookup.
    top = stats.orderBy(F.col("log_prior").desc(), "label").first()
    fallback_label = top["label"] if top else None
    fallback_conf = math.exp(top["log_prior"]) if top else None
    return unlabelled.select("object_id", "column_name").join(
        predicted, ["object_id", "column_name"], "left"
    ).select(
        "object_id",
        "column_name",
        F.coalesce("predicted", F.lit(fallback_label)).alias("predicted"),
        F.coalesce("confidence", F.lit(fallback_conf)).cast("double").alias("confidence"),
    )


def held_out_accuracy(tags: DataFrame, states: DataFrame, held_out_suffixes: tuple[str, ...] = ("0", "1")) -> DataFrame:
    """Accuracy on labelled columns of tables whose id ends in a held-out suffix, training on the rest."""
    examples = materialize(column_examples(tags, states).where(F.col("label").isNotNull()))
    held = F.lit(False)
    for suffix in held_out_suffixes:
        held = held | F.col("object_id").endswith(suffix)
    weights, stats = train_tagger(examples.where(~held))
    test = examples.where(held)
    predicted = predict_tagger(test, weights, stats)
    return test.join(predicted, ["object_id", "column_name"], "left").agg(
        F.count(F.lit(1)).alias("held_out_columns"),
        (F.count_if(F.col("predicted") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
    )


def arrival_forecast(days: DataFrame, as_of: datetime) -> DataFrame:
    """Per table: the usual gap between arrival days and when the next file is due.

    ``days`` has one row per (table_name, day, last_time). The typical gap is
    the median gap; its spread is the median absolute deviation. A table is
    late once ``as_of`` passes the due time by more than three spreads.
    """
    if "rows_upto" in days.columns:
        days = days.where(F.col("rows_upto") > 0)
    by_table = Window.partitionBy("table_name").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(by_table)).cast("double"))
    typical = gaps.groupBy("table_name").agg(
        F.median("_gap").alias("typical_gap_days"),
        F.max("last_time").alias("last_arrival"),
        F.count(F.lit(1)).alias("arrival_days"),
    )
    spread = gaps.join(typical, "table_name").groupBy("table_name").agg(
        F.median(F.abs(F.col("_gap") - F.col("typical_gap_days"))).alias("gap_spread_days")
    )
    out = typical.join(spread, "table_name", "left")
    due = F.timestamp_add("SECOND", (F.col("typical_gap_days") * 86400).cast("long"), F.col("last_arrival"))
    late_after = F.timestamp_add(
        "SECOND",
        ((F.col("typical_gap_days") + 3 * F.greatest(F.col("gap_spread_days"), F.lit(1.0))) * 86400).cast("long"),
        F.col("last_arrival"),
    )
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    return out.select(
        "table_name",
        "arrival_days",
        "last_arrival",
        "typical_gap_days",
        "gap_spread_days",
        due.alias("next_due"),
        late_after.alias("late_after"),
        F.when(F.col("arrival_days") < 2, "unknown")
        .when(as_of_col > late_after, "late")
        .when(as_of_col > due, "due")
        .otherwise("on_time")
        .alias("status"),
    )


def volume_anomalies(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days whose row count is far from that weekday's usual count, per table.

    ``daily`` has (table_name, day, row_count) for every calendar day, empty
    days included. The usual count per weekday is its median and the spread is
    the median absolute deviation; the robust z-score is 0.6745 * |x - median| / spread.
    """
    with_dow = daily.withColumn("weekday", F.dayofweek("day"))
    typical = with_dow.groupBy("table_name", "weekday").agg(F.median("row_count").alias("expected"))
    dev = with_dow.join(typical, ["table_name", "weekday"]).withColumn(
        "_abs", F.abs(F.col("row_count") - F.col("expected"))
    )
    spread = dev.groupBy("table_name", "weekday").agg(F.median("_abs").alias("spread"))
    scored = dev.join(spread, ["table_name", "weekday"]).withColumn(
        "score",
        F.when(F.col("spread") > 0, F.lit(0.6745) * F.col("_abs") / F.col("spread"))
        .when(F.col("_abs") > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0)),
    )
    return scored.select(
        "table_name", "day", "weekday", "row_count",
        F.col("expected").cast("double").alias("expected"),
        F.col("spread").cast("double").alias("spread"),
        F.col("score").cast("double").alias("score"),
        (F.col("score") > threshold).alias("anomaly"),
    )
