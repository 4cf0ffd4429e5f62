"""Learned governance jobs: sensitive-column proposals, arrival forecasts, volume anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from castellan.operators import learned, monitoring, tags
from castellan.plans.estate import states
from castellan.plans.quality import arriving, latest_arrival
from castellan.sources.landing import read_table
from castellan.sources.tables import create_or_replace_table


def _tag_inputs(spark: SparkSession, root: str):
    return tags.current_tags(read_table(spark, root, "tag_events")), states(spark, root)


def learned_sensitive_column_tagger(spark: SparkSession, root: str, catalog: str = "governance",
                                    schema: str = "proposals", warehouse: str | None = None) -> DataFrame:
    """Store proposed personal-data labels for untagged columns of live tables, for review.

    Proposals never become tags in force by themselves.
    """
    return create_or_replace_table(
        learned.propose_sensitive_labels(*_tag_inputs(spark, root)), catalog, schema, "sensitive_column_proposals",
        root=warehouse,
    )


def tagger_held_out_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the tagger on the labelled columns of tables whose id ends in 0 or 1."""
    return learned.held_out_accuracy(*_tag_inputs(spark, root))


def learned_arrival_forecast(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """When each landed table's next file is due, from its own arrival rhythm."""
    as_of = as_of or latest_arrival(spark, root)
    days = monitoring.arrival_days(arriving(spark, root), as_of)
    return learned.arrival_forecast(days, as_of)


def learned_volume_anomalies(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Days whose landed row volume is far from the usual volume of that weekday."""
    as_of = as_of or latest_arrival(spark, root)
    daily = monitoring.table_completeness(arriving(spark, root), as_of).select(
        "table_name", "day", "row_count"
    )
    return learned.volume_anomalies(daily)

