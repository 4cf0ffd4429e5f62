"""Event logs that jobs add to.

The landed logs are never changed. What jobs decide (restores, tags, comments, policies)
goes to stored tables beside them, and ``whole_log`` reads both as one log.

Added events belong to a named log, one for each estate that jobs govern. A job that adds
events reads its log first, so it never decides the same twice. Without a name, a job
starts a log of its own (``new_log``): a trial run that no later job sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from castellan.sources.landing import read_table
from castellan.sources.tables import append_rows, table_identifier

#: Catalog of the tables with added events; each log is a schema of it.
ADDED = "governance"


def new_log() -> str:
    """The name of a log that holds no events yet."""
    return f"run_{uuid.uuid4().hex}"


def whole_log(spark: SparkSession, root: str, name: str, log: str | None = None) -> DataFrame:
    """A landed event log together with the events that jobs have added to ``log``."""
    landed = read_table(spark, root, name)
    if log is None:
        return landed
    ident = table_identifier(ADDED, log, name)
    if not spark.catalog.tableExists(ident.replace("`", "")):
        return landed
    return landed.unionByName(spark.table(ident), allowMissingColumns=True)


def add_events(events: DataFrame, name: str, log: str) -> None:
    """Add events to a log; number them after ``whole_log``'s greatest seq."""
    append_rows(events, ADDED, log, name)
