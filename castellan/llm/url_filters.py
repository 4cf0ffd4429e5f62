"""Filtering captures by URL lists as they were at the time of each fetch.

A list changes over time: dated entries add a pattern to a named list or remove
it. They become intervals of validity, and each capture is held against the
entries active when it was fetched. A pattern is a domain, which covers its
subdomains, or a host and the start of a path.

A capture's URL is broken into every pattern that could cover it, so matching is
a plain join on the pattern with a condition on the time.

Defined results for odd input: entries without a pattern, list or date count for
nothing; of several changes to one entry at the same time, a removal wins;
captures without a URL, host or fetch time match nothing; repeated captures get
equal results; empty tables are fine on either side; a capture's other columns
are passed through, and columns named like an output column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castellan.llm.texts import packed, with_results
from castellan.session import materialize


def normal_pattern(pattern: Column) -> Column:
    """A list pattern as captures are compared with it: host in lower case, no final slash."""
    host = F.lower(F.regexp_extract(pattern, r"^([^/]*)", 1))
    return F.regexp_replace(F.concat(host, F.regexp_extract(pattern, r"^[^/]*(.*)$", 1)), "/+$", "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn changes (list, pattern, action ADD or REMOVE, changed_at) into list, pattern, valid_from, valid_to.

    ``valid_to`` is the first moment at which the entry no longer holds, or null.
    """
    named = entries.select(
        "list", normal_pattern(F.col("pattern")).alias("pattern"), "changed_at", (F.upper("action") == "REMOVE").alias("removed")
    ).dropna()
    changes = named.groupBy("list", "pattern", "changed_at").agg(F.max("removed").alias("removed"))
    in_time = Window.partitionBy("list", "pattern").orderBy("changed_at")  # the changes of a single entry
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(in_time))
        .where(~F.col("removed"))
        .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def covering_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, the domains above, and the host with each start of the path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, at: F.array_join(F.slice(labels, at + 1, F.size(labels)), "."))
    steps = F.array_remove(F.split(path, "/"), "")
    paths = F.transform(steps, lambda _, at: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), at + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def active_matches(captures: DataFrame, intervals: DataFrame, key: str, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``lists`` (names of the lists that cover the URL at its fetch time, sorted) and ``blocked`` (any)."""
    keyed = captures.select(
        F.col(key).alias("capture"), F.col(fetched_at).alias("at"), F.explode(covering_patterns(F.col(url))).alias("covering")
    )
    # Stored, so that Spark knows its size and can split the captures of a busy host.
    active = materialize(intervals)
    in_force = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    found = keyed.join(active, (F.col("covering") == F.col("pattern")) & in_force).groupBy("capture", "at").agg(
        F.array_sort(F.collect_set("list")).alias("found")
    )
    rows = captures.select(packed(captures).alias("row"), F.col(key).alias("of"), F.col(fetched_at).alias("of_time"))
    judged = rows.join(found, (F.col("of") == F.col("capture")) & (F.col("of_time") == F.col("at")), "left").select(
        "row",
        F.coalesce("found", F.array().cast("array<string>")).alias("lists"),
        F.col("found").isNotNull().alias("blocked"),
    )
    return with_results(judged, "row", ["lists", "blocked"])
