"""Mixing sources to target weights by capped water-filling.

The whole mix is as large as all sources together. Each source gets a share in
proportion to its weight, but no more than ``max_epochs`` times its own size;
what a full source can't take goes to the others, again by weight, until none
is over its limit.

A source whose target is 2.4 times its size takes each document twice and
draws documents for the remaining 0.4. The draw orders documents by a seeded hash
of their key and takes them from the lowest up to a cut-off per source. The
cut-off is found from sums per range of hashes and then among the documents of
one range, so no task sorts a whole source, and the taken size misses the target
by at most half a document. Re-runs draw the same documents.

Defined results for odd input: null texts have size 0; a null source is a
source of its own; sources of size 0 get target 0 and their documents one copy
each, as they cost nothing; rows with the same key are drawn alike; empty tables
stay empty; other columns are passed through, and columns named like an output
column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castellan.llm.texts import packed, with_results
from castellan.session import materialize

#: Hash ranges per source whose sizes are summed before single documents are looked at.
RANGE_BITS = 10


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1  # a row per source
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, len(weights)) + 1))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight`` per source."""
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # size per unit of weight
    while True:
        full = limit <= F.col("weight") * level
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0)) / weight if weight else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = higher


def draw_order(key: str, seed: int) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 1)


def mixing_plan(sizes: DataFrame, key: str, weights=rotating_weights, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """What each source gives to the mix.

    ``sizes`` has ``key``, ``source`` and ``size`` per document; ``weights`` adds a
    ``weight`` to a table of sources. Returns per source: source_size, weight, target,
    whole_copies of every document, and the draw order up to which one more is taken.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    filled = fill_targets(materialize(weights(totals)), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    sources = materialize(
        filled.withColumn("whole_copies", F.floor(epochs).cast("int"))
        .withColumn("missing", (epochs - F.floor(epochs)) * F.col("source_size"))
    )
    drawn = sizes.select("source", "size", draw_order(key, seed).alias("draw")).withColumn(
        "range", F.shiftright("draw", 63 - RANGE_BITS)
    )
    up_to = Window.partitionBy("source").orderBy("range")
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.withColumn("before", F.sum("range_size").over(up_to) - F.col("range_size"))
    cut = materialize(
        sources.select(F.col("source").alias("of"), "missing")
        .join(ranges, F.col("of").eqNullSafe(F.col("source")))
        .where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("range_size") >= F.col("missing")))
        .select("of", F.col("range").alias("cut_range"), "before", "missing")
    )
    in_order = Window.partitionBy("source").orderBy("draw")
    last = (
        drawn.join(cut, F.col("of").eqNullSafe(F.col("source")) & (F.col("range") == F.col("cut_range")))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("of", "cut_range")
        .agg(F.max(F.when(F.col("middle") <= F.col("missing"), F.col("draw"))).alias("last"))
        .select("of", F.coalesce("last", F.shiftleft("cut_range", 63 - RANGE_BITS) - 1).alias("draw_up_to"))
    )
    return materialize(
        sources.join(last, F.col("of").eqNullSafe(F.col("source")), "left")
        .select("source", "source_size", "weight", "target", "whole_copies", F.coalesce("draw_up_to", F.lit(-1)).alias("draw_up_to"))
    )


def copies_in_mix(documents: DataFrame, plan: DataFrame, key: str, source: str = "source", seed: int = 17) -> DataFrame:
    """Add source_size, target and ``copies`` (how often the mix takes the document)."""
    rows = documents.select(packed(documents).alias("row"), F.col(source).alias("from"), draw_order(key, seed).alias("draw"))
    drawn = rows.join(plan, F.col("from").eqNullSafe(F.col("source")))
    extra = (F.col("draw") <= F.col("draw_up_to")).cast("int")
    return with_results(drawn.withColumn("copies", F.col("whole_copies") + extra), "row", ["source_size", "target", "copies"])


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in ("source_size", "target", "copies")]
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
