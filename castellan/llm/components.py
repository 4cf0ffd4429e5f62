"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id each id is connected with: id, component. ``links`` has columns a and b.

    Every turn hooks each id and its neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars around the smallest ids are left.
    That takes a number of turns that grows with the logarithm of the graph's size.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    while True:
        both = edges.union(edges.select("low", "high")).toDF("at", "neighbour")
        smallest = materialize(both.groupBy("at").agg(F.least(F.min("neighbour"), F.first("at")).alias("smallest")))
        larger = materialize(
            both.join(smallest, "at").where("neighbour > at").select(F.col("neighbour").alias("high"), F.col("smallest").alias("low")).distinct()
        )
        lowest = materialize(larger.groupBy("high").agg(F.min("low").alias("smallest")))
        hooked = larger.join(lowest, "high")
        hooked = materialize(
            hooked.select("high", F.col("smallest").alias("low"))
            .union(hooked.where("low != smallest").select("low", "smallest"))
            .distinct()
        )
        if hooked.count() == edges.count() and not hooked.join(edges, ["high", "low"], "left_anti").take(1):
            ends = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
            return ends.union(edges.select("low", "low")).distinct()
        edges = hooked
