"""Dealing records to shards of nearly equal bytes through fixed virtual slots.

A record's text decides its virtual slot, one of a few thousand that never
change, so equal texts stay together. Bytes are summed per slot, and a stored,
versioned map says which shard holds each slot. Rebalancing edits the map: slots
stay where they are unless their shard is over its share, so little data moves.
A text whose copies outweigh a whole shard can't stay in one: its records go to
slots by their keys instead, while other texts of its slot stay together.

Defined results for odd input: a null text counts as empty, and all null texts
share a slot; repeated rows are dealt like any others; an empty table gives an
empty result; other columns aren't read.
"""

from __future__ import annotations

import heapq
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(text: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(text), slots).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes per virtual slot, from records with ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def relieve_slots(records: DataFrame, shards: int, key: str, text: list[str]) -> DataFrame:
    """Change ``virtual_slot`` for records of slots that outweigh a shard.

    ``text`` names columns that are equal for equal texts. A text that is too heavy by
    itself is dealt by ``key``; the others of its slot get new slots, each text one.
    """
    total = F.sum("bytes").over(Window.partitionBy())  # over a row per slot, a few thousand at most
    full = slot_sizes(records).withColumn("share", total / shards).where(F.col("bytes") > F.col("share")).collect()
    if not full:
        return records  # at most one slot per shard can outweigh it
    crowded = F.col("virtual_slot").isin([r["virtual_slot"] for r in full])
    copies = records.where(crowded).groupBy("virtual_slot", *text).agg(F.sum("size").alias("bytes"))
    heavy = copies.where(F.col("bytes") > full[0]["share"]).collect()  # as few as the full slots
    is_heavy = F.lit(False)
    for found in heavy:
        is_heavy |= reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(found[c])) for c in ("virtual_slot", *text)])
    by_text = F.pmod(F.xxhash64(F.lit("relieved"), "virtual_slot", *text), SLOTS)
    by_key = F.pmod(F.xxhash64(F.lit("relieved"), key), SLOTS)
    return records.withColumn(
        "virtual_slot", F.when(is_heavy, by_key).when(crowded, by_text).otherwise(F.col("virtual_slot")).cast("int")
    )


def edited_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map: version, virtual_slot, shards (several for a spread slot).

    ``sizes`` has a row per used slot and so a few thousand at most; they are planned on
    the driver. Without ``previous``, every slot is placed anew.
    """
    spark = sizes.sparkSession
    weights = {r["virtual_slot"]: r["bytes"] for r in sizes.collect()}
    old = {r["virtual_slot"]: r for r in previous.collect()} if previous is not None else {}
    version = 1 + max((r["version"] for r in old.values()), default=0)
    share = sum(weights.values()) / shards
    spread = {slot for slot, size in weights.items() if size > share}
    loads = dict.fromkeys(range(shards), sum(weights[slot] for slot in spread) / shards)

    placed: dict[int, list[int]] = {slot: list(range(shards)) for slot in spread}
    waiting = []
    for slot, size in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        home = old[slot]["shards"] if slot in old else []
        if slot in spread:
            continue
        if len(home) == 1 and home[0] < shards and loads[home[0]] + size <= share:
            placed[slot] = home
            loads[home[0]] += size
        else:
            waiting.append((slot, size))
    lightest = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(lightest)
    for slot, size in waiting:
        load, shard = lightest[0]
        heapq.heapreplace(lightest, (load + size, shard))
        placed[slot] = [shard]
    return spark.createDataFrame(
        [(version, slot, where) for slot, where in sorted(placed.items())],
        "version int, virtual_slot int, shards array<int>",
    )


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version to the stored map; earlier ones stay readable."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def stored_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the newest by default."""
    versions = spark.read.schema("version int, virtual_slot int, shards array<int>").parquet(folder)
    version = version or versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == (version or 0))


def deal(records: DataFrame, slot_map: DataFrame, key: str) -> DataFrame:
    """Add ``shard`` to records with ``virtual_slot``."""
    where = F.broadcast(slot_map.select("virtual_slot", "shards"))  # a row per slot, a few thousand at most
    one_of = F.pmod(F.xxhash64(F.col(key)), F.size("shards")).cast("int")
    return records.join(where, "virtual_slot").withColumn("shard", F.get("shards", one_of)).drop("shards")


def number_within_shards(dealt: DataFrame, key: str, slices: int = 1024) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps.

    Records are numbered within slices of their shard, and each slice starts where the one before ends.
    """
    sliced = dealt.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), F.col(key)), slices).cast("int"))
    counts = sliced.groupBy("shard", "slice").agg(F.count("*").alias("records"))
    before = Window.partitionBy("shard").orderBy("slice")
    starts = counts.select("shard", "slice", (F.sum("records").over(before) - F.col("records")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(key))
    return (
        sliced.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "slice"])  # shards times slices rows at most
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("slice", "place", "start")
    )
