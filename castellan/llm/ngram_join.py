"""Joining near-duplicate texts by the exact Jaccard similarity of their word n-grams.

A text's set holds a 64-bit hash for each distinct run of ``shingle_words`` words. All
pairs of texts whose sets are similar enough become links, and each text gets the
smallest id it is linked with, directly or through others.

1. Equal sets are joined first, and one text goes on for all its copies.
2. Two similar sets must share one of the few smallest hashes of each (their heads),
   so texts meet in a tile for each such hash. No similar pair is missed.
3. In a tile, texts are compared within bands of similar size by bitmaps of their
   hashes: each bit that only one text has set is a hash the other lacks, which
   bounds the overlap from above. Bitmaps are wider in bands of longer texts and in the last turn.
4. What may still be similar is compared exactly, by intersecting sorted arrays.

Texts known to be connected needn't be compared again. So the first turns only propose
enough pairs to connect what looks similar, at first in one tile for each text, which keeps
large groups of near copies from proposing all their pairs; the last turn compares every
remaining possible pair between different components. Tiles with very many texts are cut into parts.

Defined results for odd input: texts without words have an empty set and no links;
shorter texts than a shingle are one shingle; rows that repeat an id and text count as
one; rows without an id are left out; an empty table gives an empty result; other
columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from castellan.llm.components import connected_components
from castellan.session import materialize, temporary_stages

#: Odd multipliers that spread word hashes over 64 bits.
WORD_STEP, LAST_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of words, with A-Z in lower case."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = len(found) - size + 1
    mixed = np.zeros(runs, np.uint64)
    for i in range(size):
        mixed = mixed * WORD_STEP + hashes[i : i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * LAST_STEP
    ordered = np.sort((mixed ^ (mixed >> np.uint64(32))).view(np.int64))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def bitmap(hashes: np.ndarray, bits_per_hash: int = 1) -> bytes:
    """A bit for each hash, in a power of two of at least ``bits_per_hash`` bits for each."""
    bits = np.zeros(max(1024, 1 << (bits_per_hash * len(hashes) - 1).bit_length()), bool)
    bits[hashes & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def similar(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def possible_pairs(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """A matrix of which texts of a tile may be similar, by their sizes and bitmaps."""
    possible = np.zeros((len(sizes), len(sizes)), bool)
    by_size = np.argsort(sizes)
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths).tolist():
        band = by_size[widths[by_size] == width]
        rows = bit_rows(bitmaps, band)
        compare(possible, band, rows, band, rows, sizes, percent)
        if (widths == 2 * width).any():  # similar sets lie in the same or the next band
            wider = by_size[widths[by_size] == 2 * width]
            folded = bit_rows(bitmaps, wider)
            half = folded.shape[1] // 2
            compare(possible, band, rows, wider, folded[:, :half] | folded[:, half:], sizes, percent)
    return possible


def bit_rows(bitmaps: list[bytes], chosen: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join([bitmaps[i] for i in chosen]), np.uint64).reshape(len(chosen), -1)


def compare(
    possible: np.ndarray, a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray, sizes: np.ndarray, percent: int
) -> None:
    """Note which texts of ``a`` and ``b``, each ordered by size, may be similar.

    A bit that is set for one alone is a hash the other lacks.
    """
    a_spare = sizes[a] - np.bitwise_count(a_rows).sum(1, dtype=int)
    b_spare = sizes[b] - np.bitwise_count(b_rows).sum(1, dtype=int)
    step = max(1, min(256, 2_000_000 // b_rows.size))
    for start in range(0, len(a), step):
        mine = slice(start, start + step)
        smallest, largest = sizes[a[mine]][[0, -1]]
        others = slice(*np.searchsorted(sizes[b], [percent * smallest // 100, 100 * largest // percent + 1]))
        common = np.bitwise_count(a_rows[mine, None] & b_rows[others]).sum(2, dtype=np.int32)
        overlap = common + np.minimum(a_spare[mine, None], b_spare[others])
        found = similar(overlap, sizes[a[mine], None], sizes[b[others]], percent)
        possible[np.ix_(a[mine], b[others])] = found
        possible[np.ix_(b[others], a[mine])] = found.T


def connecting_pairs(possible: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that, if they prove similar, connect all that look similar in a tile, given groups already connected."""
    waiting = np.ones(len(groups), bool)
    for start in np.flatnonzero((possible & (groups[:, None] != groups)).any(1)).tolist():
        queue = [start] if waiting[start] else []
        waiting[start] = False
        while queue:
            text = queue.pop()
            same = waiting & (groups == groups[text])
            found = np.flatnonzero(waiting & possible[text] & ~same)
            for other in found[np.unique(groups[found], return_index=True)[1]].tolist():
                yield text, other
            waiting[same] = waiting[found] = False
            queue += [*np.flatnonzero(same).tolist(), *found.tolist()]


def remaining_pairs(possible: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Every pair between different groups that may be similar."""
    yield from np.argwhere(np.triu(possible & (groups[:, None] != groups))).tolist()


#: How each turn chooses pairs, whether its tiles bring all texts together that share a hash, and whether
#: it compares wide bitmaps. The last turn names every pair that may be similar, so its bitmaps have the
#: room to tell nearly all others apart; few texts are left for it.
TURNS = [(connecting_pairs, False, False), (connecting_pairs, False, False), (connecting_pairs, True, False), (remaining_pairs, True, True)]
WIDE_BITS = 8  # bits per hash of wide bitmaps


def proposals(tiles: DataFrame, percent: int, choose: Callable) -> DataFrame:
    """The pairs chosen in each tile: a, b.

    Near copies meet in many tiles. Where the texts' hashes are given as ``met``, a pair
    counts only in the tile of the smallest hash that both have.
    """

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for hash_, ids, sizes, groups, bitmaps, mets in batch[["hash", "ids", "sizes", "groups", "bitmaps", "mets"]].itertuples(index=False):
                smaller = [frozenset(met[met < hash_].tolist()) for met in mets]
                chosen = choose(possible_pairs(sizes, bitmaps, percent), groups)
                pairs += [(ids[a], ids[b]) for a, b in chosen if smaller[a].isdisjoint(smaller[b])]
            yield pd.DataFrame(pairs, columns=["a", "b"])

    pairs = tiles.mapInPandas(propose, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def exact_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            [similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent) for a, b in zip(left, right)], dtype=bool
        )

    with_left = pairs.join(sets.toDF("a", "left"), "a")
    return with_left.join(sets.toDF("b", "right"), "b").where(linked("left", "right")).select("a", "b")


def with_groups(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's component so far as ``group``."""
    known = components.withColumnRenamed("component", "group")
    return texts.join(known, "id", "left").withColumn("group", F.coalesce("group", "id"))


def tiles_of(meetings: DataFrame, signatures: DataFrame, components: DataFrame, tile_texts: int, complete: bool) -> DataFrame:
    """Tiles of texts from two or more components: hash, ids, sizes, groups, bitmaps and mets.

    If ``complete``, texts meet for every hash they share, and a hash with more than
    ``tile_texts`` texts gets a tile for each two parts of them. Otherwise, each text goes to
    the tile of one hash only, and parts of a large tile meet only its first text.
    """
    grouped = with_groups(meetings, components)
    spread = materialize(
        grouped.groupBy("hash")
        .agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"), F.min("id").alias("first"))
        .where("low < high")
        .select("hash", "first", F.ceil(F.col("texts") / tile_texts).cast("int").alias("parts"))
    )
    if not complete:
        grouped = grouped.join(spread.select("hash"), "hash").groupBy("id", "group").agg(F.min("hash").alias("hash"))
    last = F.col("parts") - 1
    dealt = grouped.join(spread, "hash").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    if complete:
        every = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(F.least("part", other), F.greatest("part", other)))
    else:
        own = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), last)).otherwise(F.array("part"))
        every = F.transform(own, lambda part: F.struct(part, part))
    placed = dealt.select("hash", F.explode(every).alias("tile"), "id", "group")
    members = placed.groupBy("hash", "tile").agg(F.array_sort(F.collect_set(F.struct("id", "group"))).alias("members"))
    # Near copies meet for many hashes; one tile for the same texts is enough.
    distinct = members.groupBy("members").agg(F.min("hash").alias("hash"))
    distinct = materialize(distinct.withColumn("tile", F.monotonically_increasing_id()))
    return (
        distinct.select("tile", "hash", F.inline("members"))
        .join(signatures, "id")
        .groupBy("tile", "hash")
        .agg(*[F.collect_list(c).alias(f"{c}s") for c in ("id", "size", "group", "bitmap", "met")])
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80, tile_texts: int = 4_000
) -> DataFrame:
    """The size of each text's set and its group of near duplicates: key, n_shingles, component_id."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, value in zip(batch["id"], batch["text"]):
                hashes = shingle_set(value, shingle_words)
                needed = -(-percent * len(hashes) // 100)  # the least overlap with a similar set
                head = hashes[: len(hashes) - needed + 1] if len(hashes) else hashes
                set_hash = blake2b(hashes.tobytes(), digest_size=16).digest()
                rows.append((name, len(hashes), set_hash, head, bitmap(hashes), bitmap(hashes, WIDE_BITS)))
            yield pd.DataFrame(rows, columns=["id", "size", "set_hash", "head", "bitmap", "wide"])

    def collect_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "set": [shingle_set(value, shingle_words) for value in batch["text"]]})

    spark = documents.sparkSession
    with temporary_stages(spark) as keep:
        texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna(subset="id")
        described = materialize(
            texts.mapInPandas(describe, "id long, size long, set_hash binary, head array<long>, bitmap binary, wide binary")
        )
        firsts = materialize(described.where("size > 0").groupBy("set_hash").agg(F.min("id").alias("first")))
        chosen = materialize(described.join(firsts.select(F.col("first").alias("id"), "set_hash"), ["id", "set_hash"]).select("id", "head"))
        heads = chosen.select("id", F.explode("head").alias("hash"))
        shared = materialize(heads.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash"))
        meetings = materialize(heads.join(shared, "hash"))
        meeting = materialize(meetings.select("id").distinct())
        signatures = materialize(described.join(meeting, "id").select("id", "size", "bitmap", F.array().cast("array<long>").alias("met")))

        links = spark.createDataFrame([], "a long, b long")
        components = spark.createDataFrame([], "id long, component long")
        for choose, complete, wide in TURNS:
            if wide:
                met = materialize(meetings.groupBy("id").agg(F.collect_set("hash").alias("met")))
                signatures = materialize(described.select("id", "size", F.col("wide").alias("bitmap")).join(met, "id"))
            tiles = tiles_of(meetings, signatures, components, tile_texts, complete)
            pairs = materialize(proposals(tiles, percent, choose))
            paired = materialize(with_groups(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), components))
            if complete:  # groups in which no text looked like one of another group are done
                open_groups = paired.select("group").distinct()
                meetings = materialize(with_groups(meetings, components).join(open_groups, "group", "left_semi").select("id", "hash"))
            sets = materialize(texts.join(paired.select("id"), "id").mapInPandas(collect_sets, "id long, set array<long>"))
            links = materialize(links.union(exact_links(pairs, sets, percent)).distinct())
            components = materialize(connected_components(links))

        of_set = described.join(firsts, "set_hash", "left").select("id", "size", F.coalesce("first", "id").alias("first"))
        joined = of_set.join(components.withColumnRenamed("id", "first"), "first", "left")
        return keep(
            joined.select(
                F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
            )
        )
