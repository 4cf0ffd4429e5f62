"""Nearest neighbours of vectors through an inverted multi-index.

Vectors are cut into two halves, each quantised to its own centroids, so a pair of
centroids names one of thousands of cells. For a query, cells are visited in
order of the summed distance of their two centroids, with a heap, until they hold
the wanted share of all vectors; the visited vectors are then ranked by their
exact distance.

The visit of a query ends at some summed distance, and that number alone tells which
vectors it reaches. So vectors are dealt to blocks by their first centroid, large
ones cut further, and each query travels only to the blocks within its reach.

Centroids are learned from a bounded random sample; every vector is indexed. The
share to visit trades time for recall: vectors without clusters need about half
for a recall over 0.9, clustered ones far less.

Defined results for odd input: vectors that are null, all zero, of an unusual length,
or hold null or non-finite numbers take no part; equal distances rank by id; a query
with fewer candidates than asked for gets them all; an empty table gives an empty
result; other columns aren't read.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import materialize


@dataclass(frozen=True)
class Centroids:
    """Centroids of the first and the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves to their centroids."""
        cut = self.first.shape[1]
        return squared_distances(vectors[:, :cut], self.first), squared_distances(vectors[:, cut:], self.second)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows whose vector can be searched, as ``key`` and ``vector`` of doubles."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf))
    found = df.select(F.col(key).alias("key"), values.alias("vector")).where(finite & F.exists(values, lambda x: x != 0))
    length = found.agg(F.mode(F.size("vector"))).first()[0]
    return found.where(F.size("vector") == F.lit(length))


def k_means(points: np.ndarray, centroids: int, turns: int = 12, seed: int = 17) -> np.ndarray:
    start = np.random.default_rng(seed).choice(len(points), min(centroids, len(points)), replace=False)
    centres = points[np.sort(start)].copy()
    for _ in range(turns):
        nearest = squared_distances(points, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(0)
    return centres


def fit_centroids(vectors: DataFrame, total: int, centroids: int = 64, sample: int = 20_000, seed: int = 17) -> Centroids:
    """Learn both halves' centroids from about ``sample`` vectors."""
    drawn = F.pmod(F.xxhash64("key", F.lit(seed)), 1_000_000) < F.lit(1_000_000 * sample / total)
    points = np.array([r["vector"] for r in vectors.where(drawn).select("vector").collect()], float)
    cut = points.shape[1] // 2
    return Centroids(k_means(points[:, :cut], centroids), k_means(points[:, cut:], centroids))


def reach(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> float:
    """The summed distance up to which cells hold ``wanted`` vectors, visiting the nearest cells first."""
    rows, columns = np.argsort(first), np.argsort(second)
    waiting, found = [(first[rows[0]] + second[columns[0]], 0, 0)], 0
    while waiting:
        distance, i, j = heapq.heappop(waiting)
        found += counts[rows[i], columns[j]]
        if found >= wanted:
            return float(distance)
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(waiting, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(waiting, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
    return inf


def nearest_in_blocks(
    centroids: Centroids, neighbours: int, query_rows: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each query's nearest vectors of every block it is sent to, among those within the query's reach.

    Rows come block by block, the block's vectors (without a reach) before its queries. Only
    the vectors of one block are held; the queries pass by, ``query_rows`` at a time.
    """

    def search(queries: pd.DataFrame, block: pd.DataFrame, vectors: np.ndarray) -> pd.DataFrame:
        found, ids, asked = [], block["key"].to_numpy(), np.stack(queries["vector"])
        to_first, to_second = centroids.distances(asked)
        near = squared_distances(asked, vectors)
        for i, (query, limit) in enumerate(zip(queries["key"], queries["reach"])):
            visited = to_first[i, block["first"]] + to_second[i, block["second"]] <= limit * (1 + 1e-9)
            places = np.flatnonzero(visited & (ids != query))
            if len(places) > neighbours:  # keep ties: rounding must not decide between them
                last = np.partition(near[i, places], neighbours - 1)[neighbours - 1]
                places = places[near[i, places] <= last + 1e-9 * (1 + last)]
            scores = np.sqrt(((vectors[places] - asked[i]) ** 2).sum(1))
            best = np.lexsort((ids[places], scores))[:neighbours]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[places][best], "score": scores[best]}))
        return pd.concat(found)

    def search_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, block, vectors = None, [], None, None
        for batch in batches:
            for number, rows in batch.groupby("block"):
                if number != current:
                    current, held, block = number, [], None
                is_query = rows["reach"].notna()
                if not is_query.all():
                    held.append(rows[~is_query])
                queries = rows[is_query]
                if len(queries) and held and block is None:
                    block = pd.concat(held)
                    vectors = np.stack(block["vector"])
                for start in range(0, len(queries) if held else 0, query_rows):
                    yield search(queries[start:start + query_rows], block, vectors)

    return search_all


def nearest(
    df: DataFrame, every: int, key: str = "vec_id", vector: str = "embedding", neighbours: int = 10,
    visited_share: float = 0.6, block_rows: int = 50_000, query_rows: int = 200,
) -> DataFrame:
    """The nearest other vectors of every row whose id is divisible by ``every``: query_id, rank, vec_id, score."""
    spark = df.sparkSession
    schema = "query_id long, vec_id long, score double"
    usable = usable_vectors(df, key, vector)
    total = usable.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit_centroids(usable, total)

    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first, second = centroids.distances(np.stack(batch["vector"]))
                yield batch.assign(first=first.argmin(1), second=second.argmin(1))

    indexed = materialize(usable.mapInPandas(quantise, "key long, vector array<double>, first int, second int"))
    counts = np.zeros((len(centroids.first), len(centroids.second)), int)
    for cell in indexed.groupBy("first", "second").count().collect():  # a row per cell at most
        counts[cell["first"], cell["second"]] = cell["count"]
    parts = [ceil(rows / block_rows) for rows in counts.sum(1)]
    starts = [sum(parts[:i]) for i in range(len(parts))]  # the number of each first centroid's first block
    wanted = max(visited_share * total, 10 * neighbours)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for every block within a query's reach."""
        for batch in batches:
            if len(batch):
                to_first, to_second = centroids.distances(np.stack(batch["vector"]))
                limits = [reach(a, b, counts, wanted) for a, b in zip(to_first, to_second)]
                blocks = [
                    [starts[i] + part for i in np.flatnonzero(a + b.min() <= limit).tolist() for part in range(parts[i])]
                    for a, b, limit in zip(to_first, to_second, limits)
                ]
                yield batch.assign(reach=limits, block=blocks).explode("block").dropna(subset="block")

    asked = indexed.select("key", "vector").where(F.col("key") % every == 0)
    sent = asked.mapInPandas(send, "key long, vector array<double>, reach double, block int")
    of_centroid = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("first") + 1)
    part = F.pmod(F.xxhash64("key"), of_centroid([max(1, n) for n in parts]))
    blocks = indexed.withColumn("block", (of_centroid(starts) + part).cast("int"))
    # Every vector is shuffled once, however many queries there are.
    found = (
        blocks.unionByName(sent, allowMissingColumns=True)
        .fillna(0, ["first", "second"])
        .repartition("block")
        .sortWithinPartitions("block", F.col("reach").isNotNull())
        .mapInPandas(nearest_in_blocks(centroids, neighbours, query_rows), schema)
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
