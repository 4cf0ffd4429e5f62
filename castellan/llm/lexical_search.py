"""Finding the texts that match a set of queries best, word by word.

A text's score for a query is the inner product of two vectors: the weights of the query's
terms, rarer ones heavier, and the text's impacts, which grow with a term's frequency and
shrink with the text's length. The best texts are found without scoring all of them (LEMP):

1. Texts are ordered by the length of their vectors and cut into buckets. By the
   Cauchy-Schwarz inequality, a bucket can't reach a query's present tenth-best score if
   its longest vector can't, and is skipped. The longest vectors of all are searched first.
2. Inside a bucket, only texts that hold one of the query's heaviest terms are looked at:
   enough terms that the others together can't reach that score, by the greatest impact of
   each in the bucket. Of these texts, the bounds on the other terms leave few.
3. What is left is scored exactly, in integers.

Both sides are scaled by the root of the term's weight, which leaves every score the same
and keeps frequent words from making vectors long.

Queries are held against all texts in blocks of bounded size, each with one pass over them.

Defined results for odd input: null texts and texts without terms are never found and
don't count in the statistics; equal scores rank by id; rows that repeat a text's id rank
each on their own; a query's rows of equal id are one query with the terms of all; rows
without an id are left out on both sides; empty tables give an empty result; other columns
aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import materialize, temporary_stages

#: For every byte of UTF-8: letters A-Z in lower case, a space for what separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "item_id long, doc_id long, score long"
BUCKET_TEXTS = 2_500


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of ASCII letters, digits and any other characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Query:
    """A query's terms, heaviest first, with their weights."""

    item: int
    terms: np.ndarray
    weights: np.ndarray


class Bucket:
    """Texts of similar vector length, with the places of every term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], impacts: list[np.ndarray]):
        self.ids, self.lengths = ids, lengths
        flat = np.concatenate(terms)
        order = np.argsort(flat, kind="stable")
        self.places = np.repeat(np.arange(len(ids)), [len(t) for t in terms])[order]
        self.impacts = np.concatenate(impacts)[order]
        self.terms, self.starts = np.unique(flat[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(flat))
        self.greatest = np.maximum.reduceat(self.impacts, self.starts) if len(flat) else self.impacts

    def scores(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the texts that reach ``least``."""
        if np.sqrt(query.weights.sum()) * self.lengths.max() * (1 + 1e-9) < least:
            return np.empty(0, int), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        held = self.terms[at] == query.terms
        at, weights = at[held], query.weights[held]
        reach = np.append(np.cumsum((weights * self.greatest[at])[::-1])[::-1], 0)  # of each term and those after it
        heavy = int((reach >= least).sum())  # texts without one of these can't reach it
        partial, covered = self.add(at[:heavy], weights[:heavy])
        longest_rest = np.sqrt(weights[heavy:].sum() * np.maximum(self.lengths**2 - covered, 0)) * (1 + 1e-6) + 1
        found = np.flatnonzero((partial > 0) & (partial + np.minimum(reach[min(heavy, len(at))], longest_rest) >= least))
        exact = partial[found].astype(np.int64)
        for term, weight in zip(at[heavy:], weights[heavy:]):
            places = self.places[self.starts[term] : self.ends[term]]
            mine = np.minimum(np.searchsorted(places, found), len(places) - 1)
            exact += np.where(places[mine] == found, weight * self.impacts[self.starts[term] + mine], 0)
        reached = exact >= max(least, 1)
        return found[reached], exact[reached]

    def add(self, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every text's score for the given terms, and their part of its squared length.

        Doubles hold these sums exactly, as they stay far below 2**53.
        """
        if not len(at):
            return np.zeros(len(self.ids)), np.zeros(len(self.ids))
        spans = [slice(self.starts[t], self.ends[t]) for t in at]
        places = np.concatenate([self.places[s] for s in spans])
        impacts = np.concatenate([self.impacts[s] for s in spans]).astype(float)
        scores = impacts * np.repeat(weights, [s.stop - s.start for s in spans])
        return np.bincount(places, scores, len(self.ids)), np.bincount(places, scores * impacts, len(self.ids))


def best_of(ids: np.ndarray, scores: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:results]
    return ids[order], scores[order]


def search(vectors: DataFrame, queries: list[Query], least: dict[int, int], results: int) -> DataFrame:
    """Every task's best texts for each query among those that reach the query's ``least`` score."""

    def best_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        limits = [least.get(query.item, 0) for query in queries]
        for batch in batches:
            batch = batch.sort_values("length", ascending=False, ignore_index=True)
            for start in range(0, len(batch), BUCKET_TEXTS):
                some = batch[start : start + BUCKET_TEXTS]
                bucket = Bucket(some["id"].to_numpy(), some["length"].to_numpy(), list(some["terms"]), list(some["impacts"]))
                for i, query in enumerate(queries):
                    places, scores = bucket.scores(query, limits[i])
                    if len(places):
                        ids = np.append(best[i][0], bucket.ids[places])
                        best[i] = best_of(ids, np.append(best[i][1], scores), results)
                        if len(best[i][0]) == results:
                            limits[i] = max(limits[i], int(best[i][1][-1]))
        for query, (ids, scores) in zip(queries, best):
            if len(ids):
                yield pd.DataFrame({"item_id": query.item, "doc_id": ids, "score": scores})

    return vectors.select("id", "length", "terms", "impacts").mapInPandas(best_in_task, FOUND)


def ranked(found: DataFrame, results: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return best.select("item_id", "rank", "doc_id", "score")


def search_block(texts: DataFrame, items: dict[int, set[bytes]], results: int) -> DataFrame:
    """The best texts for one block of queries, given as the terms of each."""
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*items.values())))}

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text's number of terms, and how often it holds each of the queries' terms."""
        for batch in batches:
            rows = []
            for name, text in zip(batch["id"], batch["text"]):
                if all_terms := terms(text):
                    asked = np.array([i for i in map(vocabulary.get, all_terms) if i is not None], np.int32)
                    rows.append((name, len(all_terms), *np.unique(asked, return_counts=True)))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    counted = materialize(texts.mapInPandas(count_terms, "id long, n long, terms array<int>, counts array<long>"))
    n_texts, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([
        floor(1000 * log((2 * n_texts + 2) / (2 * holding.get(place, 0) + 1))) for place in range(len(vocabulary))
    ], np.int64)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text's impacts and the length of its vector."""
        for batch in batches:
            spread = 10 + 90 * batch["n"].to_numpy() * n_texts // max(n_terms or 0, 1)
            impacts = [10**9 * c // (1000 * c + 8 * m) for c, m in zip(batch["counts"], spread)]
            lengths = [float(np.sqrt((weights[t] * i.astype(float) ** 2).sum())) for t, i in zip(batch["terms"], impacts)]
            yield pd.DataFrame({"id": batch["id"], "length": lengths, "terms": batch["terms"], "impacts": impacts})

    some = counted.where(F.size("terms") > 0)
    vectors = materialize(some.mapInPandas(weigh, "id long, length double, terms array<int>, impacts array<long>"))
    queries = []
    for item, asked in items.items():
        places = np.array(sorted((vocabulary[term] for term in asked), key=lambda p: (-weights[p], p)), np.int32)
        queries.append(Query(item, places, weights[places]))

    longest = vectors.agg(F.percentile_approx("length", 0.98)).first()[0] or 0.0
    first = materialize(search(vectors.where(F.col("length") >= longest), queries, {}, results))
    least = {r["item_id"]: r["score"] for r in ranked(first, results).where(F.col("rank") == results).collect()}
    others = search(vectors.where(F.col("length") < longest), queries, least, results)
    return ranked(first.union(others), results)


def best_matches(
    texts: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text",
    results: int = 10, block_characters: int = 4_000_000,
) -> DataFrame:
    """The best texts for every item: item_id, rank (from 1), doc_id, score.

    ``block_characters`` bounds the items' text that is held at a time; one longer item is a block of its own size.
    """
    spark = texts.sparkSession
    asked = items.select(F.col(item_key).cast("long").alias("item"), F.col(text).alias("text")).dropna()
    searched = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    characters = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + characters // block_characters
    with temporary_stages(spark) as keep:
        result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        for block in range(blocks):
            wanted: dict[int, set[bytes]] = {}
            for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
                wanted.setdefault(row["item"], set()).update(terms(row["text"]))
            result = result.union(materialize(search_block(searched, {i: t for i, t in wanted.items() if t}, results)))
        return keep(result)
