"""Whitening embeddings: uncorrelated components of equal variance.

The covariance comes from variances alone (polarisation): the variance of the sum of two
dimensions is both variances plus twice their covariance. So every task adds up the squares
of each dimension and of each sum of two dimensions, and nothing else has to be combined.

Entries are first rounded down to multiples of 1/256 and held as integers, and every
distinct vector counts once. Before squaring, each dimension is centred at the integer next
to its mean; what that leaves of the mean is taken off exactly afterwards. All sums are
integers, so the covariance is exact until its entries become doubles, and neither the
order of rows nor a mean far from zero costs precision.

Defined results for odd input: vectors that are null or hold null or non-finite numbers
are left out, as are those of another length than most; equal vectors get equal rows, and
repeated rows a result each; a component without variance is 0 for every vector, as are
components of a table with one distinct vector; a ``deviation`` beyond 64 bits is null; an
empty table gives an empty result; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def as_integers(vector: Column, steps: int = 256) -> Column:
    """A vector in whole steps of 1/``steps``; null if it can't take part."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < inf))
    return F.when(usable, F.transform(values, lambda v: F.floor(v * steps)))


def fitting_integers(values: np.ndarray, largest: int) -> np.ndarray:
    """``values``, as Python's unbounded integers if results up to ``largest`` don't fit 64 bits."""
    return values if largest < 2**62 else values.astype(object)


def greatest(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0)) + 1


def exact_totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sums, over all vectors, of the numbers that ``measure`` gives for an array of them."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                totals = measure(np.stack(batch["x"]))
                yield pd.DataFrame({"place": np.arange(len(totals)), "total": [Decimal(int(t)) for t in totals]})

    parts = vectors.select("x").mapInPandas(add_up, "place int, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Summed squares of every dimension and then of every sum of two, over a batch of vectors."""
    centred = x - centre
    centred = fitting_integers(centred, 4 * len(x) * greatest(centred) ** 2)
    pairs = [((centred[:, i + 1 :] + centred[:, i : i + 1]) ** 2).sum(0) for i in range(x.shape[1])]
    return np.concatenate([(centred**2).sum(0), *pairs])


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The exact covariance of ``n`` integer vectors with the given sum per dimension."""
    width = len(sums)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    left = [s - n * int(c) for s, c in zip(sums, centre)]  # what the centred dimensions still add up to
    totals = exact_totals(vectors, lambda x: squares(x, centre))
    variances = [n * total - rest**2 for total, rest in zip(totals, left)]  # times n * n, as all below
    result = np.diag([v / n**2 for v in variances])
    first, second = np.triu_indices(width, 1)
    for total, i, j in zip(totals[width:], first.tolist(), second.tolist()):
        of_sum = n * total - (left[i] + left[j]) ** 2
        result[i, j] = result[j, i] = (of_sum - variances[i] - variances[j]) / (2 * n**2)
    return result


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """The leading whitened components of every vector, a row each.

    ``n`` counts the distinct vectors, ``deviation`` is n * n times a vector's squared distance
    from their mean, in integers, ``explained`` the component's share of all variance, and
    ``identity_error`` how far the whitened vectors' measured covariance is from the identity.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("vec_id"), as_integers(F.col(vector)).alias("x")).where("x IS NOT NULL")
    width = rows.agg(F.mode(F.size("x"), True)).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == width)
    distinct = materialize(rows.select("x").distinct())
    n = distinct.count()
    sums = exact_totals(distinct, lambda x: fitting_integers(x, len(x) * greatest(x)).sum(0))
    spread = covariance(distinct, n, sums)
    values, vectors = np.linalg.eigh(spread)
    kept = slice(None, -components - 1, -1)  # eigh sorts upwards
    values, vectors, total = values[kept], vectors[:, kept], float(np.trace(spread))
    real = values > 1e-12 * total
    scaled = np.where(real, vectors / np.sqrt(np.where(real, values, 1)), 0)
    whole_sums = np.array(sums, object)

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch) if len(batch) else np.empty((0, width), np.int64)
            largest = width * (n * greatest(x) + max(map(abs, sums))) ** 2
            apart = fitting_integers(x, largest) * n - (whole_sums if largest >= 2**62 else whole_sums.astype(np.int64))
            far = [int(d) if d < 2**63 else None for d in (apart**2).sum(1)]
            yield pd.DataFrame({
                "deviation": pd.array(far, "Int64"), "whitened": list((apart / n).astype(float) @ scaled)
            })

    whitened = distinct.select(place("x")["whitened"].alias("w"))
    number = len(values)
    measured = whitened.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i in range(number) for j in range(number)]).first()
    error = float(np.abs(np.reshape(measured, (number, number)) - np.eye(number)).max())
    shares = F.array(*[F.lit(float(v / total) if total else 0.0) for v in np.maximum(values, 0)])
    placed = rows.select("vec_id", place("x").alias("placed"))
    return placed.select("vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
