"""Scoring texts for toxicity with a linear model over character n-grams.

A text is the set of its distinct lower-cased words, and each word the n-grams
of its letters with a space at both ends, so a feature can mark the start or
end of a word. A feature's value is the number of distinct words that hold the
n-gram, times the n-gram's naive Bayes log-count ratio: the logarithm of how
much more often toxic texts hold it than others. Ratios near 0 count as 0,
which keeps very long texts from adding up noise. Logistic regression on these
scaled features gives the weights.

The score of a text is a sum over its distinct words, so tasks remember each
word's part and never form n-grams of the same word twice.

Defined results for odd input: a null text scores as an empty one, and an empty
text gets the model's base rate; repeated rows score alike; a training table
without both classes gives a constant score of the share of toxic rows (0 if
there are none); extra columns are passed through, and columns named like an
output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castellan.session import materialize

NGRAM_LENGTHS = (3, 4, 5)
#: Words whose scores a task remembers; beyond it, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Characters of a word looked at together; only text without spaces has longer ones.
LONGEST_WORD = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per n-gram (log-count ratio times learned weight) and the intercept."""

    weights: dict[str, float]
    intercept: float


def word_ngrams(word: str) -> set[str]:
    """The distinct character n-grams of a word between spaces."""
    padded = f" {word} "
    return {padded[i : i + n] for n in NGRAM_LENGTHS for i in range(len(padded) - n + 1)}


def distinct_words(text: str | None) -> set[str]:
    """A text's words in lower case; a longer one than ``LONGEST_WORD`` counts as several that overlap."""
    words = set((text or "").lower().split())
    if long := [word for word in words if len(word) > LONGEST_WORD]:
        words.difference_update(long)
        step = LONGEST_WORD - NGRAM_LENGTHS[-1] + 1
        words.update(word[i : i + LONGEST_WORD] for word in long for i in range(0, len(word), step))
    return words


class WordScores(dict):
    """Each word's part of a text's score, worked out when first asked for."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = part = sum(self.weights.get(gram, 0.0) for gram in word_ngrams(word))
        return part


def balanced_sample(labels: DataFrame, label: str = "toxic", per_class: int = 5_000, seed: int = 17) -> DataFrame:
    """About ``per_class`` rows of either class (label 1 and 0), chosen at random; all of them if there are fewer."""
    known = labels.where(F.col(label).isin(0, 1))
    sizes = {r["label"]: r["count"] for r in known.groupBy(F.col(label).alias("label")).count().collect()}
    return known.sampleBy(label, {k: min(1.0, per_class / n) for k, n in sizes.items()}, seed)


def fit(
    texts: DataFrame,
    text: str = "text",
    label: str = "toxic",
    sample_per_class: int = 5_000,
    max_features: int = 20_000,
    min_texts: int = 5,
    min_ratio: float = 1.0,
    min_errors: float = 2.5,
    seed: int = 17,
) -> ToxicityModel:
    """Learn a model from labelled texts (label 1: toxic, 0: not; others are left out).

    At most about ``sample_per_class`` texts of each class are used, chosen at random. To spare
    reading all texts, pass only those whose labels ``balanced_sample`` has drawn.
    ``min_texts`` is the least number of sampled texts that must hold an n-gram,
    ``min_ratio`` the least absolute log-count ratio of a feature, and ``min_errors`` how many
    of its standard errors that ratio must be, so that chance finds in few texts don't count.
    """
    labelled = texts.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = materialize(balanced_sample(labelled, "label", sample_per_class, seed))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, 30.0 if 1 in counts else -30.0)

    def document_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, toxic in zip(batch["text"], batch["label"]):
                grams = set().union(*map(word_ngrams, distinct_words(value)))
                yield pd.DataFrame({"ngram": list(grams), "toxic": toxic})

    toxic, other = F.sum("toxic") + 1, F.sum(1 - F.col("toxic")) + 1
    ratio_of_shares = (toxic / (counts[1] + 2)) / (other / (counts[0] + 2))
    ratios = (
        sample.mapInPandas(document_ngrams, "ngram string, toxic int")
        .groupBy("ngram")
        .agg(F.count("*").alias("texts"), F.log(ratio_of_shares).alias("ratio"), F.sqrt(1 / toxic + 1 / other).alias("error"))
        .where((F.col("texts") >= min_texts) & (F.abs("ratio") >= F.greatest(F.lit(min_ratio), min_errors * F.col("error"))))
        .orderBy(F.abs("ratio").desc(), F.desc("texts"), "ngram")
        .limit(max_features)
        .collect()
    )
    ratio = {r["ngram"]: r["ratio"] for r in ratios}
    column = {gram: i for i, gram in enumerate(ratio)}

    def scaled_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, toxic in zip(batch["text"], batch["label"]):
                found: dict[int, float] = {}
                for word in distinct_words(value):
                    for gram in word_ngrams(word) & ratio.keys():
                        found[column[gram]] = found.get(column[gram], 0.0) + ratio[gram]
                yield pd.DataFrame({"label": [toxic], "columns": [list(found)], "values": [list(found.values())]})

    rows = sample.select("text", "label").mapInPandas(
        scaled_features, "label int, columns array<int>, values array<double>"
    ).collect()
    weights, intercept = logistic_regression(
        np.array([r["label"] for r in rows], float),
        np.repeat(np.arange(len(rows)), [len(r["columns"]) for r in rows]),
        np.array([c for r in rows for c in r["columns"]], int),
        np.array([v for r in rows for v in r["values"]], float),
        len(column),
    )
    return ToxicityModel({g: float(ratio[g] * weights[i]) for g, i in column.items()}, float(intercept))


def logistic_regression(
    labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int,
    steps: int = 400, penalty: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and intercept for sparse features, by gradient steps with a size per weight (Adagrad)."""
    weights, intercept = np.zeros(width), 0.0
    seen, seen_intercept = np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(rows, values * weights[columns], len(labels)) + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.bincount(columns, values * error[rows], width) + penalty * weights / len(labels)
        seen += slope**2
        seen_intercept += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(seen)
        intercept -= 0.1 * error.sum() / np.sqrt(seen_intercept)
    return weights, intercept


def score(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from 0.5 on)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # at most max_features n-grams

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = WordScores(shared.value.weights)
        for batch in batches:
            margins = [sum(map(parts.__getitem__, distinct_words(value))) for value in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float) + shared.value.intercept, -30, 30))))

    scored = texts.withColumn("score", toxicity(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: Column | str, folds: int = 5) -> Column:
    """Whether a row is kept from training: the CRC-32 of its key as text is divisible by ``folds``."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds == 0
