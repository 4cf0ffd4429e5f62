"""Predicting the language of texts with a string kernel.

Two texts are compared by the letter runs they hold (blended spectrum): the number of
distinct runs of one to three characters that both have, divided by the geometric mean of
how many each has. A few texts of every language serve as landmarks, and a text is
described by its kernel values with them (Nyström method). Kernel ridge regression on these
values learns one score per language against all others.

All kernel values of a batch come from one matrix product: a row per text that marks which
of the landmarks' runs it holds, times a column per landmark. A second product with the
learned weights gives the scores.

Defined results for odd input: a text that is null or has no letter is ``und`` with score
0, as is every text if there was nothing to learn from; equal scores go to the language
that sorts first; texts are read whole, long ones in windows; repeated rows score alike;
extra columns are passed through, and columns named like an output column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import materialize

NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
#: Longest run of characters; three code points fit a 64-bit integer.
LONGEST_RUN = 3
#: Characters of a text looked at together, and cells of a batch's matrix of runs.
WINDOW, CELLS = 1_000_000, 4_000_000


def letter_runs(text: str | None) -> np.ndarray:
    """The distinct runs of up to three characters, sorted, each as one integer.

    Letters count in lower case, and whatever lies between words as one space.
    """
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.int64)
    points = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    found = [runs_in(points[start : start + WINDOW + LONGEST_RUN - 1]) for start in range(0, len(points), WINDOW)]
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def runs_in(points: np.ndarray) -> np.ndarray:
    runs = [points]
    for length in range(1, min(LONGEST_RUN, len(points))):
        runs.append((runs[-1][:-1] << 21) | points[length:])
    ordered = np.sort(np.concatenate(runs))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


@dataclass(frozen=True)
class Landmarks:
    """The texts that others are compared with."""

    runs: np.ndarray  # all runs that a landmark holds, sorted
    columns: np.ndarray  # a column per landmark: whether it holds the run, over the root of its number of runs

    @staticmethod
    def of(texts: list[np.ndarray]) -> Landmarks:
        runs = np.unique(np.concatenate(texts))
        columns = np.zeros((len(runs), len(texts)), np.float32)
        for place, text in enumerate(texts):
            columns[np.searchsorted(runs, text), place] = len(text) ** -0.5
        return Landmarks(runs, columns)

    def kernel_among(self) -> np.ndarray:
        """The landmarks' kernel values with each other."""
        return self.columns.astype(float).T @ self.columns

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row per text with its kernel value for every landmark."""
        values, step = [], max(1, CELLS // len(self.runs))
        for start in range(0, len(texts), step):
            some = texts[start : start + step]
            held = np.zeros((len(some), len(self.runs)), np.float32)
            for row, text in zip(held, some):
                place = np.minimum(np.searchsorted(self.runs, text), len(self.runs) - 1)
                row[place[self.runs[place] == text]] = 1
            roots = np.sqrt([max(1, len(text)) for text in some])
            values.append(held @ self.columns / roots[:, None])
        return np.concatenate(values) if values else np.empty((0, self.columns.shape[1]))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: Landmarks | None
    weights: np.ndarray | None  # a row per landmark, a column per language


def fit(
    texts: DataFrame, text: str = "text", language: str = "lang",
    sample: int = 4_000, landmarks: int = 200, penalty: float = 1e-3, seed: int = 17,
) -> LanguageModel:
    """Learn from texts whose language is known; rows without one are left out.

    ``sample`` bounds the texts used and ``landmarks`` those that others are compared with;
    each language has an equal part of both, and at least one text.
    """
    known = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not counts:
        return LanguageModel([], None, None)
    languages = sorted(counts)
    each, marks = max(1, sample // len(languages)), max(1, landmarks // len(languages))
    shares = {name: min(1.0, 1.2 * each / n + 20 / n) for name, n in counts.items()}
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.rand(seed)))
    drawn = known.sampleBy("language", shares, seed).withColumn("place", place).where(F.col("place") <= each)
    drawn = materialize(drawn.repartition(8))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"runs": [letter_runs(value) for value in batch["text"]]})

    chosen = drawn.where(F.col("place") <= marks).select("text").mapInPandas(describe, "runs array<long>").collect()
    against = Landmarks.of([np.array(r["runs"]) for r in chosen if r["runs"]])
    width, number = against.columns.shape[1], {name: i for i, name in enumerate(languages)}

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What ridge regression needs of the sampled texts: products of their kernel values with each other and the targets."""
        for batch in batches:
            values = against.kernel([letter_runs(value) for value in batch["text"]]).astype(float)
            targets = np.eye(len(languages))[batch["language"].map(number).to_numpy(int)]
            yield pd.DataFrame({"sums": [(values.T @ np.hstack([values, targets])).ravel()]})

    sums = sum(np.array(r["sums"]) for r in drawn.select("text", "language").mapInPandas(add_up, "sums array<double>").collect())
    sums = sums.reshape(width, width + len(languages))
    weights = np.linalg.lstsq(sums[:, :width] + penalty * drawn.count() * against.kernel_among(), sums[:, width:], rcond=1e-10)[0]
    return LanguageModel(languages, against, weights)


def predict(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1, higher: surer)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # bounded by the number and length of the landmarks

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known.languages:
                runs = [letter_runs(value) for value in batch]
                found = np.array([len(r) > 0 for r in runs], bool)
                all_scores = known.landmarks.kernel(runs) @ known.weights
                names[found] = np.array(known.languages, object)[all_scores[found].argmax(1)]
                scores[found] = np.clip(all_scores[found].max(1), 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    others = [F.col(f"`{c}`") for c in texts.columns if c.lower() not in ("lang_pred", "score")]
    return texts.select(*others, language(F.col(text)).alias("_predicted")).select(*others, "_predicted.*")
