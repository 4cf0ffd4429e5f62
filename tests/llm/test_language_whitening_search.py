"""Language prediction, whitening and ranked search against plain versions, and on odd rows."""

from fractions import Fraction
from math import floor

import numpy as np
import pytest
from castellan.llm import jobs, language_id, lexical_search, whitening
from pyspark.sql import functions as F

from tests.oracle import assert_same

#: Made-up texts of three languages.
SENTENCES = {
    "en": "the house was there with nothing", "de": "das ist ein großes haus und nicht klein", "el": "το σπίτι είναι μεγάλο και παλιό",
}


def plain_runs(text):
    words = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    return {words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def test_kernel_is_the_share_of_common_runs():
    texts = ["Ein Haus, 12 Häuser!", "x", "the thing THE thing", "το σπίτι"]
    kernel = language_id.Landmarks.of([language_id.letter_runs(t) for t in texts]).kernel([language_id.letter_runs(t) for t in texts])
    for a, left in enumerate(map(plain_runs, texts)):
        for b, right in enumerate(map(plain_runs, texts)):
            assert kernel[a, b] == pytest.approx(len(left & right) / (len(left) * len(right)) ** 0.5, abs=1e-6)


def test_long_texts_are_read_whole(monkeypatch):
    text = "abc def " * 30 + "xyz"
    whole = language_id.letter_runs(text)
    monkeypatch.setattr(language_id, "WINDOW", 7)
    assert language_id.letter_runs(text).tolist() == whole.tolist()


def test_languages_of_held_out_documents(spark, sf001):
    predicted = jobs.predicted_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    both = predicted.join(known, "doc_id")
    assert both.count() == known.count() and both.where("score < 0 OR score > 1").isEmpty()
    assert both.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(i, text, name, "x") for i in range(4) for name, text in SENTENCES.items()]
    odd = [(9, None, "en", "x"), (9, None, "en", "x"), (10, "", "de", "x"), (11, "12 ² !", "de", "x"), (12, "nicht " * 50_000, None, "x")]
    texts = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, Score string")
    model = language_id.fit(texts)
    found = language_id.predict(texts, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"] and found.count() == len(rows) + len(odd)
    for row in found.collect():
        expected = "und" if row["doc_id"] in (9, 10, 11) else "de" if row["doc_id"] == 12 else row["lang"]
        least = 0.5 if row["doc_id"] < 9 else 0  # one word alone says less
        assert row["lang_pred"] == expected and (row["score"] > least) == (expected != "und")
    assert language_id.predict(texts.limit(0), model).count() == 0
    assert {r["lang_pred"] for r in language_id.predict(texts, language_id.fit(texts.limit(0))).collect()} == {"und"}


def test_whitening_against_fractions(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    vectors = {r["vec_id"]: [floor(256 * v) for v in r["embedding"]] for r in table.collect()}
    distinct = list({tuple(v) for v in vectors.values()})
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = np.array(distinct, object) * n - np.array(sums, object)
    exact = np.array([[float(Fraction(int(v), n**3)) for v in row] for row in centred.T @ centred])
    values, axes = np.linalg.eigh(exact)
    rows = {(r["vec_id"], r["component"]): r for r in jobs.whitened_vectors(spark, sf0001).collect()}
    assert len(rows) == 4 * len(vectors)
    for component in range(1, 5):
        axis, value = axes[:, -component], values[-component]
        expected = {k: float((np.array(v) - np.array(sums) / n) @ axis / value**0.5) for k, v in vectors.items()}
        sign = np.sign(sum(expected[k] * rows[k, component]["whitened"] for k in vectors))
        for k, vector in vectors.items():
            row = rows[k, component]
            assert row["whitened"] == pytest.approx(sign * expected[k], abs=1e-8)
            assert row["deviation"] == sum((n * x - s) ** 2 for x, s in zip(vector, sums)) and row["n"] == n
            assert row["explained"] == pytest.approx(value / np.trace(exact)) and row["identity_error"] < 1e-9


def test_covariance_is_exact_far_from_zero(spark):
    """Means of a trillion don't cost a digit of the small spread around them."""
    points = [[10**12 + i % 3, -(10**12) + (i % 3) * (i % 2), i % 5] for i in range(30)]
    found = whitening.covariance(spark.createDataFrame([(p,) for p in points], "x array<long>"), 30, [sum(c) for c in zip(*points)])
    assert found == pytest.approx(np.cov(np.array(points).T - np.array([[10**12], [-(10**12)], [0]]), bias=True), abs=1e-14)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3.0, 2.0]), (4, None), (5, [None, 1.0]), (6, [float("inf"), 1.0]),
            (7, [float("nan"), 0.0]), (8, [1.0]), (None, [0.0, -0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component", F.lit("other"))
    found = whitening.whiten(table).collect()
    assert sorted(str(r["vec_id"]) for r in found) == sorted(2 * ["1", "2", "2", "3", "None"]) and {r["n"] for r in found} == {3}
    same = whitening.whiten(table.where("vec_id < 3")).collect()  # one distinct vector: no variance
    assert {(r["whitened"], r["deviation"], r["explained"]) for r in same} == {(0.0, 0, 0.0)}
    assert whitening.whiten(table.where("vec_id = 4")).count() == whitening.whiten(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0])], "vec_id long, embedding array<double>")
    assert [(r["deviation"], abs(r["whitened"])) for r in whitening.whiten(huge).where("component = 1").collect()] == [(None, 1.0)] * 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_matches_against_sql(spark, data_dir, folder):
    assert_same(jobs.best_matching_documents(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", jobs.BEST_MATCHES_SQL)


def test_pruned_search_finds_what_full_scoring_finds(spark, monkeypatch):
    """Small buckets and several blocks of queries give the same ranks as scoring everything."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(np.array(words)[np.minimum(draw.geometric(0.02, n) - 1, 299)])
    texts = [(i, text(int(draw.integers(1, 60)))) for i in range(900)]
    texts += [(1000 + i, texts[5][1]) for i in range(40)]  # ties
    items = [(i, text(12)) for i in range(20)] + [(50, texts[5][1])]
    documents, asked = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    counts = {i: (len(t.split()), {w: t.split().count(w) for w in set(t.split())}) for i, t in texts}
    total, holding = sum(n for n, _ in counts.values()), {w: sum(w in c for _, c in counts.values()) for w in words}
    weight = {w: floor(1000 * np.log((2 * len(texts) + 2) / (2 * h + 1))) for w, h in holding.items()}
    expected = set()
    for item, question in items:
        scores = []
        for i, (n, held) in counts.items():
            m = 10 + 90 * n * len(texts) // total
            scores.append((-sum(weight[w] * (10**9 * held[w] // (1000 * held[w] + 8 * m)) for w in set(question.split()) if w in held), i))
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1) if s}
    monkeypatch.setattr(lexical_search, "BUCKET_TEXTS", 50)
    assert {tuple(r) for r in lexical_search.best_matches(documents, asked, block_characters=300).collect()} == expected


def test_best_matches_of_odd_rows(spark):
    texts = spark.createDataFrame(
        [(1, "Apple pie"), (2, None), (3, ""), (4, "..."), (None, "apple"), (5, "APPLE café"), (6, "plum " * 30_000), (7, "plum"), (7, "plum")],
        "doc_id long, text string").withColumn("score", F.lit("other"))
    items = spark.createDataFrame([(1, "apple?"), (1, "apple"), (2, None), (3, "CAFÉ café"), (4, "plum"), (None, "pie")], "item_id long, text string")
    found = {}
    for row in lexical_search.best_matches(texts, items).orderBy("item_id", "rank").collect():
        found.setdefault(row["item_id"], []).append(row["doc_id"])
    # Only A-Z turn to lower case, so É and é differ.
    assert found == {1: [1, 5], 3: [5], 4: [6, 7, 7]} or found == {1: [1, 5], 3: [5], 4: [7, 7, 6]}
    assert lexical_search.best_matches(texts.limit(0), items).count() == lexical_search.best_matches(texts, items.limit(0)).count() == 0
