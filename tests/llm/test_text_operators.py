"""Toxicity, quality rules, line dedup and near duplicates, against plain Python on small and odd rows."""

import re
from collections import Counter

import numpy as np
import pytest
from castellan.llm import jobs, line_dedup, ngram_join, quality_rules, toxicity
from pyspark.sql import functions as F

from tests.oracle import assert_same

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts: null, empty, blank, repeated words and lines, symbols, other scripts, very long.
ODD_TEXTS = [None, "", " \n\t ", "a a a a a", "x\nx\nx y", "no break   séparateurs", "# * $ | <b>", "Wort " * 30_000,
             "one two three four one two three", "ÉtÉ Å", "same text here", "same text here"]


def odd_documents(spark, **extra):
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "web", "mine") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


def repeated_words(words):
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    return len({at + i for at, window in enumerate(windows) if counts[window] > 1 for i in range(3)})


def test_quality_statistics(spark, sf0001):
    documents = odd_documents(spark).select("doc_id", "text").union(jobs.table(spark, sf0001, "documents").select("doc_id", "text"))
    for row in quality_rules.measure(documents).collect():
        words = WORD.findall(row["text"] or "")
        lines = [line for line in (row["text"] or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")),
                    len(lines) - len(set(lines)), repeated_words(words))
        assert tuple(row[c] for c in quality_rules.BASE[:5]) == expected, row["doc_id"]
        assert row["base_failed"] == (len(words) < 50 or 100 * expected[4] > 50 * len(words))


def test_quality_verdicts_on_odd_rows(spark):
    measured = quality_rules.measure(odd_documents(spark))
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured))
    assert judged.count() == len(ODD_TEXTS) and judged.where("kept").count() == 0
    empty = measured.limit(0)
    assert quality_rules.judge(empty, quality_rules.thresholds(empty)).count() == 0


def test_quality_rules_drop_only_outliers(spark):
    words = [f"w{i:04}" for i in range(400)]
    clean = [(i, " ".join(words[i : i + 200]), "en", "a") for i in range(150)]
    noisy = [(1000, " ".join(f"{w}###" for w in words), "en", "a")]
    measured = quality_rules.measure(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string"))
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured))
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [1000]


def test_clean_texts_of_small_groups_are_kept(spark):
    def texts(n, lang, source, letters, mark=""):
        # Made-up words of about the given length.
        words = lambda i: (f"{w + 100 * i:0{letters + (w + i) % 3}}{mark}" for w in range(80))
        return [(" ".join(words(i)), lang, source) for i in range(n)]

    clean = (texts(800, "en", "web", 5) + texts(99, "fi", "web", 11) + texts(100, "et", "web", 11) + texts(1, "hu", "web", 12)
             + texts(9, "en", "code", 5, "|") + texts(1, "en", "diary", 5))
    noisy = texts(1, "en", "forum", 5, "###") + texts(1, "et", "forum", 11, "###")
    rows = [(*row, True) for row in clean] + [(*row, False) for row in noisy]
    measured = quality_rules.measure(spark.createDataFrame(rows, "text string, lang string, source string, clean boolean"))
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured))
    assert judged.where("kept != clean").groupBy("lang", "source").count().collect() == []


def test_shared_lines_match_sql(spark, sf001):
    assert_same(jobs.shared_line_removal(spark, sf001), sf001, jobs.SHARED_LINES_SQL)


def test_shared_lines_of_odd_rows(spark):
    line = "  A line that is long enough to be counted as shared \t"
    rows = [(i, f"own {i}\n{line if i % 2 else line.upper()}\nend") for i in range(6)] + [(None, line), (9, None), (10, "")]
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["n_dropped"] for i in range(6)] == [1, 1, 1, 1, 1, 0]
    assert found[0]["text"] == "own 0\nend" and found[None]["text"] == line
    assert (found[9]["text"], found[9]["n_lines"]) == ("", 1) and found[10]["n_lines"] == 1


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = jobs.toxicity_scores(spark, sf001).join(jobs.table(spark, sf001, "labels"), "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.95 and 0 <= right[1] <= right[2] <= 1


def test_toxicity_of_odd_rows(spark):
    documents = odd_documents(spark)
    assert toxicity.fit(documents.withColumn("toxic", F.lit(0))).weights == {}
    model = toxicity.ToxicityModel({" one": 5.0}, -2.0)
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score(documents, model).collect()}
    assert scored == {i: int(i == 8) for i in range(len(ODD_TEXTS))}


def test_toxicity_scores_are_sums_over_ngrams(spark):
    weights = {" ba": 0.7, "bad": 1.1, "ad ": -0.4, "badly": 0.9, "zzz": 0.3}
    texts = ["Bad badly BAD", "", None, "nothing", "z" * 5_000, "sad\tbaddie"]
    model = toxicity.ToxicityModel(weights, -1.0)
    found = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    for row in found:
        if row["doc_id"] != 4:
            words = {f" {word} " for word in (texts[row["doc_id"]] or "").lower().split()}
            margin = sum(weight for gram, weight in weights.items() for word in words if gram in word) - 1
            assert row["score"] == pytest.approx(1 / (1 + np.exp(-margin)))
    assert max(map(len, toxicity.distinct_words("ab" * 100_000))) == toxicity.LONGEST_WORD
    unlabelled = spark.createDataFrame([(1, "x", None)], "doc_id long, text string, toxic int")
    assert toxicity.fit(unlabelled).weights == toxicity.fit(unlabelled.limit(0)).weights == {}


def components_by_hand(texts, words, percent):
    """Union of all pairs that are similar enough."""
    sets = {}
    for name, text in texts.items():
        found = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[name] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    parent = {name: name for name in sets}

    def root(name):
        return name if parent[name] == name else root(parent[name])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {name: (len(sets[name]), root(name)) for name in sets}


@pytest.mark.parametrize("tile_texts", [4_000, 7])
def test_near_duplicates_match_all_pairs(spark, tile_texts):
    base = [f"word{i}" for i in range(60)]
    texts = dict(enumerate(ODD_TEXTS))
    for i in range(40):  # near copies with edits that grow, and others that share a passage only
        texts[100 + i] = " ".join([*base[: 60 - i % 12], *[f"new{i}x{k}" for k in range(i % 12)]])
        texts[200 + i] = " ".join([*base[:25], *[f"own{i}x{k}" for k in range(35)]])
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = ngram_join.near_duplicates(documents, shingle_words=4, percent=85, tile_texts=tile_texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == components_by_hand(texts, 4, 85)
    assert ngram_join.near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [300, 1000, 1030, 5000])
def test_wide_bitmaps_pass_similar_sets_only(size):
    """Of sets that share 80 percent, almost no pair is proposed at a limit of 85; of those that share 86, all are."""
    draw = np.random.default_rng(size)
    fresh = lambda n: draw.integers(-(2**62), 2**62, n)

    def proposed(percent):
        common = 2 * percent * size // (100 + percent)  # shared by each two sets of this size
        shared = fresh(common)
        sets = [np.sort(np.append(shared, fresh(size - common))) for _ in range(40)]
        return ngram_join.possible_pairs(np.full(40, size), [ngram_join.bitmap(s, 8) for s in sets], 85).sum() - 40

    assert proposed(80) <= 40 * 39 // 100 and proposed(86) == 40 * 39


def test_near_copies_are_hashed_once_for_all_bitmaps(spark, monkeypatch):
    # Made-up texts: pairs of near copies whose first words differ.
    tail = " ".join(f"word{i}" for i in range(60))
    rows = [(2 * i + j, f"start{i} version{j} {tail} topic{i} " + " ".join(f"t{i}x{k}" for k in range(60))) for i in range(4) for j in range(2)]
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(ngram_join, "TURNS", ngram_join.TURNS[-1:])  # the turn with wide bitmaps

    def read(text):
        reads.add(1)
        return text

    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.udf(read, "string")("text"))
    found = {row.doc_id: row.component_id for row in ngram_join.near_duplicates(documents).collect()}
    assert found == {i: i // 2 * 2 for i in range(8)}
    assert reads.value == 2 * len(rows)  # for all bitmaps, then for the exact sets
