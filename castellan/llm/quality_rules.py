"""Filtering texts by quality rules whose thresholds follow the data.

Two rules are fixed: a text needs a least number of words, and at most half of
them may lie in repeated three-word windows. The other rules compare a text with
those of the same language and source that passed the fixed ones: its share of
symbols, repeated lines and repeated words and its mean word length must not
lie far outside the middle half of the group's values.

The quartiles come from quantile sketches, one per rule, language and source. A
group of few texts says little about what is usual there, so a few texts typical
of its language join it, and texts typical of the whole table join each language.
They hardly move a large group's limits. In a small one they keep an outlier from
setting its own limits, while a few clean texts that are alike in being unusual
still stretch the limits to themselves. Word length is a trait of the language, so
no language's limits take in the word lengths of others. All limits are wider the
fewer texts they rest on. A lone text can't show whether its source is unusual or
the text is bad: it is judged by its language.

Defined results for odd input: a null or empty text has no words and fails;
null languages and sources are groups of their own; repeated rows get equal
verdicts; an empty table gives an empty result; other columns are passed
through, and columns named like an output column are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from castellan.llm.texts import SPACE, bind, packed, with_results
from castellan.session import materialize

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
#: Rule: how far beyond a quartile a value may lie at least, whatever the group's spread.
SLACK = {"symbols_per_word": 0.1, "dup_line_share": 0.4, "repeat_share": 0.35, "word_length": 1.0}


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Windows are compared by 64-bit hashes.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

        def starts(sorted_windows: Column) -> Column:
            same = lambda window, at: F.get(sorted_windows, at)["window"] == window["window"]
            twice = F.filter(
                sorted_windows,
                lambda window, at: F.coalesce(same(window, at - 1), F.lit(False))
                | F.coalesce(same(window, at + 1), F.lit(False)),
            )
            return F.array_sort(F.transform(twice, lambda window: window["at"]))

        def total(places: Column) -> Column:
            reach = F.transform(places, lambda start, at: F.least(F.lit(3), F.get(places, at + 1) - start))
            return F.aggregate(reach, F.lit(0), lambda all_words, more: all_words + more)

        return bind(bind(placed, starts), total)

    def count(every: Column) -> Column:
        windows = F.transform(
            F.slice(every, 1, F.greatest(F.size(every) - 2, F.lit(0))),
            lambda word, at: F.xxhash64(word, F.get(every, at + 1), F.get(every, at + 2)),
        )
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return bind(words, count)


def measure(documents: DataFrame, text: str = "text", min_words: int = 50) -> DataFrame:
    """Add the columns of ``BASE`` and ``n_lines`` (lines with a word)."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    of_lines = bind(lines, lambda all_lines: F.struct(F.size(all_lines).alias("n"), F.size(F.array_distinct(all_lines)).alias("distinct")))
    of_words = bind(words, lambda all_words: F.struct(F.size(all_words).alias("n"), repeated_window_words(all_words).alias("repeated")))
    counted = documents.select(
        packed(documents).alias("row"),
        of_words.alias("words"),
        of_lines.alias("lines"),
        (F.char_length(value) - F.regexp_count(value, F.lit(f"[{SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    measured = counted.select(
        "row", "word_chars", "n_symbols",
        F.col("words.n").cast("long").alias("n_words"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_results(measured.withColumn("base_failed", failed), "row", [*BASE, "n_lines"])


def rule_values() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source", typical_texts: int = 4) -> DataFrame:
    """Per language and source, the quartiles of each rule, ``<rule>_quartiles``, and how many ``texts`` they rest on.

    ``typical_texts`` texts that stand for the wider group count among each group's own.
    """
    sketches = materialize(
        measured.groupBy(F.col(lang).alias("of_lang"), F.col(source).alias("of_source")).agg(
            *[
                F.kll_sketch_agg_double(F.when(~F.col("base_failed"), value.cast("double"))).alias(rule)
                for rule, value in rule_values().items()
            ]
        )
    )

    def quantiles(rule: str, shares: list[float]) -> Column:
        some = F.kll_sketch_get_n_double(rule) > 0
        return F.when(some, F.kll_sketch_get_quantile_double(F.col(rule), F.array(*[F.lit(share) for share in shares])))

    def merged(groups: GroupedData) -> DataFrame:
        return groups.agg(*[F.kll_merge_agg_double(rule).alias(rule) for rule in SLACK])

    def typical(groups: DataFrame, *keys: str) -> DataFrame:
        """Sketches of evenly spaced quantiles: ``typical_<rule>``."""
        shares = [(i + 0.5) / typical_texts for i in range(typical_texts)]
        spaced = groups.select(*keys, *[quantiles(rule, shares).alias(rule) for rule in SLACK])
        texts = spaced.select(*keys, F.explode_outer(F.arrays_zip(*SLACK)).alias("text"))
        return texts.groupBy(*keys).agg(*[F.kll_sketch_agg_double(f"text.{rule}").alias(f"typical_{rule}") for rule in SLACK])

    overall = typical(merged(sketches.groupBy())).first()  # one row of sketches of a few values
    languages = merged(sketches.groupBy(F.col("of_lang").alias("wider_lang"))).select(
        "wider_lang", "word_length",
        *[F.kll_sketch_merge_double(rule, F.lit(overall[f"typical_{rule}"])).alias(rule) for rule in SLACK if rule != "word_length"],
    )
    joined = sketches.join(typical(languages, "wider_lang"), F.col("of_lang").eqNullSafe(F.col("wider_lang")))
    complete = joined.select(
        "of_lang", "of_source", *[F.kll_sketch_merge_double(rule, f"typical_{rule}").alias(rule) for rule in SLACK]
    )
    return materialize(
        complete.select(
            "of_lang", "of_source", F.kll_sketch_get_n_double("word_length").alias("texts"),
            *[quantiles(rule, [0.25, 0.75]).alias(f"{rule}_quartiles") for rule in SLACK],
        )
    )


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source", spreads: float = 3.0) -> DataFrame:
    """Add ``kept``: whether a text passes the fixed rules and lies within its group's thresholds."""
    rows = measured.select(packed(measured).alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"), *BASE, "n_lines")
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))

    def within(rule: str, value: Column) -> Column:
        low, high = F.get(f"{rule}_quartiles", F.lit(0)), F.get(f"{rule}_quartiles", F.lit(1))
        unsure = 1 / F.sqrt("texts")  # a quartile's standard error, in spreads
        room = F.greatest(spreads * (high - low), F.lit(SLACK[rule])) * (1 + unsure)
        return F.coalesce(value.between(low - room, high + room), F.lit(True))

    passed = reduce(lambda a, b: a & b, (within(rule, value) for rule, value in rule_values().items()))
    return with_results(joined.withColumn("kept", ~F.col("base_failed") & passed), "row", ["kept"])
