"""From raw documents to packed training sequences, in five steps.

Low-quality documents go first, then lines that many documents share, then near
copies; what is left is mixed to the sources' target weights and packed into
sequences. ``STAGES`` holds the steps in order; each takes the session, the
documents and the folder of the tables, and all but the last return documents with
their columns. ``run`` stores each step's result before the next one reads it.

Rows that repeat a document id stay or go together. Documents without an id keep their
lines and count as no copies. An empty table passes through every step.
"""

from __future__ import annotations

from castellan.llm import line_dedup, mixing, ngram_join, packing, quality_rules
from castellan.llm.jobs import table, word_tokenizer
from castellan.llm.texts import packed, word_count
from castellan.session import materialize, temporary_stages
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    measured = materialize(quality_rules.measure(docs.select(packed(docs).alias("document")), "document.text"))
    limits = quality_rules.thresholds(measured, "document.lang", "document.source")
    return quality_rules.judge(measured, limits, "document.lang", "document.source").where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that five or more documents share to one of them."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    rewritten = line_dedup.drop_shared_lines(docs.select("doc_id", "text", others.alias("others")))
    whole = rewritten.select("doc_id", "text", "others.*").withColumn("n_chars", F.char_length("text").cast("long"))
    return whole.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their five-word runs, keep the one with the smallest id."""
    groups = ngram_join.near_duplicates(docs, shingle_words=5, percent=80)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    whole = docs.select(packed(docs).alias("document"))
    mixed = mixing.copies_in_mix(whole, mixing.mixing_plan(sizes, "doc_id"), "document.doc_id", "document.source")
    return mixing.repeat_rows(mixed).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048: a row per piece."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()).drop("tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents table and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_stages(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir))
    return docs
