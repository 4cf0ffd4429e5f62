"""The training-data jobs over stored tables.

Each job takes the session and the folder that holds the tables as
``<name>.parquet``, and returns a row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm import (
    language_id, lexical_search, line_dedup, mixing, ngram_join, packing, quality_rules, sharding, toxicity, vector_search, warc, whitening,
)
from castellan.llm.texts import word_count
from castellan.session import job_folder, materialize


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, by a model that never saw the held-out fifth's labels."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~toxicity.held_out("doc_id"))
    chosen = materialize(toxicity.balanced_sample(labels))  # so that only their texts have to be fetched
    model = toxicity.fit(documents.join(chosen, "doc_id"))
    return toxicity.score(documents, model).select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    measured = materialize(quality_rules.measure(documents).drop("text"))
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured))
    return judged.select("doc_id", *quality_rules.BASE, "kept")


def shard_plan(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        table(spark, root, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            sharding.virtual_slot(text).alias("virtual_slot"),
        )
    )
    records = sharding.relieve_slots(records, shards, "doc_id", ["text_crc32", "size"])
    folder = job_folder(spark, "slot-map")
    sharding.store_map(sharding.edited_map(sharding.slot_sizes(records), shards), folder)
    dealt = sharding.deal(records, sharding.stored_map(spark, folder), "doc_id")
    return sharding.number_within_shards(dealt, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix with weighted sources."""
    sizes = materialize(table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.copies_in_mix(sizes, mixing.mixing_plan(sizes, "doc_id"), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


#: What shared_line_removal returns.
SHARED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT doc_id, line, place, keeper IS NOT NULL AND doc_id <> keeper AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses to line dedup, and the SHA-256 of what it keeps."""
    rewritten = line_dedup.drop_shared_lines(table(spark, root, "documents").select("doc_id", "text"))
    return rewritten.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def word_tokenizer() -> str:
    """The word-wise tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), word_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, look all URLs up in the archive's index, and report the records read back."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    folder = job_folder(spark, "web-archive")
    index = warc.write_index(warc.write_archives(warc.with_first_copies(pages), folder), folder)
    records = warc.read_captures(warc.find_captures(pages, index))
    digest = F.when(F.col("payload").isNotNull(), F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", "refers_to", "url",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return vector_search.nearest(table(spark, root, "embeddings"), every=100)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share 85 percent of their four-word runs, directly or through others."""
    return ngram_join.near_duplicates(table(spark, root, "documents"), shingle_words=4, percent=85)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by a model that never saw the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.fit(documents.where("NOT held_out"))
    return language_id.predict(documents.select("doc_id", "held_out", "text"), model).drop("text")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitening.whiten(table(spark, root, "embeddings"))


#: What best_matching_documents returns.
BEST_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents
), counts AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf FROM words GROUP BY ALL
), sizes AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL
), corpus AS (
    SELECT count(*) AS texts, sum(n)::BIGINT AS terms FROM sizes
), weights AS (
    SELECT term, floor(1000 * ln((2 * texts + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, texts
), asked AS (
    SELECT DISTINCT item_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT item_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark)
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * texts) // terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def best_matching_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match every benchmark item best, by weighted words in common."""
    return lexical_search.best_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
