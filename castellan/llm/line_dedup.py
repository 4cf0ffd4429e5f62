"""Removing lines that many documents share.

Lines are compared by a key: without white space at the ends, and with A-Z in
lower case. Long enough keys are hashed to 128 bits and the distinct documents
per hash counted. Of a line found in too many documents, only the document with
the largest id keeps its copies; the remaining lines of every document are put
together again in their order.

Defined results for odd input: a null or empty text is one empty line, and its
result is the empty text; rows with the same id count as one document; rows
without an id count for nothing and keep all lines; an empty table stays empty;
other columns are passed through, and columns named like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.llm.texts import packed, with_results
from castellan.session import materialize

#: White space that doesn't count at the ends of a line.
ENDS = " \t\n\x0b\x0c\r"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def line_hash(line: str, min_chars: int) -> bytes | None:
    """The hash of a line's key, or nothing for a key of fewer than ``min_chars`` characters."""
    line = line.strip(ENDS)
    if len(line) < min_chars:
        return None
    key = line.lower() if line.isascii() else line.translate(LOWER)
    return blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def drop_shared_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Documents without shared lines: ``text`` replaced, n_lines (before) and n_dropped added."""

    @F.pandas_udf("array<binary>")
    def line_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([list({line_hash(x, min_chars) for x in (value or "").split("\n")} - {None}) for value in batch])

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, dropped in batches:
            results = []
            for value, hashes in zip(texts, dropped):
                lines = (value or "").split("\n")
                shared = set(hashes) if hashes is not None else ()
                kept = [x for x in lines if line_hash(x, min_chars) not in shared] if shared else lines
                results.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(results, columns=["text", "n_lines", "n_dropped"])

    held = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.explode(line_hashes(F.col(text))).alias("line"))
    held = materialize(held)
    shared = materialize(
        held.groupBy("line")
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("line", "keeper")
    )
    dropped = held.join(shared, "line").where("id != keeper").groupBy("id").agg(F.collect_set("line").alias("dropped"))
    rows = documents.select(packed(documents).alias("row"), F.col(key).alias("of")).join(dropped, F.col("of") == F.col("id"), "left")
    rewritten = rows.withColumn("result", without_lines(F.col("row").getField(text), "dropped"))
    return with_results(
        rewritten.select("row", F.col("result.text").alias(text), "result.n_lines", "result.n_dropped"),
        "row", [text, "n_lines", "n_dropped"],
    )
