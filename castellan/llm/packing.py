"""Packing documents into token sequences of a fixed capacity, with proof of how good it is.

Documents are turned into token ids; only those longer than a sequence are cut.
Pieces are dealt to groups that one task can hold, and each group is packed by
best-fit decreasing. Dual-feasible functions give a lower bound on the sequences
that any packing of a group needs. A group that meets its bound is settled,
except for its emptiest sequence; a group with a gap gives up every sequence that
has room left. Given-up sequences are dealt anew to fewer groups, so documents
change places between groups, and packed again; a group keeps its former
sequences unless the new packing needs fewer. This goes on until one group is left
or a turn neither saves a sequence nor settles a piece.

Defined results for odd input: a null or empty text is only its end mark; repeated
rows are packed as often as they occur; an empty table gives an empty result;
other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import count
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castellan.session import materialize

#: Words whose tokens a task remembers; beyond it, the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
ID_BYTES = 4


class WordTokens(dict):
    """Each word's token ids as little-endian 32-bit numbers, worked out when first asked for."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1:] in (b",", b".") and word[-2:-1].isalpha():  # a letter and a mark never share a token
            tokens = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            tokens = np.array(ids, "<u4").tobytes()
        self[word] = tokens
        return tokens


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The words that this worker process remembers from task to task."""
    return WordTokens(tokenizer_json)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Each document's tokens, cut only where longer than ``capacity``: key, piece, start, length, tokens.

    The tokenizer must treat words apart (white space between them has no tokens of its own).
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(shared.value)
        end, step = np.array([end_id], "<u4").tobytes(), capacity * ID_BYTES
        for batch in batches:
            pieces = []
            for name, value in zip(batch["key"], batch["text"]):
                tokens = b"".join(map(words.__getitem__, (value or "").encode().split())) + end
                for piece, at in enumerate(range(0, len(tokens), step)):
                    part = tokens[at : at + step]
                    pieces.append((name, piece, at // ID_BYTES, len(part) // ID_BYTES, part))
            yield pd.DataFrame(pieces, columns=[key, "piece", "start", "length", "tokens"])

    id_type = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        tokenize, f"`{key}` {id_type}, piece int, start long, length long, tokens binary"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there: the longest first, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room, used = used, capacity, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of the lengths can undercut, by dual-feasible functions.

    Such a function maps lengths so that whatever fits in a bin sums to at most 1.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(float)
    size = np.arange(capacity + 1)
    bound = float(counts @ size) / capacity
    for small in range(1, capacity // 2 + 1):  # leave out small ones, count those that then stand alone as 1
        if counts[small]:
            mapped = np.where(size > capacity - small, 1.0, np.where(size >= small, size / capacity, 0.0))
            bound = max(bound, float(counts @ mapped))
    for parts in range(1, 21):  # round to whole parts of a bin
        whole = size * (parts + 1) % capacity == 0
        mapped = np.where(whole, size / capacity, size * (parts + 1) // capacity / parts)
        bound = max(bound, float(counts @ mapped))
    return ceil(bound - 1e-6)


def repack(group: pd.DataFrame, capacity: int, first_id: int) -> pd.DataFrame:
    """Pack a group's pieces anew, unless their present sequences are as few; mark what it gives up."""
    bins, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
    if group["sequence_id"].isna().any() or bins.max() + 1 < group["sequence_id"].nunique():
        group = group.assign(sequence_id=first_id + bins, offset=offsets)
    fill = group.groupby("sequence_id")["length"].transform("sum")
    gap = group["sequence_id"].nunique() - fewest_bins(group["length"].to_numpy(), capacity)
    emptiest = group["sequence_id"] == group["sequence_id"][fill.idxmin()]
    return group.assign(given_up=(fill < capacity) if gap > 0 else emptiest)


def repacking(capacity: int, turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """``repack`` for a group of one turn, with sequence ids that no other group uses."""

    def pack_group(name: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return repack(group.drop(columns="group"), capacity, (turn << 48) + (int(name[0]) << 24))

    return pack_group


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (tokens before the piece in its sequence) to pieces with a ``length``."""
    placed = materialize(pieces.withColumn("row_id", F.monotonically_increasing_id()))
    full = F.col("length") >= capacity
    settled = [placed.where(full).select("row_id", (-1 - F.col("row_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting = placed.where(~full).select(
        "row_id", "length", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    schema = "row_id long, length long, sequence_id long, offset long, given_up boolean"
    pieces, sequences = waiting.count(), None
    for turn in count():
        groups = max(1, ceil(pieces / group_size))

        # Whole sequences move together, so that a group can tell whether it needs fewer.
        together = F.coalesce("sequence_id", "row_id")
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64(together, F.lit(turn)), groups))
        packed_groups = materialize(dealt.groupBy("group").applyInPandas(repacking(capacity, turn), schema))
        first = F.col("offset") == 0  # one piece of each sequence
        after = packed_groups.agg(
            F.count_if(first).alias("sequences"),
            F.count_if("given_up").alias("pieces_left"),
            F.count_if(first & F.col("given_up")).alias("sequences_left"),
        ).first()
        last = groups == 1 or (after["sequences"], after["pieces_left"]) == (sequences, pieces)
        done = packed_groups if last else packed_groups.where(~F.col("given_up"))
        settled.append(done.select("row_id", "sequence_id", "offset"))
        if last:
            break
        waiting = packed_groups.where("given_up").drop("given_up")
        pieces, sequences = after["pieces_left"], after["sequences_left"]
    return placed.join(reduce(DataFrame.unionByName, settled), "row_id").drop("row_id")
