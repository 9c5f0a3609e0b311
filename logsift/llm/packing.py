"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents of equal length are interchangeable, so the best-fit rounds run on lengths and
their counts: at most ``capacity`` of them, however many documents there are. In a round,
all documents of the longest unplaced length take the tightest gap that holds them, the
n-th document the n-th such gap; gaps shrink, and the next round starts. Spark counts and
numbers the documents, and each reads its place from the small table of rounds.

Null text counts as empty: one end-of-text token. Repeated rows are packed each.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import arrow_column
from logsift.session import stored

CAPACITY = 1024
END = 2

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

PIECES = "array<struct<piece: int, start: long, length: long, ids: binary>>"


@lru_cache(maxsize=1)
def encoder(ranks: str) -> tiktoken.Encoding:
    """The encoder of a file of base64 tokens and ranks."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def tokenize(documents: DataFrame, ranks: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``text`` by pieces: ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).

    ``ranks`` is a vocabulary file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def encode(texts: pa.Array) -> pa.Array:
        encode_text = encoder(ranks).encode_to_numpy
        rows, counts = [], [0]
        for text in texts.to_pylist():
            ids = np.append(encode_text(text or "", allowed_special="all"), END).astype("<u4")
            pieces = cut(len(ids), capacity)
            rows += [(n, at, size, ids[at : at + size].tobytes()) for n, (at, size) in enumerate(pieces)]
            counts.append(len(rows))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        values = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)

    pieces = documents.withColumn("_pieces", arrow_column(encode, PIECES, F.col("text"))).drop("text", "piece", "start", "length", "ids")
    return pieces.withColumn("_piece", F.explode("_pieces")).select("*", "_piece.*").drop("_pieces", "_piece")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, as runs ``(length, first_rank, n, first_sequence, offset)``.

    The piece of rank ``first_rank + i`` among those of its length goes to sequence
    ``first_sequence + i``, for ``i < n``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of sequences (first, n)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity + 1) if gaps.get(g)), None)
            if gap is None:
                gap, n = capacity, -(-left // (capacity // length))
                gaps[gap].append((opened, n))
                opened += n
            first, n = gaps[gap].pop()
            take = min(n, left)
            if take < n:
                gaps[gap].append((first + take, n - take))
            placed.append((length, rank, take, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, take))
            rank, left = rank + take, left - take
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Token ids are written once and never shuffled: each task writes its pieces sorted by length,
    so a piece's number tells its rank among those of its task and length.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(*columns).sortWithinPartitions("length").withColumn("_number", F.monotonically_increasing_id())
    numbered = stored(numbered, "packing-pieces").withColumn("_task", F.shiftright("_number", 33))
    groups = numbered.groupBy("length", "_task").agg(F.min("_number").alias("_start"), F.count(F.lit(1)).alias("count"))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("_task")) - F.col("count")
    bases = groups.select("length", "_task", (earlier - F.col("_start")).alias("_base"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit(counts, capacity), "length long, _first long, _n long, _sequence long, offset long")
    ranked = numbered.join(F.broadcast(bases), ["length", "_task"]).withColumn("_rank", F.col("_base") + F.col("_number"))
    inside = (ranked.length == runs.length) & (ranked["_rank"] >= runs["_first"]) & (ranked["_rank"] < runs["_first"] + runs["_n"])
    return ranked.join(F.broadcast(runs), inside).select(  # a few runs for each length
        *(ranked[c] for c in columns), (runs["_sequence"] + ranked["_rank"] - runs["_first"]).alias("sequence_id"), runs["offset"]
    )
