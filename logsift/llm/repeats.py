"""Removal of long passages that occur more than once, by an index of sampled suffixes.

A passage is repeated if the same ``SPAN`` bytes also start anywhere else. Sorting every
suffix of a corpus is out of reach, so each string of ``SPAN`` bytes names one suffix that
stands for it: the one within it whose first ``PREFIX`` bytes hash lowest. Equal strings
name equal suffixes, about one position in a hundred is named, and neighbouring strings
mostly name the same.

The suffixes are kept in a family of sorted arrays. A new batch gets an array of its own and
is merged with the existing ones to see which suffixes occur elsewhere; before the next
batch, arrays of equal size are merged into one of twice the size, so a corpus that grows by
many batches rewrites each suffix only a logarithmic number of times.

Suffixes that occur elsewhere are then settled exactly. Where all the strings that name a
suffix are the same as in another place, the whole stretch is repeated. Stretches that
differ somewhere are brought together by suffix and compared string by string; those of a
very common suffix are not brought together, but their strings are counted by hash.

Texts are UTF-8 bytes and null is empty, so what is left of a text may begin or end inside a
character. Strings never cross texts. A repeated row is
one more text, so both lose what they share. Equal strings are told by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm import words as W
from logsift.llm.tables import arrow_column
from logsift.session import stored

SPAN = 400
PREFIX = 100
TOGETHER = 20_000  # stretches compared in one place; of a commoner suffix, strings are counted instead


def stretches(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings that name the same suffix: (suffix hash, run hash, first start, strings)."""
    choices = SPAN - PREFIX + 1
    step = W.CHUNK - SPAN
    for base in range(0, max(len(data) - SPAN + 1, 0), step):
        part = data[base : base + step + SPAN - 1]
        held, count = W.Stretches(part), len(part) - SPAN + 1
        places = np.arange(len(part) - PREFIX + 1)
        suffix = held.hash(places, places + PREFIX)
        # The lowest hash of each window, the first of equals: positions fill the low bits.
        order = suffix >> np.uint64(24) << np.uint64(24) | np.arange(len(suffix), dtype=np.uint64)
        rows = np.concatenate([order, np.full(-len(order) % choices, -1, np.int64).view(np.uint64)]).reshape(-1, choices)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        named = (np.minimum(behind[:count], ahead[choices - 1 : choices - 1 + count]) & np.uint64(0xFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]]))
        strings = np.diff(np.append(start, count))
        at = named[start]
        body = held.hash(start, start + strings + SPAN - 1, at - start)
        yield suffix[at], body, start + base, strings


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("row").to_numpy()
        found = []
        for part in W.slices(batch.column("text")):
            for k in range(len(part.offsets) - 1):
                for columns in stretches(part.data[part.offsets[k] : part.offsets[k + 1]]):
                    found.append((np.full(len(columns[0]), ids[part.first + k]), *columns))
        if found:
            row, suffix, body, start, strings = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [pa.array(row), pa.array(suffix.view(np.int64)), pa.array(body.view(np.int64)), pa.array(start, pa.int32()), pa.array(strings, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "suffix", "body", "start", "strings"])


class SuffixArrays:
    """Sorted arrays of suffixes that double in size."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def _array(self, suffixes: DataFrame) -> DataFrame:
        return stored(suffixes.groupBy("suffix").agg(F.sum("places").alias("places")).sortWithinPartitions("suffix"), "suffix-array")

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch; returns its suffixes that occur twice or more, and those of old ones it repeats."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._array(a.union(b))))
        new = self._array(suffixes.select("suffix", F.lit(1).cast("long").alias("places")))
        scan = new.withColumn("new", F.lit(True))
        for _, level in self.levels:
            scan = scan.union(level.withColumn("new", F.lit(False)))
        self.levels.append((1, new))
        return scan.groupBy("suffix").agg(F.sum("places").alias("places"), F.max("new").alias("new")).where("new and places > 1").select("suffix")


def _pack(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def packed(text: Column) -> Column:
    """Text in a compact form for shuffles."""
    return arrow_column(_pack, "binary", text)


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data) if data else b""


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch that is to be compared."""
    for batch in batches:
        rows = []
        for row, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "packed", "wanted")), strict=True):
            text = _unpack(data)
            for w in wanted:
                piece = text[w["start"] : w["start"] + w["strings"] + SPAN - 1]
                rows.append((w["suffix"], row, w["start"], w["single"], piece))
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("suffix", "row", "start", "single", "piece"), map(list, zip(*rows, strict=True)), strict=True)),
                                             pa.schema([("suffix", pa.int64()), ("row", pa.int64()), ("start", pa.int32()), ("single", pa.bool_()), ("piece", pa.binary())]))


def _strings(piece: bytes, suffix: int) -> np.ndarray:
    """The hash of every string of a stretch."""
    data = np.frombuffer(piece, np.uint8)
    places = np.arange(len(data) - SPAN + 1)
    return W.Stretches(data).hash(places, places + SPAN, np.int64(suffix))


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of each stretch."""
    for batch in _cut_out(batches):
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            suffix, row, start, single, piece = (part.column(c).to_pylist() for c in ("suffix", "row", "start", "single", "piece"))
            hashes = [_strings(p, s) for p, s in zip(piece, suffix, strict=True)]
            counts = [len(h) for h in hashes]
            place = np.concatenate([np.arange(a, a + n) for a, n in zip(start, counts, strict=True)])
            columns = [pa.array(np.repeat(np.array(suffix, np.int64), counts)), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.repeat(np.array(row, np.int64), counts))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place, pa.int32()), pa.array(np.repeat(single, counts))], ["suffix", "string", "row", "start", "single"])


def _common(rows: list[tuple]) -> pa.RecordBatch:
    """Runs of strings that occur in two or more of the stretches, for single stretches."""
    hashes, owner, place = [], [], []
    for k, (suffix, _, start, _, piece) in enumerate(rows):
        h = _strings(piece, suffix)
        hashes.append(h)
        owner.append(np.full(len(h), k))
        place.append(np.arange(len(h)) + start)
    h, owner, place = np.concatenate(hashes), np.concatenate(owner), np.concatenate(place)
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    shared = np.zeros(len(h), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    shared &= np.array([r[3] for r in rows])[owner]
    owner, place = owner[shared], place[shared]
    first = np.ones(len(place), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(place)) - 1
    ids = np.array([r[1] for r in rows], np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[owner[at]]), pa.array(place[at], pa.int32()), pa.array(place[last] + SPAN, pa.int32())] if len(at) else [pa.array([], k) for k in (pa.int64(), pa.int32(), pa.int32())],
        ["row", "start", "stop"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches that share a suffix; they come sorted by suffix."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("suffix", "row", "start", "single", "piece")), strict=True):
            if len(rows) >= 2000 and row[0] != rows[-1][0]:
                yield _common(rows)
                rows = []
            rows.append(row)
    if rows:
        yield _common(rows)


def _remove(packed_texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for data, found in zip(packed_texts.to_pylist(), spans.to_pylist(), strict=True):
        text, merged = _unpack(data), []
        for span in sorted((s["start"], s["stop"]) for s in found or []):
            if merged and span[0] <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], span[1])
            else:
                merged.append(span)
        edges = [0, *(e for span in merged for e in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        out.append({"n_bytes": len(text), "removed": [{"start": a, "stop": b} for a, b in merged], "kept": kept})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())]))


def repeated_spans(rows: DataFrame, batches: int = 3) -> DataFrame:
    """``(row, start, stop)`` in bytes for a table of ``row`` and ``text``; spans may overlap."""
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    long_rows = rows.where(F.octet_length("text") >= SPAN)
    found = stored(long_rows.mapInArrow(_list_stretches, "row long, suffix long, body long, start int, strings int"), "suffix-stretches")
    arrays, shared = SuffixArrays(), None
    for n in range(batches):
        hits = stored(arrays.add(found.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == n)), "suffix-hits")
        shared = hits if shared is None else shared.union(hits)
    # Stored first, so that Spark can split the join where one suffix is very common.
    members = stored(found.join(stored(shared.distinct(), "suffix-shared"), "suffix"), "suffix-members")

    first = F.min(F.struct("row", "start", "strings")).alias("first")
    bodies = stored(members.groupBy("suffix", "body").agg(F.count(F.lit(1)).alias("places"), first), "suffix-bodies")
    whole = members.join(bodies.where("places > 1").select("suffix", "body"), ["suffix", "body"])
    whole = whole.select("row", "start", (F.col("start") + F.col("strings") + SPAN - 1).alias("stop"))

    rivals = bodies.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.min("places").alias("least")).where("n > 1 and least = 1")
    rivals = rivals.select("suffix", (F.col("n") > TOGETHER).alias("common"))
    wanted = bodies.join(rivals, "suffix").select("first.*", "suffix", "common", (F.col("places") == 1).alias("single"))
    wanted = stored(wanted.groupBy("row", "common").agg(F.collect_list(F.struct("suffix", "start", "strings", "single")).alias("wanted")), "suffix-wanted")
    texts = long_rows.select("row", packed(F.col("text")).alias("packed"))
    pieces = texts.join(wanted.where("not common"), "row").mapInArrow(_cut_out, "suffix long, row long, start int, single boolean, piece binary")
    partly = pieces.repartition(tasks, "suffix").sortWithinPartitions("suffix").mapInArrow(_compare, "row long, start int, stop int")
    spans = whole.union(partly)
    if wanted.where("common").isEmpty():
        return spans
    # Stored, so that Spark can split the join where one string is very common.
    strings = texts.join(wanted.where("common"), "row").mapInArrow(_list_strings, "suffix long, string long, row long, start int, single boolean")
    strings = stored(strings, "suffix-strings")
    again = stored(strings.groupBy("suffix", "string").agg(F.count(F.lit(1)).alias("places")).where("places > 1").drop("places"), "suffix-again")
    return spans.union(strings.where("single").join(again, ["suffix", "string"]).select("row", "start", (F.col("start") + SPAN).alias("stop")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, the ``removed`` spans and the bytes ``kept``."""
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = rows.select("doc_id", "row", packed(F.col("text")).alias("packed")).join(stored(spans, "suffix-spans"), "row", "left")
    kind = "struct<n_bytes: long, removed: array<struct<start: int, stop: int>>, kept: binary>"
    rest = F.arrow_udf(_remove, kind).asNondeterministic()
    return texts.select("doc_id", rest("packed", "spans").alias("rest")).select("doc_id", "rest.*")
