"""Near-duplicate documents by weighted MinHash and exact overlap.

A document is the multiset of its five-word runs. Its signature holds, for each of
``BANDS`` x ``ROWS`` slots, the earliest point of random processes that belong to the runs;
a run that occurs w times owns the first w levels of its process, so two documents agree
in a slot with the probability of their weighted Jaccard similarity. Levels are grouped in
intervals that double in size and are split only while they can still matter, so a run
repeated a million times costs about as much as one repeated twenty times.

Documents that agree in a band are candidates. Candidates connected to each other are
brought together once, and links are made only where the exact similarity reaches the
threshold.

Words are runs of ASCII letters, digits and characters outside ASCII, without case. A text
of one to four words is a single run. Texts without words (or null) are like no other.
Rows that share a ``doc_id`` count as one document; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.components import connected_components
from logsift.llm import words as W
from logsift.llm.tables import arrow_column, expand, marked
from logsift.session import stored

RUN = 5
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
PART = 1 << 16  # runs whose processes are followed at once
BLOCK = 1000  # documents of a large candidate group that are compared with as many others at once

_SKETCH = "struct<n_runs: long, print: struct<a: long, b: long>, bands: array<long>>"


def word_runs(part: W.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every five-word run, grouped by text."""
    words = W.split_words(part, W.LOWER_ALNUM, fold=True)
    at, hashes = W.rolling(words, RUN)
    text = words.text[at]
    firsts = W.per_text(part, words)
    sizes = np.diff(firsts)
    short = np.flatnonzero((sizes > 0) & (sizes < RUN))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(RUN - 1):
            more = sizes[short] > i
            whole[more] = W.mix(whole[more] + words.hash[firsts[short[more]] + i])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    return text, hashes


def counted(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs in order, and how often each occurs."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """Earliest points, one row per text; infinite for texts without runs."""
    best = np.full(texts * slots, np.inf)
    for at in range(0, len(text), PART):
        part = slice(at, at + PART)
        _earliest(text[part], hashes[part], weights[part], best, slots)
    return best.reshape(texts, slots)


def _earliest(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, best: np.ndarray, slots: int) -> None:
    """Lower ``best`` to the first points of some more runs.

    A node is an interval of levels with a time from which its process goes on. Its next
    point falls on a random level and slot; then each half of the interval goes on alone.
    """
    nodes = []
    low, size = 0, 1
    while (inside := np.flatnonzero(weights > low)).size:
        n = len(inside)
        nodes.append((text[inside], W.mix(hashes[inside] + np.uint64(low)), np.full(n, low), np.full(n, size), np.zeros(n), weights[inside]))
        low, size = low + size, max(low + size, 1)
    doc, seed, low, size, time, weight = (np.concatenate(c) for c in zip(*nodes, strict=True))
    latest = best.reshape(-1, slots).max(1)
    while len(doc):
        draw = W.mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / size
        keep = np.flatnonzero(time < latest[doc])
        doc, seed, low, size, time, weight = doc[keep], seed[keep], low[keep], size[keep], time[keep], weight[keep]
        place = W.mix(seed + np.uint64(0xD1B54A32D192ED03))
        level = low + ((place >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)
        own = level < weight
        np.minimum.at(best, doc[own] * slots + (place[own] % np.uint64(slots)).astype(np.int64), time[own])
        active = np.unique(doc)
        latest[active] = best.reshape(-1, slots)[active].max(1)
        seed = W.mix(place)
        wide = np.flatnonzero(size > 1)
        half = np.maximum(size // 2, 1)
        upper = wide[low[wide] + half[wide] < weight[wide]]
        doc, time, weight = (np.concatenate([c, c[upper]]) for c in (doc, time, weight))
        seed = np.concatenate([seed, W.mix(seed[upper] + np.uint64(1))])
        low, size = np.concatenate([low, low[upper] + half[upper]]), np.concatenate([half, half[upper]])


def _sums(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    edges = np.searchsorted(text, np.arange(texts + 1))
    return total[edges[1:]] - total[edges[:-1]]


def _sketch_slice(part: W.Slice) -> list[pa.Array]:
    texts = len(part.offsets) - 1
    text, hashes = word_runs(part)
    sizes = np.bincount(text, minlength=texts)
    prints = [_sums(text, W.mix(hashes ^ np.uint64(salt)), texts).view(np.int64) for salt in (0, 0xA5A5A5A5)]
    points = signatures(*counted(text, hashes), texts).view(np.uint64).reshape(texts, BANDS, ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (texts, BANDS))
    for row in range(ROWS):
        bands = W.mix(bands + points[:, :, row])
    counts = np.where(sizes > 0, BANDS, 0)
    values = pa.array(bands[sizes > 0].ravel().view(np.int64), pa.int64())
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
    return [pa.array(sizes, pa.int64()), pa.StructArray.from_arrays([pa.array(p) for p in prints], ["a", "b"]), lists]


def _sketch(texts: pa.Array) -> pa.Array:
    parts = [_sketch_slice(p) for p in W.slices(texts)] or [_sketch_slice(W.Slice(0, np.zeros(1, np.int64), np.zeros(0, np.uint8)))]
    return pa.StructArray.from_arrays([pa.concat_arrays(c) for c in zip(*parts, strict=True)], ["n_runs", "print", "bands"])


def _group_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for part in W.slices(pa.array(texts, pa.large_string())):
        text, hashes, weights = counted(*word_runs(part))
        yield text + part.first, hashes, weights


def linked(texts: list[str], threshold: float) -> np.ndarray:
    """For each text, the index of the first text it is connected to by similar pairs.

    Goes from text to text and compares each only with those not reached yet, so a group of
    near copies of one text takes a single sweep.
    """
    text, hashes, weights = (np.concatenate(c) for c in zip(*_group_runs(texts), strict=True))
    known, ids = np.unique(hashes, return_inverse=True)
    sizes = np.bincount(text, weights, len(texts))
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    held = np.zeros(len(known))
    root, free = np.arange(len(texts)), np.ones(len(texts), bool)
    rest = text, ids, weights
    for first in range(len(texts)):
        queue = [first] if free[first] else []
        free[first] = False
        while queue and len(rest[0]):
            one = queue.pop()
            own = slice(edges[one], edges[one + 1])
            held[ids[own]] = weights[own]
            common = np.bincount(rest[0], np.minimum(held[rest[1]], rest[2]), len(texts))
            held[ids[own]] = 0
            near = np.flatnonzero(free & (common > 0) & (common >= threshold * (sizes + sizes[one] - common) - 1e-9))
            root[near], free[near] = first, False
            queue += near.tolist()
            left = free[rest[0]]
            rest = tuple(c[left] for c in rest)
    return root


def _verify(threshold: float):
    """Links from each text of a sorted run of groups to the first of its similar ones."""

    def links(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        ids = [r[0] for r in rows]
        root = linked([r[1] for r in rows], threshold)
        pairs = [(ids[i], ids[r]) for i, r in enumerate(root) if i != r]
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("component", "i", "j")), strict=True)
            for key, *row in zip(keys, batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if key != group:
                    if len(rows) > 1:
                        yield links(rows)
                    group, rows = key, []
                rows.append(row)
        if len(rows) > 1:
            yield links(rows)

    return run


def _candidates(kinds: DataFrame) -> DataFrame:
    """``(node, component)``: documents connected through shared bands."""
    bands = kinds.select("first_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(shared, "near-bands")
    likely = marked(bands, "band", shared.select("band")).where("_marked").drop("_marked")
    return connected_components(likely.join(shared, "band").where("first_id != low"), "first_id", "low")


def _blocks(groups: DataFrame) -> DataFrame:
    """Where to compare each candidate: ``(component, i, j)``.

    A group of up to ``BLOCK`` documents is one place. A larger one is cut into blocks, and
    each pair of blocks is a place.
    """
    counts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("own")) | (F.col("blocks") == 1))
    placed = groups.join(counts, "component").withColumn("own", own).withColumn("others", others)
    places = F.transform("others", lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))
    return placed.select(F.col("node").alias("doc_id"), "component", places.alias("places"))


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, component_id, kept)``: each document's class, named by its smallest id."""
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketches = stored(expand(rows, arrow_column(_sketch, _SKETCH, F.col("text"))).drop("text"), "near-sketches")
    kinds = sketches.where("n_runs > 0").groupBy("print").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    kinds = stored(kinds, "near-kinds")
    places = stored(_blocks(_candidates(kinds)), "near-places")
    candidates = marked(rows, "doc_id", places.select("doc_id")).where("_marked").drop("_marked")
    compared = candidates.join(places, "doc_id").withColumn("place", F.explode("places")).select("component", "place.*", "doc_id", "text")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_groups = compared.repartition(tasks, "component", "i", "j").sortWithinPartitions("component", "i", "j", "doc_id")
    classes = connected_components(sorted_groups.mapInArrow(_verify(threshold), "a long, b long"), "a", "b")
    named = kinds.select("print", "first_id").join(classes, F.col("first_id") == F.col("node"), "left")
    named = named.select("print", F.coalesce("component", "first_id").alias("class_id"))
    found = sketches.join(named, "print", "left").groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
