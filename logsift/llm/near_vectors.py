"""Near-duplicate vectors: an exact cosine join by subspace pigeonhole.

Unit vectors with a cosine of at least ``t`` lie within a squared distance of 2 - 2t. All
vectors are rotated alike and cut into ``BLOCKS`` parts; each part gets a share of that
distance in proportion to its dimensions, and a close pair must keep within the share in
at least one part. So each part is joined by range on its own: its space is cut into cells
by the signs of some coordinates, a vector lives in one cell and visits those it is close
enough to, and cells are compared inside. Every pair found is verified in double precision
and counted in the first part that it keeps the share in, so nothing is counted twice.

Equal vectors are joined as one. No pair is ever written: a cell returns, for each vector,
its number of links and one vector that it is connected to.

Vectors that are null, empty or zero or have null or non-finite components link with
nothing, nor do vectors of different length. Rows without ``vec_id`` are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.components import connected_components
from logsift.session import stored

BLOCKS = 4
LIVING = 4000  # vectors that should live in a cell, on average
CHUNK = 8000  # a fuller cell is cut into chunks of about this many
ROWS = 512  # vectors compared with a batch at once
SLACK = 1e-4  # covers single precision in the first comparison

PLACED = "size int, block int, cell int, home boolean, id long, copies long, vector binary"


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def parts(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _budgets(size: int, cosine: float) -> list[float]:
    return [(2 - 2 * cosine) * (p.stop - p.start) / size + 1e-12 for p in parts(size)]


def _place(cosine: float, bits: int, visits: bool) -> Callable:
    """Emit each vector once for its own cell in every part, and for the cells it visits.

    Of two cells the vector of the lower one visits the higher.
    """

    def cells(rotated: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for block, (part, budget) in enumerate(zip(parts(rotated.shape[1]), _budgets(rotated.shape[1], cosine), strict=True)):
            used = rotated[:, part][:, :bits]
            powers = 1 << np.arange(used.shape[1])
            home = (used >= 0) @ powers
            yield block, np.arange(len(used)), home, np.ones(len(used), bool)
            if visits:
                flips = np.arange(1, 1 << used.shape[1])
                far = used**2 @ ((flips[:, None] & powers) > 0).T
                row, flip = np.nonzero(far <= budget)
                there = home[row] ^ flips[flip]
                up = there > home[row]
                yield block, row[up], there[up], np.zeros(up.sum(), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                ids, copies = (batch.column(c).to_numpy() for c in ("id", "copies"))
                lists = batch.column("embedding")
                sizes, flat, at = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), 0
                starts = np.concatenate([[0], np.cumsum(sizes)])
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    vectors = flat[starts[rows][:, None] + np.arange(size)]
                    data = np.array([v.tobytes() for v in vectors] if visits else [b""] * len(rows), object)
                    for block, row, cell, home in cells(unit(vectors) @ rotation(int(size))):
                        n = len(row)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, size), pa.int32()), pa.array(np.full(n, block), pa.int32()), pa.array(cell, pa.int32()), pa.array(home),
                             pa.array(ids[rows][row]), pa.array(copies[rows][row]), pa.array(data[row], pa.binary())],
                            ["size", "block", "cell", "home", "id", "copies", "vector"],
                        )

    return run


class _Vectors:
    """Vectors of one cell with what they have been linked to."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, block: int):
        self.ids, self.copies, self.unit = ids, copies, unit(vectors)
        self.rotated = self.unit @ rotation(vectors.shape[1])
        self.part = self.rotated[:, parts(vectors.shape[1])[block]].astype(np.float32)
        self.links = np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))  # among the cell's own vectors


def _pairs(a: _Vectors, b: _Vectors, block: int, cosine: float, budgets: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs (index in a, index in b) that belong to this part; within a, each once."""
    spans = parts(a.unit.shape[1])
    squares_b = (b.part**2).sum(1)
    for at in range(0, len(a.ids), ROWS):
        rows = a.part[at : at + ROWS]
        near = (rows**2).sum(1)[:, None] + squares_b - 2 * (rows @ b.part.T) <= budgets[block] + SLACK
        i_all, j_all = np.nonzero(near)
        i_all += at
        if a is b:
            i_all, j_all = i_all[i_all < j_all], j_all[i_all < j_all]
        for k in range(0, len(i_all), 1 << 16):
            i, j = i_all[k : k + (1 << 16)], j_all[k : k + (1 << 16)]
            close = np.einsum("ij,ij->i", a.unit[i], b.unit[j]) >= cosine
            i, j = i[close], j[close]
            gaps = (a.rotated[i] - b.rotated[j]) ** 2
            kept = [gaps[:, s].sum(1) <= limit for s, limit in zip(spans, budgets, strict=True)]
            first = kept[block] & ~np.logical_or.reduce(kept[:block] or [np.zeros(len(i), bool)])
            yield i[first], j[first]


def _join(a: _Vectors, b: _Vectors, block: int, cosine: float, budgets: list[float]) -> np.ndarray:
    """Count links between a and b and merge a's groups; returns b's roots in a, or -1."""
    reached = np.full(len(b.ids), len(a.ids))
    for i, j in _pairs(a, b, block, cosine, budgets):
        np.add.at(a.links, i, b.copies[j])
        np.add.at(b.links, j, a.copies[i])
        while len(i):
            target = a.root if a is b else reached
            low = np.minimum(a.root[i], target[j])
            if (low == a.root[i]).all() and (low == target[j]).all():
                break
            smaller = np.arange(len(a.ids) + 1)  # old root -> new root
            np.minimum.at(smaller, a.root[i], low)
            np.minimum.at(smaller, target[j], low)
            while (smaller[smaller] != smaller).any():
                smaller = smaller[smaller]
            smaller[len(a.ids)] = len(a.ids)
            a.root = smaller[a.root]
            if a is not b:
                np.minimum.at(reached, j, low)
                reached = smaller[reached]
    return np.where(reached < len(a.ids), reached, -1)


def _link(cosine: float) -> Callable:
    """Compare the vectors of each cell; they come sorted by cell, its own before its visitors."""

    def found(v: _Vectors, root: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(v.links)
        return pa.RecordBatch.from_arrays([pa.array(v.ids[some]), pa.array(v.links[some]), pa.array(ids[root[some]])], ["id", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, living, waiting = None, None, []

        def load() -> _Vectors:
            size = place[0]
            raw = b"".join(r[2] for r in waiting)
            width = len(raw) // (len(waiting) * size)
            vectors = np.frombuffer(raw, np.float32 if width == 4 else np.float64).reshape(-1, size)
            ids, copies = (np.array([r[k] for r in waiting], np.int64) for k in (0, 1))
            waiting.clear()
            return _Vectors(ids, copies, vectors, place[1])

        def settle(home: bool) -> Iterator[pa.RecordBatch]:
            """Take in what was read: the cell's own vectors, or a batch of visitors."""
            nonlocal living
            if not waiting:
                return
            budgets = _budgets(place[0], cosine)
            if home:
                living = load()
                _join(living, living, place[1], cosine, budgets)
            elif living is None:
                waiting.clear()
            else:
                visitors = load()
                yield found(visitors, _join(living, visitors, place[1], cosine, budgets), living.ids)

        was_home = True
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("size", "block", "cell", "chunk", "home", "id", "copies", "vector"))
            for size, block, cell, chunk, home, *row in zip(*columns, strict=True):
                if (size, block, cell, chunk) != place or home != was_home or (not home and len(waiting) >= 4 * ROWS):
                    yield from settle(was_home)
                if (size, block, cell, chunk) != place:
                    if living is not None:
                        yield found(living, living.root, living.ids)
                    place, living = (size, block, cell, chunk), None
                was_home = home
                waiting.append(row)
        yield from settle(was_home)
        if living is not None:
            yield found(living, living.root, living.ids)

    return run


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for a table of ``vec_id`` and ``embedding``."""
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding", usable(F.col("embedding")).alias("usable"))
    mark = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = rows.withColumn("mark", F.when(F.col("usable"), mark))
    kinds = rows.where("usable").groupBy("mark").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    kinds = stored(kinds, "vector-kinds")
    bits = min(12, max(0, math.ceil(math.log2(max(kinds.count(), 1) / LIVING))))

    distinct = kinds.select("id", "copies", "embedding").repartition(tasks)
    cell = ["size", "block", "cell"]
    homes = distinct.mapInArrow(_place(cosine, bits, visits=False), PLACED).groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    placed = distinct.mapInArrow(_place(cosine, bits, visits=True), PLACED)
    own = F.when(F.col("home"), F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).otherwise(0)
    chunks = F.transform(F.sequence(own, F.col("chunks") - 1), lambda c: F.struct(c.alias("chunk"), (F.col("home") & (c == own)).alias("home")))
    cut = (
        placed.join(F.broadcast(homes), cell)  # at most 4 x 4096 cells for each vector length
        .withColumn("chunk", F.explode(chunks)).select(*cell, "chunk.*", "id", "copies", "vector")
    )
    ordered = cut.repartition(tasks, *cell, "chunk").sortWithinPartitions(*cell, "chunk", F.desc("home"))
    links = stored(ordered.mapInArrow(_link(cosine), "id long, links long, other long"), "vector-links")

    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    known = kinds.select("mark", "id", "copies").join(counts, "id", "left").join(classes, "id", "left")
    known = known.select("mark", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("vec_id", "mark").join(known, "mark", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
