"""Nearest vectors by cosine, through low-dimensional random projections.

Unit vectors are projected on ``DIMENSIONS`` random directions. A squared distance in the projection,
divided by the true one, follows a chi-square distribution; so once a query has compared everything
within a certain projected distance, nothing nearer than its current finds is left except with a small,
known probability, and it stops. A kd-tree serves the projection from near to far: its upper levels,
fitted on a sample of bounded size, deal all vectors out to cells of Spark's tasks, and each task
builds the lower levels of its cell. A query first searches its own cell, then only those cells that its
finds so far don't rule out. Every candidate is compared by its whole vector in double precision.

Equal vectors are held once, with as many of their ids as a result can name, so a vector that
very many rows share costs no more than others.

Vectors that are null, empty or zero or hold null or non-finite components take no part, and vectors
of different length are not compared. Rows without ``vec_id`` are left out; rows that share one count as
one candidate, as near as the nearest of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.near_vectors import unit, usable
from logsift.session import stored

DIMENSIONS = 8
SURE = 0.97  # chance that a vector nearer than the finds so far would have been met
SAMPLE = 10_000  # projected vectors that the upper levels are fitted on
DEPTH = 10  # upper levels, at most
VALUES = 1 << 21  # vector components that a task indexes at once
LEAF = 64
TOGETHER = 1000  # queries that search at once
TIE = 1e-13


@lru_cache(maxsize=8)
def directions(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, DIMENSIONS))


@lru_cache(maxsize=1)
def reach() -> float:
    """The chi-square value with ``DIMENSIONS`` (an even number) degrees of freedom below which ``SURE`` lies."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        terms = (math.exp(-middle / 2) * (middle / 2) ** i / math.factorial(i) for i in range(DIMENSIONS // 2))
        low, high = (middle, high) if 1 - sum(terms) < SURE else (low, middle)
    return high


class Tree(NamedTuple):
    """A kd-tree whose nodes are split by ``value`` on ``axis``, with the box of each of its cells."""

    axis: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while len(node) and node[0] < len(self.axis):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from every point to every cell."""
        out = np.zeros((len(points), len(self.low)))
        for d in range(points.shape[1]):
            p = points[:, d : d + 1]
            out += np.maximum(np.maximum(self.low[:, d] - p, p - self.high[:, d]), 0) ** 2
        return out


def grow(points: np.ndarray, depth: int) -> Tree:
    """Halve the points ``depth`` times, always where they spread most."""
    inner = (1 << depth) - 1
    axis, value = np.zeros(inner, np.int64), np.zeros(inner)
    width = points.shape[1]
    low, high = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
    members = {0: np.arange(len(points))}
    for node in range(inner):
        own = members.pop(node)
        if len(own):
            axis[node] = np.argmax(np.ptp(points[own], axis=0))
            value[node] = np.median(points[own, axis[node]])
        above = points[own, axis[node]] > value[node]
        for child, part in ((2 * node + 1, own[~above]), (2 * node + 2, own[above])):
            members[child] = part
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = value[node]
    return Tree(axis, value, low[inner:], high[inner:])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches into parts of vectors of equal length."""
    for batch in batches:
        sizes = np.diff(batch.column("embedding").offsets.to_numpy())
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), TOGETHER):
                yield int(size), batch.take(pa.array(rows[at : at + TOGETHER]))


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for size, part in _by_size(batches):
        points = unit(_matrix(part)) @ directions(size)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), size), pa.int32()), pa.array(list(points), pa.list_(pa.float64()))], ["size", "point"])


def _place(trees: dict[int, Tree], columns: list[str], visits: bool) -> Callable:
    """Add each vector's cell; with ``visits``, all other cells that may hold something nearer than ``bound``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part in _by_size(batches):
            points, tree = unit(_matrix(part)) @ directions(size), trees[size]
            rows, cells = np.arange(len(part)), tree.cells(points)
            if visits:
                bound = part.column("bound").to_numpy(zero_copy_only=False)
                rows, cells = np.nonzero(tree.distances(points) <= reach() * bound[:, None] + TIE)
            taken = part.select(columns).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(rows), size), pa.int32()), pa.array(cells, pa.int32())], [*columns, "size", "cell"])

    return run


class Index:
    """The vectors of one cell, ready to be searched from near to far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        units = unit(vectors)
        points = units @ directions(vectors.shape[1])
        tree = grow(points, max(0, math.ceil(math.log2(len(ids) / LEAF))))
        leaf = tree.cells(points)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.vectors, self.units = ids[order], vectors[order], units[order]
        self.edges = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
        self.tree = tree

    def search(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (-1: none) and cosines of the ``k`` nearest found for each query, in no order."""
        units = unit(vectors)
        far = self.tree.distances(units @ directions(vectors.shape[1]))
        order = np.argsort(far, axis=1)
        near, at = np.full((len(units), k), -np.inf), np.full((len(units), k), -1)
        first, leaves = 0, order.shape[1]
        while first < leaves:
            last = min(leaves, max(2 * first, 1))
            ranks = order[:, first:last]
            left = 2 - 2 * np.maximum(near.min(1), -1)
            open_ = np.take_along_axis(far, ranks, 1) <= reach() * left[:, None] + TIE
            if not open_.any():
                break
            rows, leaf = np.nonzero(open_)[0], ranks[open_]
            by_leaf = np.argsort(leaf, kind="stable")
            rows, leaf = rows[by_leaf], leaf[by_leaf]
            cuts = np.flatnonzero(np.diff(leaf)) + 1
            for some, here in zip(np.split(rows, cuts), leaf[np.concatenate([[0], cuts])], strict=True):
                self._compare(units, some, slice(self.edges[here], self.edges[here + 1]), near, at)
            first = last
        return at, near

    def _compare(self, units: np.ndarray, rows: np.ndarray, part: slice, near: np.ndarray, at: np.ndarray) -> None:
        """Take in what is nearer than the finds so far; of equally near ones, the smallest ids."""
        cosines = units[rows] @ self.units[part].T
        if not cosines.size:
            return
        better = cosines.max(1) >= near[rows].min(1) - TIE
        rows, cosines = rows[better], cosines[better]
        places = np.broadcast_to(np.arange(part.start, part.stop), cosines.shape)
        both, spots = np.hstack([near[rows], cosines]), np.hstack([at[rows], places])
        best = np.lexsort((self.ids[spots], -np.round(both, 13)), axis=1)[:, : near.shape[1]]
        near[rows], at[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(spots, best, 1)


FOUND = "query long, id long, score double"


def _search(k: int) -> Callable:
    """Search each cell's queries; rows come sorted by cell, its vectors before its queries."""

    def answer(index: Index, ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        at, _ = index.search(queries, k)
        row, column = np.nonzero(at >= 0)
        found = at[row, column]
        a, b = queries[row].astype(float), index.vectors[found].astype(float)
        a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
        score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
        return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(index.ids[found]), pa.array(score)], ["query", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, index = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "cell", "chunk", "asks")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if tuple(keys[start, :3]) != cell:
                    cell, waiting, index = tuple(keys[start, :3]), [], None
                part = batch.slice(start, stop - start)
                ids, vectors = part.column("id").to_numpy(), _matrix(part)
                if not keys[start, 3]:
                    waiting.append((ids, vectors))
                    continue
                if waiting:
                    index, waiting = Index(*(np.concatenate(c) for c in zip(*waiting, strict=True))), []
                for at in range(0, len(ids) if index else 0, TOGETHER):
                    yield answer(index, ids[at : at + TOGETHER], vectors[at : at + TOGETHER])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest others of each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` the ``vec_id`` of those to search for.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mark = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding", mark.alias("mark"))
    smallest = F.dense_rank().over(Window.partitionBy("mark").orderBy("vec_id"))
    kinds = rows.withColumn("place", smallest).where(F.col("place") <= k + 1).groupBy("mark").agg(
        F.min("vec_id").alias("id"), F.first("embedding").alias("embedding"), F.collect_set("vec_id").alias("ids"))
    kinds = stored(kinds, "nearest-kinds")
    asked = rows.drop("embedding").join(queries.select("vec_id").distinct(), "vec_id", "left_semi").join(kinds.select("mark", "id"), "mark")
    asked = stored(asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).distinct(), "nearest-queries")

    sizes = {r["size"]: r["n"] for r in kinds.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(SAMPLE).collect()}
    sample = kinds.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").mapInArrow(_project, "size int, point array<double>").collect()
    trees = {}
    for size, n in sizes.items():
        points = np.array([r["point"] for r in sample if r["size"] == size]).reshape(-1, DIMENSIONS)
        wanted = math.ceil(math.log2(max(1, n * size / VALUES)))
        trees[size] = grow(points, min(wanted, DEPTH, max(0, int(math.log2(max(1, len(points) / LEAF))))))

    place = ["size", "cell"]
    placed = stored(kinds.select("id", "embedding").mapInArrow(_place(trees, ["id", "embedding"], False), _schema(kinds, "id")), "nearest-cells")
    chunks = placed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) * F.col("size") / (2 * VALUES)).cast("int").alias("chunks"))
    homes = placed.join(F.broadcast(chunks), place)  # at most 1024 cells for each vector length
    homes = homes.select("id", "embedding", *place, F.pmod(F.xxhash64("id"), "chunks").cast("int").alias("chunk"), F.lit(False).alias("asks"))

    def search(asking: DataFrame) -> DataFrame:
        together = homes.unionByName(asking.withColumn("asks", F.lit(True))).repartition(tasks, *place, "chunk")
        return together.sortWithinPartitions(*place, "chunk", "asks").mapInArrow(_search(k + 1), FOUND)

    own = homes.drop("asks").join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    first = stored(search(own), "nearest-first")
    bounds = first.groupBy(F.col("query").alias("id")).agg(F.when(F.count(F.lit(1)) > k, 2 - 2 * F.min("score")).otherwise(F.lit(8.0)).alias("bound"))
    asking = own.select("id", "embedding", F.struct(*place, "chunk").alias("home")).join(bounds, "id")
    visits = asking.mapInArrow(_place(trees, ["id", "embedding", "home"], True), _schema(asking, "id", "home"))
    visits = visits.join(F.broadcast(chunks), place).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    visits = visits.where(F.struct(*place, "chunk") != F.col("home")).select("id", "embedding", *place, "chunk")
    found = first.unionByName(search(visits))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    named = found.join(kinds.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    others = asked.join(named, "query").where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _schema(frame: DataFrame, *columns: str) -> str:
    """What ``_place`` returns."""
    fields = (f"{c} {frame.schema[c].dataType.simpleString()}" for c in (columns[0], "embedding", *columns[1:]))
    return ", ".join([*fields, "size int", "cell int"])
