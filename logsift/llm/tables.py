"""Small helpers to read tables and to compute columns in Python."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


ROWS = 1000  # values a function gets at once, which bounds its Python objects
MARKS = 1 << 26  # bits of a map of keys


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def arrow_column(function: Callable[[pa.Array], pa.Array], kind: str, *columns: Column) -> Column:
    """A column from a function of whole Arrow arrays.

    Marked as not deterministic only so that Spark never moves it into a filter and
    runs it twice.
    """

    def batches(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.concat_arrays([function(part.slice(at, ROWS)) for at in range(0, max(len(part), 1), ROWS)])

    return F.arrow_udf(batches, kind).asNondeterministic()(*columns)


def expand(df: DataFrame, column: Column, name: str = "_found") -> DataFrame:
    """Add a struct column's fields to a table; they replace columns of the same name."""
    df = df.withColumn(name, column)
    fields = df.schema[name].dataType.names
    return df.withColumns({f: F.col(f"{name}.{f}") for f in fields}).drop(name)


def marked(rows: DataFrame, column: str, keys: DataFrame, name: str = "_marked") -> DataFrame:
    """Add ``name``: false only where ``column`` is not among ``keys``, a table of one column.

    Keys are bits of a map of limited size that every task gets. So most rows without a key can be told
    before a shuffle, however many keys there are; only a join tells the others.
    """

    def place(key: str) -> list[Column]:
        at = F.xxhash64(key)
        return [F.pmod(F.shiftright(at, 6), F.lit(MARKS // 64)).alias("_word"), F.pmod(at, F.lit(64)).cast("int").alias("_bit")]

    bits = keys.select(*place(keys.columns[0])).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    word, bit = place(column)
    found = rows.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.withColumn(name, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def digests(texts: DataFrame, keys: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: a hash of each group's texts in order, joined by ``separator``.

    Groups stream through their task, so their size does not matter to its memory.
    """
    result = texts.select(*keys).withColumn("sha256", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state, done = None, None, []

        def flush() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [[] for _ in result]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], result.names)
            done.clear()
            return batch

        types = [pa.string()]
        for batch in batches:
            types = [batch.schema.field(k).type for k in keys] + [pa.string()]
            for key, value in zip(zip(*(batch.column(k).to_pylist() for k in keys), strict=True), batch.column(text).to_pylist(), strict=True):
                if key == group:
                    state.update(separator.encode())
                else:
                    if state:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256()
                state.update(value.encode())
            if done:
                yield flush()
        if state:
            done.append((*group, state.hexdigest()))
            yield flush()

    ordered = texts.select(*keys, *order, text).repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, result)
