"""Ordered-sequence helpers that never put a whole key into one task.

A single host's audit file or root history can hold a large share of all
rows, so a window partitioned by that key alone would sort it in one task.
These helpers split each key's sequence into buckets of the ordering
column, work inside (key, bucket) windows, and carry across bucket edges
through a small per-bucket summary -- results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, out: str = "prev") -> DataFrame:
    """Add ``out``: the ``order`` value of the previous row of the same key.

    Rows with equal ``order`` values see each other's (equal) value, as a
    ``lag`` would.  The first row of a key gets null.
    """
    keys = list(keys)
    b = "__bucket"
    df = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(F.col(order))
    with_lag = df.withColumn(out, F.lag(F.col(order)).over(inner))
    # Last value of each earlier non-empty bucket, carried to the next one.
    edges = df.groupBy(*keys, b).agg(F.max(order).alias("__last"))
    carry = Window.partitionBy(*keys).orderBy(F.col(b))
    edges = edges.withColumn("__carried", F.lag("__last").over(carry)).select(*keys, b, "__carried")
    joined = with_lag.join(edges, on=[*keys, b], how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__carried"))).drop("__carried", b)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str], bucket: Column,
             out: str = "next") -> DataFrame:
    """Add ``out``: a struct of ``order`` and ``fields`` from the next row of the same key.

    ``order`` must order each key's rows totally, and ``bucket`` must not
    decrease along it.  The ``lead`` runs inside (key, bucket) windows; the
    last row of a bucket takes the first row of the next non-empty bucket,
    so one busy key is spread over its buckets.  The last row gets null.
    """
    keys = list(keys)
    b = "__bucket"
    df = df.withColumn(b, bucket)
    row = F.struct(*[F.col(c) for c in [*order, *fields]])
    inner = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    df = df.withColumn(out, F.lead(row).over(inner))
    # First row of each non-empty bucket, handed to the bucket before it.
    edges = df.groupBy(*keys, b).agg(F.min(row).alias("__first"))
    carry = Window.partitionBy(*keys).orderBy(F.col(b))
    edges = edges.withColumn("__carried", F.lead("__first").over(carry)).select(*keys, b, "__carried")
    joined = df.join(edges, on=[*keys, b], how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__carried"))).drop("__carried", b)


def rows_around(df: DataFrame, others: DataFrame, keys: Sequence[str], at: str, fields: Sequence[str],
                bucket_seconds: int) -> DataFrame:
    """Add ``earlier`` and ``later``: the rows of ``others`` with the same keys that are closest in time.

    ``earlier`` is the latest row at or before ``at``, ``later`` the first at
    or after it, each a struct of ``at`` and ``fields``.  Of rows with equal
    keys and time, the smallest by ``fields`` counts.  Null keys match nothing.
    """
    keys, b = list(keys), "__bucket"
    times = others.dropna(subset=[*keys, at]).groupBy(*keys, at).agg(F.min(F.struct(at, *fields)).alias("__other"))
    rows = df.select(*keys, at, F.struct(*df.columns).alias("__own")).unionByName(times, allowMissingColumns=True)
    rows = rows.withColumn(b, F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000)))

    def closest(order: Column) -> Column:
        up_to_here = Window.partitionBy(*keys, b).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        return F.last("__other", ignorenulls=True).over(up_to_here)

    rows = rows.withColumns({"earlier": closest(F.col(at).asc()), "later": closest(F.col(at).desc())})
    # First and last of each bucket, handed to the buckets after and before it.
    edges = rows.groupBy(*keys, b).agg(F.min("__other").alias("__first"), F.max("__other").alias("__last"))
    carry = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys, b, F.max("__last").over(carry.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.min("__first").over(Window.partitionBy(*keys).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("__after"))
    joined = rows.where("__own is not null").join(edges, [*keys, b], "left")
    return joined.select("__own.*", F.coalesce("earlier", "__before").alias("earlier"), F.coalesce("later", "__after").alias("later"))


def nearest_row(df: DataFrame, others: DataFrame, keys: Sequence[str], at: str, fields: Sequence[str],
                within_seconds: int | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``nearest``: the row of ``others`` with the same keys nearest in time, before or after.

    ``nearest`` is a struct of ``fields``, null without a row within
    ``within_seconds``; ties go to the smallest by ``fields``.
    """
    def candidate(side: str) -> Column:
        distance = F.abs(F.unix_micros(F.col(side)[at]) - F.unix_micros(at))
        near = F.lit(True) if within_seconds is None else distance <= within_seconds * 1_000_000
        return F.when(F.col(side).isNotNull() & near,
                      F.struct(distance.alias("distance"), F.struct(*[F.col(side)[c].alias(c) for c in fields]).alias("row")))

    found = rows_around(df, others, keys, at, fields, bucket_seconds)
    return found.withColumn("nearest", F.least(candidate("earlier"), candidate("later"))["row"]).drop("earlier", "later")


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank",
          salt_of: Column | None = None, salts: int = 32) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Exact two-stage top-k: rows are first ranked within (group, salt)
    sub-groups, so a hot group is spread over ``salts`` tasks, and only
    each sub-group's best ``k`` rows reach the final per-group ranking.
    """
    groups = list(groups)
    if salt_of is None:
        salt_of = F.lit(0)
    s = "__salt"
    staged = df.withColumn(s, F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    w1 = Window.partitionBy(*groups, s).orderBy(*order)
    staged = staged.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", s)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return staged.withColumn(rank, F.row_number().over(w2)).filter(F.col(rank) <= k)
