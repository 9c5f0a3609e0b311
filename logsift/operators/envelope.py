"""Envelopes: raw lines labelled with their collector source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import strip


def to_envelope(df: DataFrame, source: str, value_col: str = "value") -> DataFrame:
    """Label each raw line with ``source`` and strip it into ``message``.

    Other columns pass through; the raw ``value_col`` is replaced.
    """
    out = df.withColumn("source", F.lit(source)).withColumn("message", strip(F.col(value_col)))
    return out.drop(value_col) if value_col not in ("source", "message") else out


def merge_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of envelope streams; columns missing from an input are null.

    Rows without a message are skipped, duplicates are kept.  Works on batch
    and streaming inputs, and adds no shuffle.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return merged.filter(F.col("message").isNotNull())


def drop_empty_commands(df: DataFrame, col: str = "message") -> DataFrame:
    """Reject lines that are empty after stripping."""
    return df.filter(F.length(F.col(col)) > 0)


def drop_unpublishable(df: DataFrame, topic: str = "topic", payload: str = "payload",
                       metrics: str | None = "before_publish_check") -> DataFrame:
    """Keep messages whose topic and payload are both non-null and non-empty.

    With ``metrics`` set, the number of candidate messages is observed under
    that name first (published minus observed = dropped).  The observation
    point also keeps the check above the projection that built topic and
    payload, so those are computed once rather than again inside the filter.
    """
    if metrics:
        df = df.observe(metrics, F.count(F.lit(1)).alias("messages"))
    return df.filter((F.length(F.col(topic)) > 0) & (F.length(F.col(payload)) > 0))
