"""Normalized event frames shared by the jobs.

Each frame is a lazy plan over one table; Catalyst prunes the columns a
job does not use and fuses the whole chain into one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import audit, journal, shell
from logsift.operators.envelope import to_envelope
from logsift.operators.normalize import stamp_time, to_event_table
from logsift.sources.tables import read_table, stream_table

LINE_KEYS = ["line_id", "host", "origin"]


def lines(spark: SparkSession, root: str, name: str, stream: bool = False) -> DataFrame:
    return stream_table(spark, root, name) if stream else read_table(spark, root, name)


def shell_envelopes(df: DataFrame) -> DataFrame:
    return to_envelope(df, "bash")


def audit_envelopes(df: DataFrame) -> DataFrame:
    return to_envelope(df, "auditd")


def journal_envelopes(df: DataFrame) -> DataFrame:
    return to_envelope(df, "journal")


def shell_records(df: DataFrame) -> DataFrame:
    """Raw shell lines to stamped ``bash_history`` records."""
    return shell.normalize_shell(shell_envelopes(df)).transform(stamp_time, at="landed_at")


def audit_records(df: DataFrame, profile: str = "typed", anchored: bool = False) -> DataFrame:
    return audit.normalize_audit(audit_envelopes(df), profile, anchored).transform(stamp_time, at="landed_at")


def journal_records(df: DataFrame, profile: str = "typed") -> DataFrame:
    return journal.normalize_journal(journal_envelopes(df), profile).transform(stamp_time, at="landed_at")


def shell_events(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    return shell_records(lines(spark, root, "shell_lines", stream))


def audit_events(spark: SparkSession, root: str, profile: str = "typed", anchored: bool = False,
                 stream: bool = False) -> DataFrame:
    return audit_records(lines(spark, root, "audit_lines", stream), profile, anchored)


def journal_events(spark: SparkSession, root: str, profile: str = "typed", stream: bool = False) -> DataFrame:
    return journal_records(lines(spark, root, "journal_lines", stream), profile)


def event_table(spark: SparkSession, root: str, profile: str = "typed", keys=None, stream: bool = False) -> DataFrame:
    """All three logs normalized into the flat event table (one row per kept line)."""
    keys = list(keys or LINE_KEYS)
    if profile == "typed":
        parts = [shell_events(spark, root, stream), audit_events(spark, root, stream=stream),
                 journal_events(spark, root, stream=stream)]
    else:
        parts = [shell_events(spark, root, stream), audit_events(spark, root, "lenient", stream=stream),
                 journal_events(spark, root, "lenient", stream=stream)]
    tables = [to_event_table(p, keys, profile) for p in parts]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def line_once(df: DataFrame) -> DataFrame:
    """One row per line identity (host, origin, byte_offset): the earliest read.

    Lines read twice after a reader restart share their identity; the copy
    with the earliest ``landed_at`` (then the smallest ``line_id``) is kept.
    One shuffle on the identity; a hot host spreads over many origins and
    offsets, so no single key can hold a large share of the rows.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("host", "origin", "byte_offset").orderBy(F.col("landed_at"), F.col("line_id"))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
