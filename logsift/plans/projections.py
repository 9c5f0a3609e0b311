"""Per-line projections over the raw log tables.

Every job here is a single narrow stage: scan, strip, regex/CASE
projections, filter.  No shuffle, no Python evaluation; the parquet scan
reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import audit, envelope, journal, normalize, shell
from logsift.plans import base
from logsift.sources.tables import read_table


def _shell(spark, root):
    return base.shell_envelopes(read_table(spark, root, "shell_lines"))


def _audit(spark, root):
    return base.audit_envelopes(read_table(spark, root, "audit_lines"))


def _journal(spark, root):
    return base.journal_envelopes(read_table(spark, root, "journal_lines"))


# ------------------------------------------------------------------ envelopes

def to_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the three logs as (line_id, source, stripped message)."""
    parts = [_shell(spark, root), _audit(spark, root), _journal(spark, root)]
    out = parts[0].select("line_id", "source", "message")
    for p in parts[1:]:
        out = out.unionByName(p.select("line_id", "source", "message"))
    return out


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """The three logs and the collector envelopes as one envelope stream."""
    parts = [_shell(spark, root), _audit(spark, root), _journal(spark, root)]
    parts = [p.select(F.col("line_id").alias("id"), "source", "message") for p in parts]
    env = read_table(spark, root, "envelopes").select(F.col("env_id").alias("id"), "source", "message")
    return envelope.merge_sources(*parts, env)


def drop_empty_commands(spark: SparkSession, root: str) -> DataFrame:
    return envelope.drop_empty_commands(_shell(spark, root)).select(
        "line_id", F.col("message").alias("command"))


def drop_unpublishable(spark: SparkSession, root: str) -> DataFrame:
    return envelope.drop_unpublishable(read_table(spark, root, "broker_messages")).select(
        "msg_id", "received_at", "topic", "payload")


# ---------------------------------------------------------------------- shell

def _commands(spark, root):
    return envelope.drop_empty_commands(_shell(spark, root)).withColumnRenamed("message", "command")


def classify_commands(spark: SparkSession, root: str) -> DataFrame:
    return shell.classify_commands(_commands(spark, root)).select("line_id", "event_type")


def grade_commands(spark: SparkSession, root: str) -> DataFrame:
    return shell.classify_commands(_commands(spark, root)).transform(shell.grade_commands).select(
        "line_id", "event_type", "severity")


def extract_urls(spark: SparkSession, root: str) -> DataFrame:
    return shell.extract_urls(_commands(spark, root)).select("line_id", "url")


def normalize_shell(spark: SparkSession, root: str) -> DataFrame:
    return base.shell_events(spark, root).select(
        "line_id", "measurement", "ingest_ts", "command", "event_type", "severity", "url")


# ---------------------------------------------------------------------- audit

AUDIT_FIELD_COLUMNS = ["uid", "auid", "pid", "ppid", "syscall", "exe", "comm", "cwd", "path", "key",
                       "addr", "terminal", "success"]


def drop_untyped_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.drop_untyped_audit(_audit(spark, root)).select("line_id", "record_type")


def extract_audit_header(spark: SparkSession, root: str) -> DataFrame:
    return audit.extract_audit_header(_audit(spark, root)).select(
        "line_id", "record_type", "event_type", "audit_event_id", "audit_event_id_lenient")


def extract_audit_fields(spark: SparkSession, root: str, anchored: bool = False) -> DataFrame:
    typed = audit.drop_untyped_audit(_audit(spark, root))
    return audit.extract_audit_fields(typed, anchored).select("line_id", *AUDIT_FIELD_COLUMNS)


def extract_audit_fields_anchored(spark: SparkSession, root: str) -> DataFrame:
    return extract_audit_fields(spark, root, anchored=True)


def extract_key_values(spark: SparkSession, root: str) -> DataFrame:
    typed = audit.drop_untyped_audit(_audit(spark, root))
    return audit.extract_key_values(typed).select("line_id", *AUDIT_FIELD_COLUMNS)


def rebuild_arguments(spark: SparkSession, root: str) -> DataFrame:
    typed = audit.drop_untyped_audit(_audit(spark, root))
    return audit.rebuild_arguments(typed).select("line_id", "args", "args_lenient")


def grade_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.drop_untyped_audit(_audit(spark, root)).transform(audit.grade_audit).select(
        "line_id", "record_type", "severity")


def label_audit_actions(spark: SparkSession, root: str) -> DataFrame:
    return audit.drop_untyped_audit(_audit(spark, root)).transform(audit.label_audit_actions).select(
        "line_id", "record_type", "action")


def keep_useful_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.keep_useful_audit(_audit(spark, root)).select("line_id", "record_type")


AUDIT_RECORD_COLUMNS = ["line_id", "measurement", "ingest_ts", "event_type", "severity", "action",
                        "audit_event_id", "raw", "uid", "auid", "pid", "ppid", "exe", "comm", "syscall",
                        "cwd", "addr", "terminal", "success", "path", "key", "args"]


def normalize_audit(spark: SparkSession, root: str, anchored: bool = False) -> DataFrame:
    return base.audit_events(spark, root, "typed", anchored).select(*AUDIT_RECORD_COLUMNS)


def normalize_audit_lenient(spark: SparkSession, root: str) -> DataFrame:
    return base.audit_events(spark, root, "lenient").select(*AUDIT_RECORD_COLUMNS)


# -------------------------------------------------------------------- journal

def classify_journal(spark: SparkSession, root: str) -> DataFrame:
    return journal.classify_journal(_journal(spark, root)).select("line_id", "event_type")


def grade_journal(spark: SparkSession, root: str) -> DataFrame:
    return journal.grade_journal(_journal(spark, root)).select("line_id", "severity")


JOURNAL_FIELD_COLUMNS = ["service", "pid", "user", "src_ip", "session_id"]


def extract_journal_fields(spark: SparkSession, root: str) -> DataFrame:
    return journal.extract_journal_fields(_journal(spark, root)).select("line_id", *JOURNAL_FIELD_COLUMNS)


def extract_journal_fields_lenient(spark: SparkSession, root: str) -> DataFrame:
    return journal.extract_journal_fields(_journal(spark, root), "lenient").select(
        "line_id", *JOURNAL_FIELD_COLUMNS)


def keep_useful_journal(spark: SparkSession, root: str) -> DataFrame:
    return journal.keep_useful_journal(_journal(spark, root)).select("line_id", "message")


JOURNAL_RECORD_COLUMNS = ["line_id", "measurement", "ingest_ts", "event_type", "severity", "service",
                          "message", "pid", "user", "src_ip", "session_id"]


def normalize_journal(spark: SparkSession, root: str) -> DataFrame:
    return base.journal_events(spark, root).select(*JOURNAL_RECORD_COLUMNS)


def normalize_journal_lenient(spark: SparkSession, root: str) -> DataFrame:
    return base.journal_events(spark, root, "lenient").select(*JOURNAL_RECORD_COLUMNS)


# ------------------------------------------------------------ mixed envelopes

ENVELOPE_EVENT_COLUMNS = ["env_id", "host", "measurement", "source", "ingest_ts", "event_type", "severity",
                          "action", "audit_event_id", "service", "command", "url", "message", "raw", "pid",
                          "user", "src_ip", "args"]


def envelope_events(spark: SparkSession, root: str, profile: str = "typed", unknown: str = "drop") -> DataFrame:
    env = read_table(spark, root, "envelopes")
    out = normalize.normalize_envelopes(env, profile, unknown)
    out = normalize.stamp_time(out, at="enqueued_at")
    return normalize.to_event_table(out, ["env_id", "host"], profile)


def normalize_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return envelope_events(spark, root).select(*ENVELOPE_EVENT_COLUMNS)


def normalize_generic(spark: SparkSession, root: str) -> DataFrame:
    env = read_table(spark, root, "envelopes")
    out = normalize.stamp_time(normalize.normalize_generic(env), at="enqueued_at")
    return out.select("env_id", "measurement", "source", "event_type", "message", "ingest_ts")


def stamp_time(spark: SparkSession, root: str) -> DataFrame:
    env = read_table(spark, root, "envelopes")
    out = normalize.stamp_time(env, at="enqueued_at")
    return out.select("env_id", "ingest_ts", normalize.time_ns(F.col("ingest_ts")).alias("time_ns"))
