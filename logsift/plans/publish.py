"""Routing, encoding and publishing jobs.

All are narrow (scan, project, write) except the broker and relay stores,
which shuffle once on the message id to collapse redeliveries.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import formats, routing
from logsift.operators.envelope import drop_unpublishable
from logsift.operators.normalize import to_event_table
from logsift.operators.stand_ins import replace_addresses
from logsift.plans import base
from logsift.plans.projections import envelope_events
from logsift.session import ship_package, stored, work_dir
from logsift.sinks import tables as sinks
from logsift.sources.tables import read_table


def _out(spark, out, name):
    return out or work_dir(spark, name)


# ------------------------------------------------------------ encode / route

def route_by_tags(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_by_tags(base.event_table(spark, root)).select("line_id", "topic")


def encode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return formats.encode_payloads(base.event_table(spark, root)).select("line_id", "payload")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    return formats.encode_documents(base.event_table(spark, root)).select("line_id", "document")


def lenient_records(spark: SparkSession, root: str) -> DataFrame:
    """Shell, lenient audit and lenient journal records as one event table."""
    return base.event_table(spark, root, profile="lenient")


def encode_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    return formats.encode_line_protocol(lenient_records(spark, root)).select("line_id", "line")


def encode_line_protocol_verbatim(spark: SparkSession, root: str) -> DataFrame:
    return formats.encode_line_protocol(lenient_records(spark, root), verbatim=True).select("line_id", "line")


def line_protocol_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export every raw log line (lenient profile) as line-protocol text files."""
    lines = stored(encode_line_protocol(spark, root), "line_protocol")
    sinks.write_text(lines, _out(spark, out, "line_protocol_export"))
    return lines


def write_debug(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A human-readable second copy of the events: line protocol text files, read back."""
    path = _out(spark, out, "write_debug")
    sinks.write_text(encode_line_protocol(spark, root), path)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def route_by_measurement(spark: SparkSession, root: str, routes=routing.ROUTES) -> DataFrame:
    msgs = read_table(spark, root, "broker_messages")
    return routing.route_by_measurement(msgs, routes, col="payload").select(
        "msg_id", "received_at", "measurement", "topic")


def route_by_measurement_both_spellings(spark: SparkSession, root: str) -> DataFrame:
    return route_by_measurement(spark, root, routing.ROUTES_BOTH_SPELLINGS)


def label_line_protocol(spark: SparkSession, root: str) -> DataFrame:
    return routing.label_line_protocol(read_table(spark, root, "lp_lines")).select("line_id", "measurement")


def subscribe_topics(spark: SparkSession, root: str, topic_filters=("host/#",)) -> DataFrame:
    msgs = read_table(spark, root, "broker_messages")
    return routing.subscribe(msgs, topic_filters).select("msg_id", "received_at", "topic", "filter")


# ------------------------------------------------------------------ publish

def _routed_documents(events: DataFrame) -> DataFrame:
    """Events with their ``document`` and the ``topic`` of its measurement."""
    topic = routing.route_measurement(F.col("measurement"), routing.ROUTES)
    return formats.encode_documents(events).withColumn("topic", topic)


def _publish_documents(spark, records: DataFrame, key: str, out: str | None, name: str) -> DataFrame:
    msgs = _routed_documents(to_event_table(records, [key])).select(key, "topic", "document")
    path = _out(spark, out, name)
    sinks.publish(msgs, path)
    return sinks.read_published(spark, path, msgs).select(key, "topic", "document")


def audit_document_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit lines as JSON documents, routed by measurement and published."""
    return _publish_documents(spark, base.audit_events(spark, root), "line_id", out, "audit_document_publish")


def journal_document_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Journal lines as JSON documents, routed by measurement and published."""
    return _publish_documents(spark, base.journal_events(spark, root), "line_id", out, "journal_document_publish")


def envelope_messages(events: DataFrame) -> DataFrame:
    """Topic-plus-payload messages from normalized envelope events."""
    out = formats.encode_payloads(routing.route_by_tags(events))
    return drop_unpublishable(out).select("env_id", "topic", "payload")


def envelope_topic_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The main job: known-source envelopes to (topic, payload) messages, published."""
    msgs = envelope_messages(envelope_events(spark, root))
    path = _out(spark, out, "envelope_topic_publish")
    sinks.publish(msgs, path)
    return sinks.read_published(spark, path, msgs).select("env_id", "topic", "payload")


def publish_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the main job's messages to a table partitioned by first topic level."""
    msgs = envelope_messages(envelope_events(spark, root))
    path = _out(spark, out, "publish_messages")
    sinks.publish(msgs, path, batch_id=0)
    return sinks.read_published(spark, path, msgs).select("env_id", "level1", "topic", "payload")


def envelope_generic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope (unknown sources as generic records) as a routed JSON document."""
    return _routed_documents(envelope_events(spark, root, unknown="generic")).select("env_id", "topic", "document")


# ------------------------------------------------------------------ stores

EVENT_TABLE_COLUMNS = ["line_id", "host", "origin", "measurement", "source", "ingest_ts", "event_type",
                       "severity", "action", "audit_event_id", "service", "command", "url", "message", "raw",
                       "uid", "auid", "pid", "ppid", "exe", "comm", "syscall", "cwd", "addr", "terminal",
                       "success", "path", "key", "args", "user", "src_ip", "session_id"]


def event_table_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalize all three logs into one event table stored by measurement and date."""
    path = _out(spark, out, "event_table")
    events = base.event_table(spark, root)
    sinks.rebuild_events(events, path)
    return sinks.read_events(spark, path, events).select(*EVENT_TABLE_COLUMNS)


def write_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Persist typed events partitioned by measurement and UTC date; read back."""
    path = _out(spark, out, "events")
    events = base.event_table(spark, root)
    sinks.rebuild_events(events, path)
    return sinks.read_events(spark, path, events).select(
        "line_id", "measurement", "event_date", "ingest_ts", "event_type", "severity")


# ------------------------------------------------------------- research data

RELEASE_KEY = "spark.logsift.release.secret"


def address_free_release(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """All raw log lines with stand-ins for their IP addresses, as data for research.

    Equal addresses get equal stand-ins in every log, and neighbours stay neighbours.  The secret
    ``key`` is taken from the setting ``spark.logsift.release.secret`` if none is given; if that is
    unset too, the session gets a new one, and later releases will not match this one.
    """
    key = key or spark.conf.get(RELEASE_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(RELEASE_KEY, key)
    ship_package(spark)
    lines = reduce(DataFrame.unionByName, (read_table(spark, root, name).select("line_id", "value") for name in ("shell_lines", "audit_lines", "journal_lines")))
    return lines.select("line_id", replace_addresses(F.col("value"), key.encode()).alias("value"))
