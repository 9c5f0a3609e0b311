"""Streaming jobs over tables read as streams.

Stateless jobs write through the file sink, whose commit log makes output
exactly-once across restarts.  Stateful jobs (windowed counts, first-seen
tables, event assembly) keep their aggregates in the checkpointed state
store and run in update mode with no watermark, so late rows are never
dropped; every micro-batch's changed rows go to a ``Changelog``.  State
grows with the number of keys and of distinct lines, and lives on disk.

Each ``(spark, root)`` job processes everything available, then stops
(``availableNow``), and returns the result table read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions.text import strip
from logsift.operators import formats, routing
from logsift.operators.envelope import drop_unpublishable
from logsift.operators.normalize import normalize_envelopes, stamp_time, to_event_table
from logsift.plans import base
from logsift.plans.reports import assemble_audit_events, AUDIT_EVENT_PATTERN
from logsift.session import work_dir
from logsift.sinks.changelog import Changelog
from logsift.sinks.tables import first_level, read_back
from logsift.sources.tables import stream_table
from logsift.streaming.alerts import break_ins, by_hour, first_copies, LINE, watched_lines
from logsift.streaming.coverage import FILE, file_coverage
from logsift.streaming.growing import follow_growing_logs

IDENTITY = ["host", "origin", "byte_offset"]


def run_to_files(df: DataFrame, path: str, checkpoint: str, partition_by=("level1",),
                 trigger: dict | None = None):
    """Start ``df`` into a partitioned parquet file sink; returns the query."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start(path)


def run_to_changelog(df: DataFrame, log: Changelog, checkpoint: str, trigger: dict | None = None):
    """Start an update-mode aggregation whose batches append to ``log``."""
    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(log.write_batch).trigger(**(trigger or {"availableNow": True})).start())


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------- stateless jobs

def shell_messages(lines: DataFrame) -> DataFrame:
    """Shell lines to (topic, payload) messages with their first topic level."""
    rec = routing.route_by_tags(base.shell_records(lines))
    rec = formats.encode_payloads(rec)
    return rec.select("line_id", "topic", "payload", first_level(F.col("topic")).alias("level1"))


def shell_stream_publish(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Live job: shell lines as a stream, classified and published as messages."""
    path = out or work_dir(spark, "shell_stream_publish")
    msgs = shell_messages(stream_table(spark, root, "shell_lines"))
    _finish(run_to_files(msgs, f"{path}/messages", f"{path}/checkpoint", trigger=trigger))
    return read_back(spark, f"{path}/messages", msgs.schema).select("line_id", "topic", "payload")


def envelope_messages(envelopes: DataFrame, keys: tuple[str, ...] = ("env_id",)) -> DataFrame:
    """Known-source envelopes to published (topic, payload) messages, with their ``keys``."""
    ev = stamp_time(normalize_envelopes(envelopes), at="enqueued_at")
    ev = formats.encode_payloads(routing.route_by_tags(to_event_table(ev, [*keys, "host"])))
    ev = drop_unpublishable(ev)
    return ev.select(*keys, "topic", "payload", first_level(F.col("topic")).alias("level1"))


def followed_envelopes(lines: DataFrame) -> DataFrame:
    """Followed lines as envelopes: named by file and offset, timed when they were read."""
    return lines.select(
        F.concat_ws(":", "origin_path", "byte_offset").alias("env_id"), F.lit(None).cast("string").alias("host"),
        "source", strip(F.col("value")).alias("message"), F.current_timestamp().alias("enqueued_at"))


def publish_logs(spark: SparkSession, logs: dict[str, str], out: str, start: str = "latest", trigger: dict | None = None,
                 to_envelopes: Callable[[DataFrame], DataFrame] = followed_envelopes) -> StreamingQuery:
    """Live job from files to messages; returns the running query.

    ``logs`` maps a source (``bash``, ``auditd``, ``journal``) to a glob of its files.
    Their appended lines are merged, normalized, encoded and added to the message table
    ``out``/messages, partitioned by first topic level.  Progress is kept in
    ``out``/checkpoint and ``out``/followed: a restarted job goes on where it stopped.  ``to_envelopes`` turns
    followed lines into envelopes, for collectors that put fields of their own before a line.
    """
    followed = reduce(DataFrame.unionByName, (follow_growing_logs(spark, glob, source, f"{out}/followed/{source}", start) for source, glob in logs.items()))
    messages = envelope_messages(to_envelopes(followed))
    return run_to_files(messages, f"{out}/messages", f"{out}/checkpoint", trigger=trigger or {"processingTime": "1 second"})


def envelope_stream_run(spark: SparkSession, root: str, out: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous job over the envelope stream: normalize, route, encode, publish."""
    path = out or work_dir(spark, "envelope_stream_run")
    msgs = envelope_messages(stream_table(spark, root, "envelopes", max_files_per_trigger))
    _finish(run_to_files(msgs, f"{path}/messages", f"{path}/checkpoint", trigger=trigger))
    return read_back(spark, f"{path}/messages", msgs.schema).select("env_id", "topic", "payload")


# ------------------------------------------------------------- stateful jobs

def dashboard_counts(events: DataFrame) -> DataFrame:
    """Events per UTC minute by measurement, kind and severity."""
    return events.groupBy(F.window("ingest_ts", "1 minute").alias("w"), "measurement", "event_type", "severity") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select(F.col("w.start").alias("window_start"), "measurement", "event_type", "severity", "n")


def dashboard_event_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    path = out or work_dir(spark, "dashboard_event_counts")
    counts = dashboard_counts(base.event_table(spark, root, stream=True))
    log = Changelog(f"{path}/counts", ["window_start", "measurement", "event_type", "severity"], counts)
    _finish(run_to_changelog(counts, log, f"{path}/checkpoint"))
    return log.read(spark)


def login_bursts(journal_records: DataFrame) -> DataFrame:
    """Failed logins per (host, address, 10-minute window), each line once."""
    fails = journal_records.filter((F.col("event_type") == "ssh_failed_login") & F.col("src_ip").isNotNull())
    fails = fails.dropDuplicates(IDENTITY)
    return fails.groupBy("host", "src_ip", F.window("ingest_ts", "10 minutes").alias("w")) \
        .agg(F.count(F.lit(1)).alias("attempts")) \
        .select("host", "src_ip", F.col("w.start").alias("window_start"), "attempts")


def failed_login_bursts(spark: SparkSession, root: str, out: str | None = None, min_attempts: int = 5) -> DataFrame:
    """Addresses with at least ``min_attempts`` failed logins on a host in 10 minutes."""
    path = out or work_dir(spark, "failed_login_bursts")
    bursts = login_bursts(base.journal_events(spark, root, stream=True))
    log = Changelog(f"{path}/windows", ["host", "src_ip", "window_start"], bursts)
    _finish(run_to_changelog(bursts, log, f"{path}/checkpoint"))
    return log.read(spark).filter(F.col("attempts") >= min_attempts)


def address_sightings(journal_records: DataFrame) -> DataFrame:
    """Per (address, host): first and last sighting, events and failures."""
    rows = journal_records.filter(F.col("src_ip").isNotNull()).dropDuplicates(IDENTITY)
    failure = F.col("event_type").isin("ssh_failed_login", "ssh_invalid_user")
    return rows.groupBy("src_ip", "host").agg(
        F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"), F.count_if(failure).alias("failures"))


def address_totals(sightings: DataFrame) -> DataFrame:
    """Per address, over all its hosts."""
    return sightings.groupBy("src_ip").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"), F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("hosts"))


def attacker_first_seen(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-address first and last sighting, event, failure and host counts, upserted from the stream.

    The stream counts by address and host, which spreads an address seen everywhere; each
    batch then upserts the addresses it touched.
    """
    path = out or work_dir(spark, "attacker_first_seen")
    sightings = address_sightings(base.journal_events(spark, root, stream=True))
    by_host = Changelog(f"{path}/sightings", ["src_ip", "host"], sightings)
    addresses = Changelog(f"{path}/addresses", ["src_ip"], address_totals(sightings))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        by_host.write_batch(batch, batch_id)
        touched = by_host.written(spark, batch_id).select("src_ip").distinct()
        addresses.write_batch(address_totals(by_host.read(spark).join(touched, "src_ip", "left_semi")), batch_id)

    _finish(sightings.writeStream.outputMode("update").option("checkpointLocation", f"{path}/checkpoint")
            .foreachBatch(upsert).trigger(availableNow=True).start())
    return addresses.read(spark)


def audit_event_stream_assembly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Multi-line audit events reassembled as their records arrive."""
    path = out or work_dir(spark, "audit_event_stream_assembly")
    keys = ["host", "origin", "serial", "event_ts"]
    records = base.audit_events(spark, root, stream=True)
    records = records.filter(F.col("raw").rlike(AUDIT_EVENT_PATTERN)).dropDuplicates(IDENTITY)
    events = assemble_audit_events(records).select(*keys, "n_records", "record_types", "exe", "args")
    log = Changelog(f"{path}/events", keys, events)
    _finish(run_to_changelog(events, log, f"{path}/checkpoint"))
    return log.read(spark).select(*keys, "n_records", "record_types", "exe", "args")


def collection_progress(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Up to which byte was each log file read without a gap, day by day?"""
    path = out or work_dir(spark, "collection_progress")
    tables = {"bash": "shell_lines", "auditd": "audit_lines", "journal": "journal_lines"}
    lines = reduce(DataFrame.unionByName, (stream_table(spark, root, table).withColumn("source", F.lit(source)) for source, table in tables.items()))
    days = file_coverage(spark, lines)
    log = Changelog(f"{path}/days", [*FILE, "day"], days)
    _finish(run_to_changelog(days, log, f"{path}/checkpoint"))
    return log.read(spark)


def live_break_in_alerts(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """SSH logins after which that user ran dangerous commands on the host, and how far they got.

    Late lines correct the alerts they touch; an alert that they take back disappears.
    """
    path = out or work_dir(spark, "live_break_in_alerts")
    journal, shell = (stream_table(spark, root, table, max_files_per_trigger) for table in ("linked_journal_lines", "linked_shell_lines"))
    copies = first_copies(watched_lines(journal, shell))
    lines = Changelog(f"{path}/lines", [*LINE, "hour"], by_hour(copies))
    logins = Changelog(f"{path}/logins", LINE, break_ins(spark.createDataFrame([], by_hour(copies).schema)))

    def correct(batch: DataFrame, batch_id: int) -> None:
        lines.write_batch(by_hour(batch), batch_id)
        touched = lines.written(spark, batch_id).select("host", "hour").distinct()
        first, last = touched.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        # A line concerns logins of its own hour and the one before; these need the lines of their hour and the next.
        asked = touched.select("host", F.explode(F.array(F.col("hour") - 1, "hour")).alias("hour")).distinct()
        needed = asked.select("host", F.explode(F.array("hour", F.col("hour") + 1)).alias("hour")).distinct()
        near = lines.read(spark).where(F.col("hour").between(first - 1, last + 1)).join(needed, ["host", "hour"], "left_semi")
        logins.write_batch(break_ins(near.where("current")).join(asked, ["host", "hour"], "left_semi"), batch_id)

    _finish(copies.writeStream.outputMode("update").option("checkpointLocation", f"{path}/checkpoint")
            .foreachBatch(correct).trigger(availableNow=True).start())
    return logins.read(spark).where("critical > 0").select(
        "line_id", "host", "user", "src_ip", "login_at", "critical", "download_at", "privilege_at", "persistence_at")
