"""Incremental maintenance of the event table and process ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.windows import rows_around
from logsift.operators.audit import record_time
from logsift.operators.normalize import to_event_table
from logsift.plans import base
from logsift.session import work_dir
from logsift.sinks.snapshots import SnapshotTable
from logsift.sources.tables import read_table

IDENTITY = ["host", "origin", "byte_offset", "measurement"]


def earliest_per_identity(df: DataFrame) -> DataFrame:
    """One row per line identity: the earliest read (then the smallest line id)."""
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("ingest_ts"), F.col("line_id"))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def identity_table(path: str) -> SnapshotTable:
    """The event table keyed by line identity, keeping each identity's earliest read."""
    return SnapshotTable(path, earliest_per_identity, IDENTITY, ["ingest_ts", "line_id"], "byte_offset")


def landed_events(lines: dict[str, DataFrame]) -> DataFrame:
    """Typed event rows (with ``byte_offset``) from raw line frames of the three logs."""
    keys = ["line_id", "host", "origin", "byte_offset"]
    parts = [to_event_table(base.shell_records(lines["shell_lines"]), keys),
             to_event_table(base.audit_records(lines["audit_lines"]), keys),
             to_event_table(base.journal_records(lines["journal_lines"]), keys)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_landed(spark: SparkSession, table: SnapshotTable, lines: dict[str, DataFrame]) -> int:
    """Merge newly landed raw lines into the event table keyed by line identity."""
    return table.merge(spark, landed_events(lines))


def event_table_merge(spark: SparkSession, root: str, out: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the logs into the event table in ``batches`` landed_at intervals, in order.

    Replays and batch boundaries do not change the final table: every
    identity keeps its earliest read.
    """
    path = out or work_dir(spark, "event_table_merge")
    table = identity_table(path)
    names = ["shell_lines", "audit_lines", "journal_lines"]
    frames = {n: read_table(spark, root, n) for n in names}
    times = frames["shell_lines"].select("landed_at")
    for n in names[1:]:
        times = times.unionByName(frames[n].select("landed_at"))
    b = times.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if b["lo"] is not None:
        step = (b["hi"] - b["lo"]) / batches
        edges = [b["lo"] + i * step for i in range(batches)]
        for low, high in zip(edges, [*edges[1:], None]):
            # Plain ranges, so that the scan skips files and row groups of other times.
            landed = F.col("landed_at") >= low if high is None else (F.col("landed_at") >= low) & (F.col("landed_at") < high)
            merge_landed(spark, table, {n: frames[n].filter(landed) for n in names})
    result = table.read(spark)
    if result is None:
        result = landed_events({n: frames[n].limit(0) for n in names})
    return result.select("line_id", "host", "origin", "byte_offset", "measurement", "ingest_ts", "event_type",
                         "severity")


def processes(records: DataFrame) -> DataFrame:
    """One row per process: host, pid, parent's pid, program, when first seen, and its parent process.

    Process ids are reused, so a pid under another parent is another process.  Its
    ``parent`` is the latest one of the parent's pid seen before it, null if the logs have
    none.  ``records`` must be extracted with anchored keys, so that ``pid`` and ``ppid``
    are the record's own values.
    """
    calls = records.withColumn("at", F.coalesce(record_time(F.col("raw")), "ingest_ts")).filter((F.col("event_type") == "syscall") & F.col("pid").isNotNull())
    found = calls.groupBy("host", "pid", "ppid").agg(F.min("at").alias("started"), F.max(F.struct("at", "line_id", "exe"))["exe"].alias("exe"))
    children = found.withColumnsRenamed({"pid": "own_pid"}).withColumns({"pid": F.col("ppid"), "at": F.col("started") - F.expr("interval 1 microsecond")})
    parents = found.select("host", "pid", F.col("started").alias("at"), "ppid")
    linked = rows_around(children, parents, ["host", "pid"], "at", ["ppid"], 86_400)
    parent = F.when(F.col("earlier").isNotNull(), F.struct(F.col("host"), F.col("pid"), F.col("earlier.ppid").alias("ppid")))
    return linked.select("host", F.col("own_pid").alias("pid"), "ppid", "exe", "started", parent.alias("parent"))


def ancestry(nodes: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Chains of ancestors, from the parent to the oldest known.

    Each round joins every process with the one at the end of its known chain, which
    doubles the chain.  Each round is checkpointed to cut lineage.
    """
    ppid = F.col("ppid")
    state = nodes.select("host", "pid", "ppid", "exe", "started", F.array_compact(F.array(ppid)).alias("ancestors"), F.col("parent").alias("end"))
    for _ in range(max_rounds):
        if state.filter("end is not null").isEmpty():
            break
        known = state.select(*(F.col(c).alias(f"k_{c}") for c in ("host", "pid", "ppid", "ancestors", "end")))
        at_end = (F.col("end.host") == F.col("k_host")) & (F.col("end.pid") == F.col("k_pid")) & F.col("end.ppid").eqNullSafe(F.col("k_ppid"))
        more = F.coalesce("k_ancestors", F.array().cast("array<bigint>"))
        state = state.join(known, at_end, "left").select(
            "host", "pid", "ppid", "exe", "started", F.concat("ancestors", more).alias("ancestors"), F.col("k_end").alias("end")).checkpoint()
    else:
        raise RuntimeError(f"chains not complete after {max_rounds} rounds")
    return state.select("host", "pid", "ppid", "exe", "started", "ancestors", F.size("ancestors").cast("bigint").alias("depth"),
                        F.coalesce(F.try_element_at("ancestors", F.lit(-1)), "pid").alias("root_pid"))


def process_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Which processes started which, up to the oldest ancestor the audit log knows."""
    records = base.audit_records(read_table(spark, root, "audit_lines"), anchored=True)
    return ancestry(processes(records))
