"""Cross-source normalization into one flat event table.

The event table is the union of every measurement's tags and fields plus
``measurement``, ``source`` and ``ingest_ts``; a column that does not apply
to a row is null.  ``normalize_envelopes`` dispatches on the collector label
with one CASE per output column, so a mixed stream is normalized in a
single scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import strip
from logsift.operators import audit, journal, shell

GENERIC = "generic_log"
KNOWN_SOURCES = {"bash": shell.MEASUREMENT, "auditd": audit.MEASUREMENT, "journal": journal.MEASUREMENT}

# Event-table columns and their types under the typed profile.
EVENT_COLUMNS: list[tuple[str, str]] = [
    ("measurement", "string"), ("source", "string"), ("ingest_ts", "timestamp"),
    ("event_type", "string"), ("severity", "string"), ("action", "string"),
    ("audit_event_id", "string"), ("service", "string"), ("command", "string"),
    ("url", "string"), ("message", "string"), ("raw", "string"),
    ("uid", "bigint"), ("auid", "bigint"), ("pid", "bigint"), ("ppid", "bigint"),
    ("exe", "string"), ("comm", "string"), ("syscall", "bigint"), ("cwd", "string"),
    ("addr", "string"), ("terminal", "string"), ("success", "string"), ("path", "string"),
    ("key", "string"), ("args", "string"), ("user", "string"), ("src_ip", "string"),
    ("session_id", "bigint"),
]
INTEGER_COLUMNS = {"uid", "auid", "pid", "ppid", "syscall", "session_id"}


def event_schema(profile: str = "typed") -> list[tuple[str, str]]:
    """Event-table columns; under ``lenient`` the integer ids are text."""
    if profile == "typed":
        return list(EVENT_COLUMNS)
    return [(c, "string" if c in INTEGER_COLUMNS else t) for c, t in EVENT_COLUMNS]


def to_event_table(df: DataFrame, keys: list[str], profile: str = "typed") -> DataFrame:
    """Project ``keys`` plus every event column, typed, null where absent."""
    have = set(df.columns)
    cols = [F.col(k) for k in keys]
    for name, typ in event_schema(profile):
        cols.append((F.col(name) if name in have else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


def stamp_time(df: DataFrame, at: str | Column | None = None) -> DataFrame:
    """Set ``ingest_ts`` to ``at`` (a column) or the processing time.

    The processing time is one value per query (or micro-batch).  Encoders
    write it as epoch nanoseconds: ``unix_micros(ingest_ts) * 1000``.
    """
    if at is None:
        ts = F.current_timestamp()
    else:
        ts = F.col(at) if isinstance(at, str) else at
    return df.withColumn("ingest_ts", ts.cast("timestamp"))


def time_ns(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)


def is_known(source: Column) -> Column:
    return source.isin(list(KNOWN_SOURCES))


def normalize_generic(df: DataFrame) -> DataFrame:
    """Wrap envelopes of unknown collectors as ``generic_log`` records.

    ``source`` and ``message`` are copied unchanged (not stripped).
    """
    return df.filter(~F.coalesce(is_known(F.col("source")), F.lit(False))).withColumns({
        "measurement": F.lit(GENERIC),
        "event_type": F.lit("generic"),
    })


def normalize_envelopes(df: DataFrame, profile: str = "typed", unknown: str = "drop",
                        anchored: bool = False) -> DataFrame:
    """Normalize a mixed envelope stream, dispatching on the exact source.

    The message (null read as '') is stripped and normalized by the
    matching per-log rules; rows those rules reject are dropped.  Unknown or
    null sources are dropped, or with ``unknown='generic'`` wrapped as
    ``generic_log`` records.  All other input columns pass through.
    """
    if unknown not in ("drop", "generic"):
        raise ValueError("unknown must be 'drop' or 'generic'")
    src = F.col("source")
    is_bash, is_audit, is_journal = (src == "bash"), (src == "auditd"), (src == "journal")
    known = F.coalesce(is_known(src), F.lit(False))

    m, lc, rt = "__msg", "__lc", "__rt"
    out = df.withColumn(m, strip(F.coalesce(F.col("message"), F.lit(""))))
    out = out.withColumn(lc, F.when(is_bash | is_journal, F.lower(F.col(m))))
    out = out.withColumn(rt, F.when(is_audit, audit.record_type(F.col(m))))

    audit_keep = audit.audit_keep(F.col(rt)) if profile == "typed" else audit.useful_keep(F.col(rt))
    keep = (
        F.when(is_bash, shell.shell_keep(F.col(m)))
        .when(is_audit, audit_keep)
        .when(is_journal, journal.journal_keep(F.col(lc), profile))
        .otherwise(F.lit(unknown == "generic"))
    )
    out = out.filter(keep)

    branches = {
        "bash": shell.shell_columns(F.col(m)),
        "auditd": audit.audit_columns(F.col(m), F.col(rt), profile, anchored),
        "journal": journal.journal_columns(F.col(m), F.col(lc), profile),
    }
    generic = {"measurement": F.lit(GENERIC), "event_type": F.lit("generic"), "message": F.col("message")}
    names = []
    for branch in branches.values():
        names += [n for n in branch if n not in names]
    cols = {}
    for name in names:
        expr = None
        for label, branch in branches.items():
            if name in branch:
                cond = src == label
                expr = F.when(cond, branch[name]) if expr is None else expr.when(cond, branch[name])
        if unknown == "generic" and name in generic:
            expr = expr.when(~known, generic[name])
        cols[name] = expr
    out = out.withColumns(cols).drop(m, lc, rt)
    return out
