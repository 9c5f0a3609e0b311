"""Audit projections: record header, fields, arguments, severity and action.

Two extraction profiles exist.  ``typed`` uses strict patterns and casts the
numeric ids to BIGINT; ``lenient`` accepts quoted or bare values, including
the symbolic values of interpreted exports, and keeps every field as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import rules as R
from logsift.functions.text import WS, bind, first_match, to_long
from logsift.functions.times import micros_to_timestamp

MEASUREMENT = "auditd_log"

RECORD_TYPE = r"type=([A-Z_]+)"
SERIAL_TYPED = r"msg=audit\([0-9.]+:(\d+)\)"
SERIAL_LENIENT = r"msg=audit\([0-9]+\.[0-9]+:(\d+)\)"

# Typed patterns: output column -> (pattern, cast to BIGINT).
TYPED_FIELDS: dict[str, tuple[str, bool]] = {
    "uid": (r"uid=(\d+)", True),
    "auid": (r"auid=(\d+)", True),
    "pid": (r"pid=(\d+)", True),
    "ppid": (r"ppid=(\d+)", True),
    "exe": (r'exe="([^"]+)"', False),
    "comm": (r'comm="([^"]+)"', False),
    "syscall": (r"syscall=(\d+)", True),
    "cwd": (r'cwd="([^"]+)"', False),
    "addr": (rf"addr=([^{WS}]+)", False),
    "terminal": (rf"terminal=([^{WS}]+)", False),
    "success": (rf"success=([^{WS}]+)", False),
    "path": (r'name="([^"]+)"', False),
    "key": (r'key="([^"]+)"', False),
}

# Lenient keys: output column -> key in the line; the value is quoted or bare.
LENIENT_KEYS: dict[str, str] = {
    "uid": "uid", "auid": "auid", "pid": "pid", "ppid": "ppid", "exe": "exe", "comm": "comm",
    "syscall": "syscall", "cwd": "cwd", "addr": "addr", "terminal": "terminal",
    "success": "success", "path": "name", "key": "key",
}
FIELD_ORDER = ["uid", "auid", "pid", "ppid", "exe", "comm", "syscall", "cwd", "addr",
               "terminal", "success", "path", "key"]
INTEGER_FIELDS = ["uid", "auid", "pid", "ppid", "syscall"]

# A key "anchored" at a word start: not preceded by a letter, digit, '_' or '-'.
ANCHOR = r"(?<![\p{L}\p{N}_\-])"


def _kv_pattern(key: str) -> str:
    return key + rf'="?([^"{WS}]+)"?'


def record_type(raw: Column) -> Column:
    return first_match(raw, RECORD_TYPE)


def record_time(raw: Column) -> Column:
    """When a record was made: from its epoch seconds and milliseconds, null without them."""
    header = r"msg=audit\((\d+)\.(\d{3}):"
    seconds, millis = (F.regexp_extract(raw, header, g).try_cast("bigint") for g in (1, 2))
    return micros_to_timestamp(F.try_add(F.try_multiply(seconds, F.lit(1_000_000)), millis * 1000))


def interpreted_time(raw: Column) -> Column:
    """When a record of an interpreted export was made, its date and time read in the session's zone."""
    return F.try_to_timestamp(F.regexp_extract(raw, r"msg=audit\((\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\.\d{3})", 1), F.lit("MM/dd/yyyy HH:mm:ss.SSS"))


def anchored_number(raw: Column, key: str) -> Column:
    """The whole number after ``key=`` at a word start; null without one or beyond 64 bits."""
    return to_long(first_match(raw, rf"{ANCHOR}{key}=(\d+)"))


def audit_severity(rtype: Column) -> Column:
    return R.by_value(rtype, R.AUDIT_SEVERITY, R.AUDIT_DEFAULT_SEVERITY)


def audit_action(rtype: Column) -> Column:
    return R.lookup(rtype, R.AUDIT_ACTIONS)


def audit_fields(raw: Column, profile: str = "typed", anchored: bool = False) -> dict[str, Column]:
    """The thirteen audit fields as columns, in ``FIELD_ORDER``."""
    prefix = ANCHOR if anchored else ""
    out = {}
    for name in FIELD_ORDER:
        if profile == "typed":
            pattern, is_int = TYPED_FIELDS[name]
            value = first_match(raw, prefix + pattern)
            out[name] = to_long(value) if is_int else value
        else:
            out[name] = first_match(raw, prefix + _kv_pattern(LENIENT_KEYS[name]))
    return out


def arguments(raw: Column, profile: str = "typed") -> Column:
    """Rebuild ``a0 .. a{argc-1}`` into one space-joined string, or null.

    Each index takes its leftmost match; indexes at or past ``argc`` and
    misses are skipped.  The work is bounded by the matches present in the
    line, never by the (possibly forged) ``argc`` value: a zero-width
    lookahead lists every position where an ``a<digits>=`` token starts,
    indexes are compared to ``argc`` as canonical digit strings, and the
    first occurrence of each index is kept after sorting.
    """
    value = r'"([^"]+)"' if profile == "typed" else rf'"?([^"{WS}]+)'
    token = rf"(?=a(\d+)={value})"
    idx = F.call_function("regexp_extract_all", raw, F.lit(token), F.lit(1))
    val = F.call_function("regexp_extract_all", raw, F.lit(token), F.lit(2))
    argc = F.regexp_extract(raw, r"argc=(\d+)", 1)
    argc_digits = F.ltrim(argc, F.lit("0"))
    n = F.length(argc_digits)

    def _below_argc(x: Column) -> Column:
        canonical = (x["idx"] == F.lit("0")) | ~x["idx"].startswith("0")
        shorter = F.length(x["idx"]) < n
        same_len_less = (F.length(x["idx"]) == n) & (x["idx"] < argc_digits)
        return canonical & (shorter | same_len_less)

    cands = F.filter(
        F.transform(
            F.arrays_zip(idx.alias("idx"), val.alias("val")),
            lambda x, i: F.struct(
                F.length(x["idx"]).alias("len"), x["idx"].alias("idx"), i.alias("pos"), x["val"].alias("val")
            ),
        ),
        _below_argc,
    )
    def _firsts(ordered: Column) -> Column:
        kept = F.filter(ordered, lambda x, i: (i == 0) | (F.get(ordered, i - 1)["idx"] != x["idx"]))
        return F.transform(kept, lambda x: x["val"])

    return F.nullif(F.array_join(bind(F.array_sort(cands), _firsts), " "), F.lit(""))


def audit_keep(rtype: Column) -> Column:
    return rtype.isNotNull()


def useful_keep(rtype: Column, types=R.USEFUL_AUDIT_TYPES) -> Column:
    return rtype.isin(list(types))


def audit_columns(raw: Column, rtype: Column, profile: str = "typed", anchored: bool = False) -> dict[str, Column]:
    """Output columns of an ``auditd_log`` record from a stripped line and its type."""
    cols = {
        "measurement": F.lit(MEASUREMENT),
        "event_type": F.lower(rtype),
        "severity": audit_severity(rtype),
        "action": audit_action(rtype),
        "audit_event_id": first_match(raw, SERIAL_TYPED if profile == "typed" else SERIAL_LENIENT),
        "raw": raw,
    }
    cols.update(audit_fields(raw, profile, anchored))
    cols["args"] = arguments(raw, profile)
    return cols


def extract_audit_header(df: DataFrame, message: str = "message") -> DataFrame:
    """Keep typed lines; add ``record_type``, ``event_type`` and both serial forms."""
    raw = F.col(message)
    return (
        df.withColumn("record_type", record_type(raw))
        .filter(audit_keep(F.col("record_type")))
        .withColumns({
            "event_type": F.lower(F.col("record_type")),
            "audit_event_id": first_match(raw, SERIAL_TYPED),
            "audit_event_id_lenient": first_match(raw, SERIAL_LENIENT),
        })
    )


def drop_untyped_audit(df: DataFrame, message: str = "message") -> DataFrame:
    """Reject audit lines with no ``type=`` record type; add ``record_type``."""
    return df.withColumn("record_type", record_type(F.col(message))).filter(F.col("record_type").isNotNull())


def keep_useful_audit(df: DataFrame, types=R.USEFUL_AUDIT_TYPES, message: str = "message") -> DataFrame:
    """Keep only records whose exact type is in ``types``; add ``record_type``."""
    return df.withColumn("record_type", record_type(F.col(message))).filter(useful_keep(F.col("record_type"), types))


def extract_audit_fields(df: DataFrame, anchored: bool = False, message: str = "message") -> DataFrame:
    """Add the thirteen typed fields (five as BIGINT)."""
    return df.withColumns(audit_fields(F.col(message), "typed", anchored))


def extract_key_values(df: DataFrame, anchored: bool = False, message: str = "message") -> DataFrame:
    """Add the thirteen lenient fields, all as strings."""
    return df.withColumns(audit_fields(F.col(message), "lenient", anchored))


def rebuild_arguments(df: DataFrame, message: str = "message") -> DataFrame:
    """Add ``args`` (typed) and ``args_lenient``."""
    raw = F.col(message)
    return df.withColumns({"args": arguments(raw, "typed"), "args_lenient": arguments(raw, "lenient")})


def grade_audit(df: DataFrame) -> DataFrame:
    return df.withColumn("severity", audit_severity(F.col("record_type")))


def label_audit_actions(df: DataFrame) -> DataFrame:
    return df.withColumn("action", audit_action(F.col("record_type")))


def normalize_audit(df: DataFrame, profile: str = "typed", anchored: bool = False,
                    message: str = "message") -> DataFrame:
    """Stripped audit lines to ``auditd_log`` records.

    ``typed`` keeps every line with a record type; ``lenient`` keeps only
    the useful types.  Lines of one event stay separate rows sharing
    ``audit_event_id``.
    """
    rt = "__record_type"
    keep = audit_keep(F.col(rt)) if profile == "typed" else useful_keep(F.col(rt))
    out = df.withColumn(rt, record_type(F.col(message))).filter(keep)
    out = out.withColumns(audit_columns(F.col(message), F.col(rt), profile, anchored)).drop(rt)
    return out.drop(message) if message != "raw" else out
