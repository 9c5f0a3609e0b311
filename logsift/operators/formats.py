"""Wire formats: JSON payloads and documents, and line protocol, both ways.

Events stay typed columns until a sink; these operators encode them as
text, or decode received text back into rows.  Everything is built from
``to_json``, variant parsing and regexes, so it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import times
from logsift.functions.text import WHITESPACE_CHARS, bind

JSON_OPTS = {"ignoreNullFields": "false"}

# Payload fields (tags travel in the topic), per measurement.
PAYLOAD_FIELDS: Mapping[str, Sequence[str]] = {
    "bash_history": ["command", "url"],
    "auditd_log": ["raw", "uid", "auid", "pid", "ppid", "exe", "comm", "syscall", "cwd", "addr",
                   "terminal", "success", "path", "key", "args"],
    "systemd_journald": ["message", "pid", "user", "src_ip", "session_id"],
    "generic_log": ["message"],
}

# Self-describing document layout: (tags, fields) per measurement.
DOCUMENT_LAYOUT: Mapping[str, tuple[Sequence[str], Sequence[str]]] = {
    "bash_history": (["event_type"], ["command", "severity", "url"]),
    "auditd_log": (["event_type", "audit_event_id"], ["severity", "action", *PAYLOAD_FIELDS["auditd_log"]]),
    "systemd_journald": (["event_type", "service"], ["severity", "message", "pid", "user", "src_ip", "session_id"]),
    "generic_log": (["source", "event_type"], ["message"]),
}

# Line-protocol measurement spelling, where it differs from the event table's.
LP_MEASUREMENT: Mapping[str, str] = {"systemd_journald": "systemd-journald"}


def _ns(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)


def _by_measurement(builders: Mapping[str, Column], measurement: Column | None = None) -> Column:
    m = F.col("measurement") if measurement is None else measurement
    expr = None
    for name, value in builders.items():
        expr = F.when(m == name, value) if expr is None else expr.when(m == name, value)
    return expr


def encode_payloads(df: DataFrame, fields: Mapping[str, Sequence[str]] = PAYLOAD_FIELDS) -> DataFrame:
    """Add ``payload``: JSON ``{"time": ns, "fields": {...}}`` with nulls kept."""
    have = set(df.columns)
    builders = {
        m: F.to_json(F.struct(_ns(F.col("ingest_ts")).alias("time"),
                              F.struct(*[F.col(c) for c in cols]).alias("fields")), JSON_OPTS)
        for m, cols in fields.items() if set(cols) <= have
    }
    return df.withColumn("payload", _by_measurement(builders))


def encode_documents(df: DataFrame, layout=DOCUMENT_LAYOUT) -> DataFrame:
    """Add ``document``: JSON ``{"measurement", "time", "tags", "fields"}``, nulls kept."""
    builders = {}
    have = set(df.columns)
    for m, (tags, fields) in layout.items():
        if not set(tags) | set(fields) <= have:
            continue
        builders[m] = F.to_json(F.struct(
            F.lit(m).alias("measurement"),
            _ns(F.col("ingest_ts")).alias("time"),
            F.struct(*[F.col(c) for c in tags]).alias("tags"),
            F.struct(*[F.col(c) for c in fields]).alias("fields"),
        ), JSON_OPTS)
    return df.withColumn("document", _by_measurement(builders))


# ---------------------------------------------------------------- line protocol

def lp_escape_tag(v: Column) -> Column:
    """Backslash-escape comma, '=' and space in a tag value."""
    return F.regexp_replace(v, r"([,= ])", r"\\$1")


def lp_escape_string(v: Column) -> Column:
    """Double backslashes, escape '"', and turn LF and CR into spaces."""
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.translate(v, "\n\r", "  ")


def _quote(v: Column) -> Column:
    return F.concat(F.lit('"'), v, F.lit('"'))


def _field(name: str, rendered: Column) -> Column:
    return F.concat(F.lit(name + "="), rendered)


def _digits_or_string(v: Column) -> Column:
    """ASCII-digit text is written as an integer, anything else as a string."""
    return F.when(v.rlike(r"^[0-9]+\z"), F.concat(v, F.lit("i"))).otherwise(_quote(lp_escape_string(v)))


def _line(measurement: str, tags: list[Column], fields: list[Column]) -> Column:
    head = F.concat_ws(",", F.lit(measurement), *tags)
    return F.concat(head, F.lit(" "), F.concat_ws(",", *fields))


def _tag(name: str, v: Column, escape: bool) -> Column:
    return F.when(v.isNotNull(), F.concat(F.lit(name + "="), lp_escape_tag(v) if escape else v))


def line_protocol_builders(verbatim: bool = False) -> dict[str, Column]:
    c = F.col
    esc = not verbatim
    none = F.lit("None")

    def opt(name, rendered):  # a field omitted when its value is null
        return F.when(c(name).isNotNull(), _field(name, rendered))

    def qstr(name):
        return opt(name, _quote(lp_escape_string(c(name))))

    def quote_only(name):
        return opt(name, _quote(F.replace(c(name), F.lit('"'), F.lit('\\"'))))

    shell_fields = [qstr("command"), qstr("severity"), quote_only("url") if verbatim else qstr("url")]
    shell = _line("bash_history", [_tag("event_type", c("event_type"), esc)], shell_fields)

    audit_tags = [_tag("event_type", c("event_type"), esc), _tag("audit_event_id", c("audit_event_id"), esc)]
    audit_fields = [qstr("severity")]
    audit_fields.append(_field("action", _quote(F.coalesce(c("action"), none))) if verbatim else qstr("action"))
    for name in PAYLOAD_FIELDS["auditd_log"]:
        if name == "args" and verbatim:
            audit_fields.append(F.when(F.length(c("args")) > 0, _field("args", c("args"))))
        else:
            audit_fields.append(opt(name, _digits_or_string(c(name))))
    audit = _line("auditd_log", audit_tags, audit_fields)

    journal_tags = [_tag("event_type", c("event_type"), esc), _tag("service", c("service"), esc)]
    if verbatim:
        journal_fields = [qstr("severity"), _field("message", _quote(F.coalesce(c("message"), none)))]
        journal_fields += [_field(n, _quote(F.coalesce(c(n).cast("string"), none)))
                           for n in ["pid", "user", "src_ip", "session_id"]]
    else:
        journal_fields = [qstr(n) for n in ["severity", "message"]]
        journal_fields += [opt(n, _quote(lp_escape_string(c(n).cast("string"))))
                           for n in ["pid", "user", "src_ip", "session_id"]]
    journal = _line(LP_MEASUREMENT["systemd_journald"], journal_tags, journal_fields)

    generic_tags = [_tag("source", c("source"), esc), F.lit("event_type=generic"), F.lit("severity=info")]
    generic = _line("generic_log", generic_tags, [quote_only("message") if verbatim else qstr("message")])
    return {"bash_history": shell, "auditd_log": audit, "systemd_journald": journal, "generic_log": generic}


def encode_line_protocol(df: DataFrame, verbatim: bool = False) -> DataFrame:
    """Add ``line``: the record as line protocol, without a timestamp.

    The default escapes every value and omits nulls.  ``verbatim=True``
    reproduces the original writer byte for byte, including its malformed
    output (unescaped tags and journal messages, bare ``args``, ``"None"``).
    """
    return df.withColumn("line", _by_measurement(line_protocol_builders(verbatim)))


# Line-protocol grammar pieces (Java regex; possessive where backtracking is
# never needed, so 30 kB values cannot overflow the regex stack).
_ESC_TOKEN = r"(?:[^,=\\ ]++|\\.)++"
_MEAS = r"(?:[^,\\ ]++|\\.)++"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INT = r"[+-]?[0-9]+i"
_FLOAT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_BOOL = r"(?:true|false)"
_VALUE = rf"(?:{_STRING}|{_INT}|{_FLOAT}|{_BOOL})"
_FIELD = rf"{_ESC_TOKEN}={_VALUE}"
LP_LINE = (rf"(?s)^({_MEAS})((?:,{_ESC_TOKEN}={_ESC_TOKEN})*+) ({_FIELD}(?:,{_FIELD})*+)"
           rf"(?: ([+-]?[0-9]+))?\z")
_TAG_PAIR = rf"(?s),({_ESC_TOKEN})=({_ESC_TOKEN})"
_FIELD_PAIR = rf"(?s)({_ESC_TOKEN})=({_VALUE})(?:,|\z)"


def _unescape_token(v: Column) -> Column:
    return F.regexp_replace(v, r"(?s)\\([,= ])", "$1")


def field_text(v: Column) -> Column:
    """Field value as map text: strings unquoted and unescaped, integers without suffix."""
    is_str = v.startswith('"')
    inner = F.regexp_replace(F.substring(v, F.lit(2), F.length(v) - F.lit(2)), r'(?s)\\(["\\])', "$1")
    is_int = v.rlike(r"^[+-]?[0-9]+i\z")
    return F.when(is_str, inner).when(is_int, F.substring(v, F.lit(1), F.length(v) - F.lit(1))).otherwise(v)


def _last_wins_map(keys: Column, values: Column) -> Column:
    """Map from parallel arrays, keeping the last value of a repeated key.

    Distinct keys (the usual case) build the map directly; only a line with
    a repeated key pays for the de-duplication.
    """
    def _last_wins(entries: Column) -> Column:
        return bind(F.transform(entries, lambda e: e["k"]), lambda rev_keys: F.map_from_entries(F.reverse(
            F.filter(entries, lambda e, i: F.array_position(rev_keys, e["k"]) == i + 1))))

    reversed_entries = F.reverse(F.arrays_zip(keys.alias("k"), values.alias("v")))
    distinct = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(distinct, F.map_from_arrays(keys, values)).otherwise(bind(reversed_entries, _last_wins))


def is_lp_blank_or_comment(line: Column) -> Column:
    return (F.length(F.btrim(line, F.lit(WHITESPACE_CHARS))) == 0) | line.startswith("#")


def _lp_parts(line: Column) -> tuple[Column, Column, Column, Column, Column]:
    """(ok, measurement, tag part, field part, timestamp) of a line in one regex pass.

    ``regexp_replace`` rewrites a matching line into its four groups joined
    by NUL, so the grammar is evaluated once per line.  A line that already
    holds a NUL cannot use that separator and takes the group-by-group path.
    """
    sep = "\u0000"
    packed = F.regexp_replace(line, LP_LINE, "$1" + sep + "$2" + sep + "$3" + sep + "$4")
    parts = F.split(packed, sep, 4)
    has_nul = line.contains(sep)
    ok = F.when(has_nul, line.rlike(LP_LINE)).otherwise(packed.contains(sep))

    def part(i: int) -> Column:
        return F.when(has_nul, F.regexp_extract(line, LP_LINE, i + 1)).otherwise(F.get(parts, i))

    return ok, part(0), part(1), part(2), part(3)


def decode_line_protocol(df: DataFrame, col: str = "line", verbatim: bool = False) -> DataFrame:
    """Parse line protocol into ``measurement``, ``tags``, ``fields``, ``time_ns``.

    Blank and ``#`` lines are skipped.  ``malformed`` is true when the line
    breaks the grammar; then ``measurement``, ``tags`` and ``fields`` are null.
    Map values are text: strings unquoted and unescaped, integers without
    their ``i``; ``verbatim`` leaves field values as written, which tells their
    types.  One trailing LF is removed first.
    """
    work, parsed = "__lp", "__parts"
    out = df.filter(~is_lp_blank_or_comment(F.col(col))).withColumn(
        work, F.regexp_replace(F.col(col), r"\n\z", ""))
    ok, meas, tag_part, field_part, ts = _lp_parts(F.col(work))
    out = out.withColumn(parsed, F.struct(ok.alias("ok"), meas.alias("meas"), tag_part.alias("tags"),
                                          field_part.alias("fields"), ts.alias("ts")))
    p = F.col(parsed)
    tag_keys = F.transform(F.call_function("regexp_extract_all", p["tags"], F.lit(_TAG_PAIR), F.lit(1)),
                           _unescape_token)
    tag_vals = F.transform(F.call_function("regexp_extract_all", p["tags"], F.lit(_TAG_PAIR), F.lit(2)),
                           _unescape_token)
    f_keys = F.transform(F.call_function("regexp_extract_all", p["fields"], F.lit(_FIELD_PAIR), F.lit(1)),
                         _unescape_token)
    f_vals = F.transform(F.call_function("regexp_extract_all", p["fields"], F.lit(_FIELD_PAIR), F.lit(2)),
                         (lambda v: v) if verbatim else field_text)
    good = p["ok"]
    return out.withColumns({
        "malformed": ~good,
        "measurement": F.when(good, _unescape_token(p["meas"])),
        "tags": F.when(good, _last_wins_map(tag_keys, tag_vals)),
        "fields": F.when(good, _last_wins_map(f_keys, f_vals)),
        "time_ns": F.when(good & (F.length(p["ts"]) > 0), p["ts"].try_cast("bigint")),
    }).drop(work, parsed)


# ---------------------------------------------------------------- JSON decoding

def json_object(text: Column) -> Column:
    """``text`` parsed as a JSON object (a VARIANT), or null.

    Null for invalid JSON, for JSON that is not an object, and for text
    with trailing content after the object.  The parser stops at the end of
    the first value, so the text is parsed as the first of two elements of
    an array: only when nothing else follows it is the second its hash.
    """
    mark = F.xxhash64(text)
    pair = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    v = F.call_function("try_variant_get", pair, F.lit("$[0]"), F.lit("variant"))
    is_obj = F.startswith(F.call_function("schema_of_variant", v), F.lit("OBJECT"))
    whole = F.call_function("try_variant_get", pair, F.lit("$[1]"), F.lit("bigint")) == mark
    return F.when(is_obj & whole, v)


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` ('OBJECT', 'STRING', 'BIGINT', ...)."""
    sub = F.call_function("variant_get", v, F.lit(path), F.lit("variant"))
    return F.regexp_extract(F.call_function("schema_of_variant", sub), r"^([A-Z]+)", 1)


def variant_text(v: Column, path: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit("string"))


def variant_json(v: Column, path: str) -> Column:
    return F.to_json(F.call_function("variant_get", v, F.lit(path), F.lit("variant")))


def variant_long(v: Column, path: str) -> Column:
    """An integral JSON value at ``path`` as BIGINT; null if absent or not integral."""
    t = variant_type(v, path)
    as_double = F.call_function("try_variant_get", v, F.lit(path), F.lit("double"))
    as_long = F.call_function("try_variant_get", v, F.lit(path), F.lit("bigint"))
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        t.isin("DOUBLE", "FLOAT", "DECIMAL") & (as_double == F.floor(as_double)))
    return F.when(integral, as_long)


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to microseconds (null if out of range)."""
    return times.ns_to_timestamp(ns)
