"""Consumer side: decode received messages back into event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import level
from logsift.operators.formats import (
    json_object, ns_to_timestamp, variant_json, variant_long, variant_text, variant_type,
)

TAG_COLUMNS = ["event_type", "severity", "action", "audit_event_id", "service", "source"]
TEXT_FIELDS = ["command", "url", "message", "user", "src_ip", "args"]
INT_FIELDS = ["pid", "session_id"]
TOPIC_MEASUREMENTS = ["bash_history", "auditd_log", "systemd_journald", "generic_log"]


def _time_ns(v: Column) -> Column:
    """``time`` as a number of nanoseconds (integral or not)."""
    as_long = F.call_function("try_variant_get", v, F.lit("$.time"), F.lit("bigint"))
    as_double = F.call_function("try_variant_get", v, F.lit("$.time"), F.lit("double"))
    as_decimal = F.call_function("try_variant_get", v, F.lit("$.time"), F.lit("decimal(38,3)"))
    integral = variant_type(v, "$.time").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(integral, as_long.cast("decimal(38,3)")).otherwise(
        F.coalesce(as_decimal, as_double.try_cast("decimal(38,3)")))


def _topic_tags(topic: Column, measurement: Column) -> dict[str, Column]:
    """Tag values from topic levels, in the topic routing order.

    A null tag removes its level when topics are built, so an all-digit
    audit level after the severity is the event serial, not the action.
    """
    l2, l3, l4, l5 = (level(topic, i) for i in (2, 3, 4, 5))
    is_bash, is_audit = measurement == "bash_history", measurement == "auditd_log"
    is_journal, is_generic = measurement == "systemd_journald", measurement == "generic_log"
    l4_serial = l4.rlike(r"^[0-9]+\z")
    return {
        "event_type": F.when(is_generic, l3).otherwise(l2),
        "severity": F.when(is_bash | is_audit | is_journal, l3),
        "action": F.when(is_audit & ~l4_serial, l4),
        "audit_event_id": F.when(is_audit, F.when(l4_serial, l4).otherwise(l5)),
        "service": F.when(is_journal, l4),
        "source": F.when(is_generic, l2),
    }


def decode_json_messages(df: DataFrame, topic: str = "topic", payload: str = "payload") -> DataFrame:
    """Invert the JSON encoders: documents and topic-plus-payload messages to rows.

    Kept: payloads that are JSON objects with a numeric ``time`` and an
    object ``fields``.  A document (string ``measurement``, object ``tags``)
    takes its tags from the document; otherwise the first topic level must
    be a known measurement and later levels fill the tags.  Integer fields
    are BIGINT, null when not integral.
    """
    v = "__v"
    out = df.withColumn(v, json_object(F.col(payload)))
    vc = F.col(v)
    numeric_time = variant_type(vc, "$.time").isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
    has_fields = variant_type(vc, "$.fields") == "OBJECT"
    is_doc = (variant_type(vc, "$.measurement") == "STRING") & (variant_type(vc, "$.tags") == "OBJECT")
    topic_meas = level(F.col(topic), 1)
    measurement = F.when(is_doc, variant_text(vc, "$.measurement")).otherwise(topic_meas)
    keep = vc.isNotNull() & numeric_time & has_fields & (is_doc | topic_meas.isin(TOPIC_MEASUREMENTS))
    out = out.filter(keep).withColumn("measurement", measurement)

    from_topic = _topic_tags(F.col(topic), F.col("measurement"))
    cols = {"event_ts": ns_to_timestamp(_time_ns(vc))}
    for name in TAG_COLUMNS:
        from_doc = F.coalesce(variant_text(vc, f"$.tags.{name}"), variant_text(vc, f"$.fields.{name}"))
        cols[name] = F.when(is_doc, from_doc).otherwise(
            F.coalesce(from_topic[name], variant_text(vc, f"$.fields.{name}")))
    for name in TEXT_FIELDS:
        cols[name] = variant_text(vc, f"$.fields.{name}")
    for name in INT_FIELDS:
        cols[name] = variant_long(vc, f"$.fields.{name}")
    return out.withColumns(cols).drop(v)


def decode_documents(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Strictly decode self-describing documents; ``decodable`` flags the rest.

    A document is a JSON object with a string ``measurement``, a numeric
    ``time`` and object ``tags`` and ``fields``.
    """
    v = "__v"
    out = df.withColumn(v, json_object(F.col(payload)))
    vc = F.col(v)
    ok = (vc.isNotNull()
          & (variant_type(vc, "$.measurement") == "STRING")
          & variant_type(vc, "$.time").isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
          & (variant_type(vc, "$.tags") == "OBJECT")
          & (variant_type(vc, "$.fields") == "OBJECT"))
    return out.withColumns({
        "decodable": F.coalesce(ok, F.lit(False)),
        "measurement": F.when(ok, variant_text(vc, "$.measurement")),
        "event_ts": F.when(ok, ns_to_timestamp(_time_ns(vc))),
        "event_type": F.when(ok, variant_text(vc, "$.tags.event_type")),
        "severity": F.when(ok, F.coalesce(variant_text(vc, "$.fields.severity"), variant_text(vc, "$.tags.severity"))),
        "tags_json": F.when(ok, variant_json(vc, "$.tags")),
        "fields_json": F.when(ok, variant_json(vc, "$.fields")),
    }).drop(v)


def dedupe_redelivered(df: DataFrame, key: str = "msg_id", ts: str = "received_at",
                       keep: list[str] | None = None) -> DataFrame:
    """One row per message id: the copy received first, with copy statistics.

    Hash aggregation with a map-side partial step, so redeliveries collapse
    before the shuffle.
    """
    keep = keep or [c for c in df.columns if c not in (key, ts, "dup")]
    first = F.min_by(F.struct(F.col(ts), *[F.col(c) for c in keep]), F.col(ts))
    out = df.groupBy(key).agg(first.alias("__first"), F.count(F.lit(1)).alias("copies"),
                              F.bool_or(F.col("dup")).alias("redelivered"))
    return out.select(key, "__first.*", "copies", "redelivered")
