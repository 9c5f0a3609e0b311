"""Topic routing: topics from tags, topics from documents, topic filters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.formats import json_object, variant_text, variant_type
from logsift.session import stored

# Tags, in topic order, per measurement; a null tag drops its level.
TOPIC_TAGS: Mapping[str, Sequence[str]] = {
    "bash_history": ["event_type", "severity"],
    "auditd_log": ["event_type", "severity", "action", "audit_event_id"],
    "systemd_journald": ["event_type", "severity", "service"],
    "generic_log": ["source", "event_type"],
}

# Topic per document measurement; anything else goes to UNKNOWN_TOPIC.
ROUTES: Mapping[str, str] = {
    "bash_history": "host/commands/bash",
    "auditd_log": "host/security/auditd",
    "systemd-journald": "host/system/journal",
}
# The same table, also accepting the underscore spelling that documents use.
ROUTES_BOTH_SPELLINGS: Mapping[str, str] = {**ROUTES, "systemd_journald": "host/system/journal"}
UNKNOWN_TOPIC = "host/unknown"


def topic_from_tags(measurement: Column, tags: Mapping[str, Sequence[str]] = TOPIC_TAGS,
                    available: set[str] | None = None) -> Column:
    expr = None
    for m, names in tags.items():
        if available is not None and not set(names) <= available:
            continue
        value = F.concat_ws("/", measurement, *[F.col(n) for n in names])
        expr = F.when(measurement == m, value) if expr is None else expr.when(measurement == m, value)
    return expr


def route_by_tags(df: DataFrame, tags: Mapping[str, Sequence[str]] = TOPIC_TAGS) -> DataFrame:
    """Add ``topic``: the measurement and its non-null tag values joined by '/'.

    Tag values are not escaped, so a null tag lets the next value take its
    level.  Measurements without a tag list get a null topic.
    """
    return df.withColumn("topic", topic_from_tags(F.col("measurement"), tags, set(df.columns)))


def document_measurement(document: Column) -> Column:
    """The top-level string ``measurement`` of a JSON object; null otherwise."""
    v = json_object(document)
    return F.when(variant_type(v, "$.measurement") == "STRING", variant_text(v, "$.measurement"))


def route_measurement(measurement: Column, routes: Mapping[str, str] = ROUTES) -> Column:
    pairs = []
    for k, t in routes.items():
        pairs += [F.lit(k), F.lit(t)]
    return F.when(measurement.isNotNull(),
                  F.coalesce(F.try_element_at(F.create_map(*pairs), measurement), F.lit(UNKNOWN_TOPIC)))


def route_by_measurement(df: DataFrame, routes: Mapping[str, str] = ROUTES, col: str = "document") -> DataFrame:
    """Add ``measurement`` (from the JSON document) and its ``topic``.

    Invalid JSON, non-objects and documents without a measurement give
    null for both, never an error.
    """
    return df.withColumn("measurement", document_measurement(F.col(col))).withColumn(
        "topic", route_measurement(F.col("measurement"), routes))


def label_line_protocol(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``measurement``: text before the first space, then before its first comma.

    A line without a space gets null.
    """
    line = F.col(col)
    head = F.substring_index(line, " ", 1)
    return df.withColumn("measurement", F.when(line.contains(" "), F.substring_index(head, ",", 1)))


def topic_filter_regex(topic_filter: str) -> str:
    """Compile an MQTT-style filter ('+' one level, final '#' the rest) to a regex."""
    levels = topic_filter.split("/")
    multi = levels[-1] == "#"
    if multi:
        levels = levels[:-1]
    if any(lv == "#" for lv in levels) or any(("#" in lv or "+" in lv) and lv not in ("+", "#") for lv in levels):
        raise ValueError(f"invalid topic filter: {topic_filter!r}")
    body = "/".join("[^/]*" if lv == "+" else re.escape(lv) for lv in levels)
    if multi:
        body = body + "(?:/.*)?" if levels else ".*"
    return "(?s)^" + body + r"\z"


def subscribe(df: DataFrame, topic_filters: Sequence[str] = ("host/#",), col: str = "topic") -> DataFrame:
    """Keep rows whose topic matches any filter; ``filter`` is the first match."""
    expr = None
    for f in topic_filters:
        cond = F.col(col).rlike(topic_filter_regex(f))
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return df.withColumn("filter", expr).filter(F.col("filter").isNotNull())


def _level_paths(levels: Column) -> Column:
    """Every beginning of a list of levels, as one text each, from none to all."""
    marked = F.transform(levels, lambda v: F.concat(F.lit("/"), v))
    return F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(marked, 1, n), ""))


def match_filters(topics: DataFrame, filters: DataFrame) -> DataFrame:
    """``(topic, filter)`` for every topic and every topic filter that selects it, by the rules of ``subscribe``.

    The filters form a tree by their levels, and topics descend it level by level, to the next level's name
    and to ``+``. So a topic meets only filters that begin like it, however many there are. Filters
    with ``#`` before their end select nothing.
    """
    levels = F.split("filter", "/")
    rest = F.element_at(levels, -1) == "#"
    tree = filters.select("filter").distinct().withColumn("rest", rest).withColumn("levels", F.when(rest, F.slice(levels, 1, F.size(levels) - 1)).otherwise(levels))
    tree = tree.where(~F.array_contains("levels", "#")).withColumn("paths", _level_paths(F.col("levels")))
    whole = F.col("path") == F.element_at("paths", -1)
    tree = tree.withColumn("path", F.explode("paths")).groupBy("path").agg(
        F.max(F.when(whole & ~F.col("rest"), F.col("filter"))).alias("here"), F.max(F.when(whole & F.col("rest"), F.col("filter"))).alias("below"))
    tree = stored(tree, "filter-tree")
    depth = tree.agg(F.max(F.length("path") - F.length(F.translate("path", "/", "")))).first()[0] or 0

    reached = topics.select("topic").distinct().withColumns({"levels": F.split("topic", "/"), "path": F.lit("")})
    found = None
    for level in range(depth + 1):
        reached = stored(reached.join(tree, "path"), "filter-matches")
        ends = F.when(F.size("levels") == level, F.col("here"))
        here = reached.select("topic", F.explode(F.array_compact(F.array(ends, "below"))).alias("filter"))
        found = here if found is None else found.unionByName(here)
        names = F.array_distinct(F.array(F.col("levels")[level], F.lit("+")))
        reached = reached.where(F.size("levels") > level).select("topic", "levels", F.explode(F.transform(names, lambda n: F.concat("path", F.lit("/"), n))).alias("path"))
    return found


def filter_traffic(messages: DataFrame, filters: DataFrame) -> DataFrame:
    """How many topics and messages each filter selects, and when the last arrived; unused filters stay.

    ``messages`` has ``msg_id, topic, received_at``. Redelivered copies count once, also in the rare
    case that they differ in topic.
    """
    sent = messages.groupBy("msg_id", "topic").agg(F.max("received_at").alias("last_at"))
    topics_of = F.count(F.lit(1)).over(Window.partitionBy("msg_id"))
    sent = stored(sent.withColumn("single", topics_of == 1), "filter-messages")
    topics = sent.groupBy("topic").agg(F.count_if("single").alias("messages"), F.max("last_at").alias("last_at"))
    matches = stored(match_filters(topics, filters), "filter-topics")
    totals = matches.join(topics, "topic").groupBy("filter").agg(
        F.count(F.lit(1)).alias("topics"), F.sum("messages").alias("single"), F.max("last_at").alias("last_at"))
    several = matches.join(sent.where("not single"), "topic").groupBy("filter").agg(F.count_distinct("msg_id").alias("several"))
    rows = filters.select("filter").distinct().join(totals, "filter", "left").join(several, "filter", "left")
    numbers = F.coalesce("single", F.lit(0)) + F.coalesce("several", F.lit(0))
    return rows.select("filter", F.coalesce("topics", F.lit(0)).alias("topics"), numbers.alias("messages"), "last_at")
