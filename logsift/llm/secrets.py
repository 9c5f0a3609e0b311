"""Secret scans: strong patterns, and weak ones confirmed by their other parts.

A password assignment, an access identifier or a long hexadecimal run is reported by
itself. A bare 40-character key or a service address means little alone, so either is
reported only where the other parts of one credential stand nearby: a key within
``SCOPE`` characters of an access identifier, an address within ``SCOPE`` characters of
both an identifier and a key. Candidates are sorted by position and joined by interval,
so a text full of them costs no more than sorting them.

Null text counts as empty and has no spans. Equal texts have equal spans.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.llm.tables import arrow_column

SCOPE = 400
STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "key", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-zA-Z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?")

SPANS = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _near(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that have one of the others within ``SCOPE`` characters."""
    if not spans or not others:
        return []
    starts = np.array([o.start for o in others])
    reach = np.maximum.accumulate([o.end for o in others])
    before = np.searchsorted(starts, [s.end + SCOPE for s in spans], "right")
    return [s for s, n in zip(spans, before, strict=True) if n and reach[n - 1] >= s.start - SCOPE]


def find_secrets(text: str) -> list[Span]:
    """All reported spans of a text, by start, then in the order of ``KINDS``."""
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    access = [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20] if "AKIA" in text else []
    found += access
    at = 0
    while long := _LONG_HEX.search(text, at):
        at = _HEX.match(text, long.start()).end()
        found.append(Span(long.start(), 2, at))
    if access:
        keys = _near([Span(m.start(), 3, m.end()) for m in _KEY.finditer(text)], access)
        secrets = sorted(keys + [s for s in found if s.kind != 1])
        found += keys + _near(_near([Span(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)], access), secrets)
    return sorted(found)


def _spans(texts: pa.Array) -> pa.Array:
    found = [find_secrets(t) if t else [] for t in texts.to_pylist()]
    flat = [s for spans in found for s in spans]
    rows = pa.StructArray.from_arrays(
        [pa.array([KINDS[s.kind] for s in flat], pa.string()), pa.array([s.start for s in flat], pa.int32()), pa.array([s.end for s in flat], pa.int32())],
        ["kind", "start", "end"],
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)


def _masked(text: str | None) -> str | None:
    if not text:
        return text
    out, at = [], 0
    for start, kind, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def secret_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` in code points, end exclusive."""
    return arrow_column(_spans, SPANS, text)


def mask_secrets(text: Column) -> Column:
    """The text with every reported span replaced by its kind in brackets."""
    return arrow_column(lambda texts: pa.array([_masked(t) for t in texts.to_pylist()], pa.string()), "string", text)


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
