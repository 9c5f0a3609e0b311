"""Text helpers that keep per-line work inside Spark's JVM expressions.

Log lines are attacker-controlled, so every helper here must accept any
string (nulls, control characters, very long lines) without failing a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when a line is stripped: the Unicode
# white-space set plus the ASCII separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same set as a Java regex character-class body, for patterns that
# need "whitespace" or "non-whitespace" in the above sense.
WS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (see ``WHITESPACE_CHARS``).

    ``btrim`` runs in linear time, unlike an ``^\\s+|\\s+$`` regex, which is
    quadratic on lines with long inner runs of spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def first_match(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``, or null.

    Every pattern used with this helper has groups that cannot match the
    empty string, so an empty extraction means "no match".
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def to_long(col: Column) -> Column:
    """Digits to BIGINT; null when absent or beyond 64 bits."""
    return col.try_cast("bigint")


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains any of the literal substrings."""
    cond = None
    for n in needles:
        term = col.contains(n)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def level(col: Column | str, n: int) -> Column:
    """The ``n``-th (1-based) '/'-separated level of a topic string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, "/", -1), n - 1)


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` evaluated once per row.

    Expressions inside higher-order-function lambdas are evaluated per
    element; an outer array referenced from a lambda would be rebuilt for
    every element (regexes and sorts included).  Binding it as a lambda
    variable computes it once.
    """
    return F.get(F.transform(F.array(value), body), 0)
