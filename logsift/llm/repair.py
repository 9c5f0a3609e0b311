"""Repair conversations so that roles alternate, with the cheapest edits.

A turn can be kept (free), given the role user or assistant (2) or deleted (3), and an empty
turn can be inserted anywhere (2). Blank turns and repeated ones must go; a turn that stops
without a full stop, ``!`` or ``?`` costs 1 more if it stays. What remains is empty, or an
optional system turn followed by pairs of user and assistant.

Each turn is a symbol: its role and its fault. Runs of equal symbols are crossed at once by
powers of the symbol's min-plus transition between the four states that a repaired beginning can
be in; the powers for 1, 2, 4, ... turns are made once. Going forward again, the least letter among
the cheapest edits is taken at every turn, which gives the audit: D(elete), I(nsert), K(eep), R(ename).

Turns are ordered by ``turn`` (null first), then role and text. A null role or text counts as empty,
repeated rows as repeated turns. Rows without a ``conv_id`` are left out. One task holds a conversation's
symbols, never its texts.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import arrow_column, digests, expand
from logsift.session import stored

SPACE = " \t\n\x0b\x0c\r"
FAULTS = "none", "truncated", "deleted"  # a symbol is 3 * role + fault, roles being system, user, assistant, other

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # where a new or renamed turn leads
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, RENAME = 3, 2, 2
NEVER = 1 << 50
AT_END = (0, 2 * INSERT, INSERT, 0)
CHUNK = 4096  # turns of a run whose choices are held at once

Costs = tuple[int, ...]


def _kept(symbol: int, state: int) -> int | None:
    """The state behind a turn that stays as it is, or none if it can't."""
    role, fault = divmod(symbol, len(FAULTS))
    if fault == 2 or role == 3:
        return None
    allowed = {0: (START,), 1: (START, SYSTEM, ASSISTANT), 2: (USER,)}[role]
    return role + 1 if state in allowed else None


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and next state."""
    late = int(symbol % len(FAULTS) == 1)
    edits = [("D", DELETE, state)]
    if (after := _kept(symbol, state)) is not None:
        edits.append(("K", late, after))
    if symbol % len(FAULTS) != 2:
        edits.append(("R", RENAME + late, NEXT[state]))
    return edits


def _product(x: tuple[Costs, ...], y: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x[i][k] + y[k][j] for k in range(4)) for j in range(4)) for i in range(4))


@cache
def _power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Cheapest way from state to state across ``2 ** exponent`` turns, insertions before each included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    steps = []
    for state in range(4):
        row, at, paid = [NEVER] * 4, state, 0
        for _ in range(3):
            for _, cost, after in _edits(symbol, at):
                row[after] = min(row[after], paid + cost)
            at, paid = NEXT[at], paid + INSERT
        steps.append(tuple(row))
    return tuple(steps)


def _before(symbol: int, turns: int, ahead: Costs) -> Costs:
    """Costs from each state before a run, given those behind it."""
    exponent = 0
    while turns >> exponent:
        if turns >> exponent & 1:
            ahead = tuple(min(m + a for m, a in zip(row, ahead, strict=True)) for row in _power(symbol, exponent))
        exponent += 1
    return ahead


def repair_symbols(runs: list[tuple[int, int]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, audit and remaining turns for runs of ``(symbol, length)``.

    A remaining turn is its position from 1 (none if inserted) and its new role (none if kept).
    """
    pieces = [(s, min(CHUNK, n - at)) for s, n in runs for at in range(0, n, CHUNK)]
    behind = [AT_END]
    for symbol, turns in reversed(pieces):
        behind.append(_before(symbol, turns, behind[-1]))
    cost, state, position = behind.pop()[START], START, 0
    audit: list[str] = []
    left: list[tuple[int | None, str | None]] = []

    def insert(here: Costs) -> bool:
        nonlocal state
        if here[NEXT[state]] + INSERT != here[state]:
            return False
        state = NEXT[state]
        audit.append("I")
        left.append((None, NAMES[state]))
        return True

    for symbol, turns in pieces:
        ahead = [behind.pop()]
        for _ in range(turns):
            ahead.append(_before(symbol, 1, ahead[-1]))
        position += turns
        for later in range(turns - 1, -1, -1):
            here, then = ahead[later + 1], ahead[later]
            while True:
                letter, _, after = next((e for e in _edits(symbol, state) if e[1] + then[e[2]] == here[state]), ("Z", 0, state))
                if letter == "D" or not insert(here):
                    break
            audit.append(letter)
            state = after
            if letter != "D":
                left.append((position - later, NAMES[state] if letter == "R" else None))
    while insert(AT_END):
        pass
    return cost, "".join(audit), left


_REPAIR = "struct<cost: long, audit: string, left: array<struct<position: int, role: string>>>"


def _repair(conversations: pa.Array) -> pa.Array:
    rows = []
    for c in conversations.to_pylist():
        starts = [r["position"] for r in c["runs"]] + [c["turns"] + 1]
        cost, audit, left = repair_symbols([(r["symbol"], b - a) for r, a, b in zip(c["runs"], starts, starts[1:], strict=False)])
        rows.append({"cost": cost, "audit": audit, "left": [{"position": p, "role": r} for p, r in left]})
    left = pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())]))
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("left", left)]))


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn with its position, its first fault and its symbol."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("position")
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role, text)
    rows = rows.withColumn("position", F.row_number().over(conversation.orderBy("turn", "role", "text")))
    rows = rows.withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("seen"), "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumns({"fault": fault, "pair": F.concat(F.lag(initial).over(in_order), initial)})
    kind = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("symbol", role * len(FAULTS) + kind)
    return rows.withColumn("starts", F.coalesce(F.lag("symbol").over(in_order) != F.col("symbol"), F.lit(True))).drop("seen")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` adds the ``conv_id`` of conversations
    that may have no turns. Reports: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``. Repaired
    turns: ``conv_id, place, role, text``.
    """
    rows = stored(_faults(turns), "conversation-faults")
    faults = ("blank", "duplicate", "truncated")
    runs = F.array_sort(F.collect_list(F.when(F.col("starts"), F.struct("position", "symbol"))))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = rows.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in faults),
        F.count_if(F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
        F.struct(F.count(F.lit(1)).alias("turns"), runs.alias("runs")).alias("symbols"))
    repaired = stored(expand(counts, arrow_column(_repair, _REPAIR, F.col("symbols"))).drop("symbols"), "conversation-repairs")

    ids = (turns if conversations is None else conversations).where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    numbers = ("gaps", *faults, "illegal", "cost")
    reports = ids.join(repaired.drop("left"), "conv_id", "left").select(
        "conv_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers), F.coalesce("audit", F.lit("")).alias("audit"))
    left = repaired.select("conv_id", F.posexplode("left").alias("place", "left")).select("conv_id", "place", "left.position", F.col("left.role").alias("renamed"))
    texts = left.join(rows.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    return reports, texts.select("conv_id", "place", F.coalesce("renamed", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def describe(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The reports with ``repaired_sha256``, a hash of the repaired ``role:text`` lines."""
    reports, repaired = repair_conversations(turns, conversations)
    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = digests(lines, ["conv_id"], ["place"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return reports.join(hashes, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
