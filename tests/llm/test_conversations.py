"""Conversations compared with plain versions. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from logsift.llm import prefix_trie, repair
from tests.llm import plain

TURNS = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def shared_beginnings():
    """Conversations that share beginnings of up to 11 turns, with copies, nulls and empty turns."""
    rng = random.Random(3)
    trunk = [("user" if i % 2 else "assistant", f"turn {i} " + "word " * i) for i in range(11)]
    made = {c: trunk[: rng.randrange(12)] + [(rng.choice(["user", ""]), rng.choice(["", "a b", "c"])) for _ in range(rng.randrange(4))] for c in range(-5, 60)}
    made |= {100 + i: trunk for i in range(30)}
    return made | {200: [], 201: [("", "")]}


def test_trie_equals_a_plain_one(spark, shared_beginnings):
    rows = [(c, t, role or None, text or None) for c, turns in shared_beginnings.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"path": F.lit("clash"), "position": F.lit(0), "block": F.lit("x")})
    ids = spark.createDataFrame([(c,) for c in shared_beginnings], "conv_id long")
    assert sorted(map(tuple, prefix_trie.describe(turns, ids).collect())) == plain.trie(shared_beginnings)


def test_turns_without_order_come_first_and_ties_are_settled_by_content(spark):
    turns = spark.createDataFrame([(1, 5, "user", "b"), (1, 5, "user", "a"), (1, None, "system", "z"), (1, 5, "user", "a")], TURNS)
    expected = plain.trie({1: [("system", "z"), ("user", "a"), ("user", "a"), ("user", "b")]})
    assert sorted(map(tuple, prefix_trie.describe(turns).collect())) == expected


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.describe(spark.createDataFrame([], TURNS)).collect() == []


def test_repairs_equal_the_cheapest_found_by_trying(spark):
    rng = random.Random(7)
    texts = ["Fine.", "Cut off", " \t", "Yes! \n", "", "Why?"]
    made = {c: [(rng.choice([None, 1, 2, 5, 6, 9]), rng.choice(["user", "assistant", "system", "tool", "", "user"]), rng.choice(texts) + rng.choice(["", " ok."])) for _ in range(rng.randrange(9))] for c in range(150)}
    made[1000] = [(t, "user", f"Question {t}?") for t in range(40)]
    rows = [(c, t, role or None, text or None) for c, turns in made.items() for t, role, text in turns] + [(None, 1, "user", "none")]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    clashing = spark.createDataFrame(rows, TURNS).withColumns({"fault": F.lit("x"), "place": F.lit(0), "audit": F.lit("x")})
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.describe(clashing, ids).collect()}
    in_order = {c: sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, turns in made.items()}
    assert got == {c: plain.repaired(turns) for c, turns in in_order.items()}


def test_long_runs_are_crossed_by_powers():
    runs = [(3, 2 * repair.CHUNK + 3), (6, 1), (5, 700)]
    cost, audit, left = repair.repair_symbols(runs)
    single = [(symbol, 1) for symbol, n in runs for _ in range(n)]
    assert (cost, audit, left) == repair.repair_symbols(single)


def test_nothing_to_repair(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair.describe(empty).collect() == []
