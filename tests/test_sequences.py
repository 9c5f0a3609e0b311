"""Common sequences against a search of all pieces of all lists."""

import random
from collections import defaultdict
from itertools import combinations

from logsift.functions.sequences import common_sequences


def _expected(lists, at_least):
    held = defaultdict(set)
    for i, items in enumerate(lists):
        for n in range(1, len(items) + 1):
            for piece in combinations(items, n):
                held[piece].add(i)
    common = {p: rows for p, rows in held.items() if len(rows) >= at_least}
    pieces = {(p[:i] + p[i + 1:], len(rows)) for p, rows in common.items() for i in range(len(p))}
    return {(p, i) for p, rows in common.items() if (p, len(rows)) not in pieces for i in rows}


def _found(spark, lists, at_least):
    rows = spark.createDataFrame(list(enumerate(lists)), "id long, items array<string>")
    found = [(tuple(r["sequence"]), r["id"]) for r in common_sequences(rows, "items", at_least).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_common_sequences_equal_a_search_of_all_pieces(spark):
    rng = random.Random(6)
    lists = [[rng.choice("aabcd") for _ in range(rng.randrange(8))] for _ in range(40)]
    assert _found(spark, lists, 8) == _expected(lists, 8)
    assert _found(spark, [], 1) == set()


def test_a_long_shared_script_is_one_sequence(spark):
    script = [f"step{i % 11}" for i in range(24)]
    lists = [[*script[:i], f"own{i}", *script[i:]] for i in range(4)] + [["other"]]
    assert _found(spark, lists, 4) == {(tuple(script), i) for i in range(4)}
