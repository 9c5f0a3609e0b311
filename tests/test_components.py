import random

from logsift.functions.components import connected_components


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    loose = [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]
    links = chain + star + loose + [(9, 9), (None, 4), (150, 101)]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted((r.node, r.component) for r in found) == sorted((x, find(x)) for x in root)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
