"""Searching for many strings and matching many topic filters. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from logsift.operators.indicators import clean_indicators, find_indicators, lookup_keys
from logsift.operators.routing import filter_traffic, topic_filter_regex


def test_indicators_equal_a_plain_search(spark):
    rng = random.Random(4)
    pieces = ["10.0.0.1", "10.0.0.10", "evil.example", "nc", "-e", "/bin/sh", ".", "_", "$(", "\\e", "é", "x", "::1", " ", "  ", "a-b", ":80"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))).upper() for _ in range(400)] + [None, "", "from 10.0.0.1.", "http://10.0.0.1:80/", "10.0.0.1.5"]
    wanted = {"".join(rng.choices(pieces, k=rng.randrange(1, 6))).strip() for _ in range(300)} | {"10.0.0.1", "$(", "é", ""}
    indicators = clean_indicators(spark.createDataFrame([(w,) for w in wanted] * 2 + [(None,)], "indicator string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, message string").withColumn("indicator_count", F.lit(0))
    got = sorted((r["id"], r["indicator"]) for r in find_indicators(rows, "message", indicators).collect())
    free = r"(?<![a-z0-9_-])(?<![a-z0-9]\.){}(?![a-z0-9_-])(?!\.[a-z0-9])"
    assert got == sorted((i, w) for i, t in enumerate(texts) if t for w in wanted if w and re.search(free.format(re.escape(w)), t.lower()))


def test_similar_indicators_are_looked_up_by_different_keys(spark):
    wanted = [f"curl -s http://files.example/{n:03d}.sh | sh" for n in range(50)] + ["..", "10.0.0.1", "sh -i", "$("]
    indicators = clean_indicators(spark.createDataFrame([(w,) for w in wanted] * 2 + [(None,), ("",)], "indicator string"))
    assert lookup_keys(indicators).select("key").distinct().count() == len(wanted)
    texts = [*wanted, "1." * 200_000, None]
    found = find_indicators(spark.createDataFrame([(t,) for t in texts], "message string"), "message", indicators)
    assert sorted(r["indicator"] for r in found.collect()) == sorted(wanted)


def test_filters_select_what_subscribing_to_each_would(spark):
    rng = random.Random(6)
    levels = ["a", "b", "", "+", "host", "$SYS"]
    topics = sorted({"/".join(rng.choices(levels, k=rng.randrange(1, 5))) for _ in range(80)} | {"a#b"})
    filters = sorted({"/".join(rng.choices(levels, k=rng.randrange(1, 5))) + rng.choice(["", "/#"]) for _ in range(200)} | {"#", "a/#/b", "+/+"})
    messages = [(rng.randrange(150), rng.choice(topics), n) for n in range(300)]
    frame = spark.createDataFrame(messages, "msg_id long, topic string, received_at long")
    got = {r["filter"]: tuple(r)[1:] for r in filter_traffic(frame, spark.createDataFrame([(f,) for f in filters], "filter string")).collect()}
    for f in filters:
        matching = [m for m in messages if f != "a/#/b" and re.search(topic_filter_regex(f).replace(r"\z", r"\Z"), m[1])]
        assert got.pop(f) == (len({t for _, t, _ in matching}), len({i for i, _, _ in matching}), max((n for *_, n in matching), default=None)), f
    assert not got
