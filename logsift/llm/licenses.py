"""License scans: fixed phrases, and notices recognised by diagonal voting.

Every run of ``GRAM`` words is hashed and joined with the positions where known notices
hold the same run. Matches of one copy of a notice share the difference between the two
positions (their diagonal), or nearly so where words were added or lost. Votes are
counted by diagonal and neighbouring diagonals are merged. Each span with enough votes is then compared
with the notice word by word: a license's name must be there in full, and of the sentences of
license texts one word in eight may be missing or changed.

Null text counts as empty and has no labels. Equal rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm import words as W
from logsift.llm.tables import arrow_column, expand
from logsift.session import stored

GRAM = 3
DRIFT = 2  # words by which neighbouring diagonals may differ
VOTES = 0.25  # share of a notice's runs that makes a span worth comparing
SPARE = 8  # of so many words of a license text, one may differ

# Phrases that name a license by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# How licenses are named where they apply, in lower-case words, by label.
NAMES = [
    ("agpl-3.0", "gnu affero general public license version 3"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("bsd", "spdx license identifier bsd"),
    ("bsd", "under the bsd license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("gpl-2.0", "spdx license identifier gpl 2 0"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-3.0", "spdx license identifier gpl 3 0"),
    ("isc", "spdx license identifier isc"),
    ("isc", "under the isc license"),
    ("mit", "spdx license identifier mit"),
    ("mit", "under the mit license"),
    ("mit", "under the terms of the mit license"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "spdx license identifier mpl 2 0"),
]

# Sentences of license texts, in lower-case words, by label.
TEXTS = [
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

NOTICES = NAMES + TEXTS

_PHRASES = [(label, np.array([W.hash_word(w) for w in phrase.split()])) for phrase, label in PHRASES.items()]


def _notice_runs() -> list[tuple[int, int, int, int]]:
    """(hash, notice, position, number of runs) for every run of every notice."""
    out = []
    for number, (_, notice) in enumerate(NOTICES):
        part = next(W.slices(pa.array([notice])))
        at, hashes = W.rolling(W.split_words(part, W.LOWER_ALNUM), GRAM)
        out += [(int(h), number, int(i), len(at)) for i, h in zip(at, hashes.view(np.int64), strict=True)]
    return out


_RUNS = _notice_runs()
_RUN_HASHES = np.unique(np.array([r[0] for r in _RUNS], np.int64))
_MAYBE = np.zeros(1 << 16, bool)
_MAYBE[_RUN_HASHES & 0xFFFF] = True

_SCAN = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>, runs: array<struct<at: long, hash: long>>>"


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _scan_slice(part: W.Slice) -> list[pa.Array]:
    words = W.split_words(part, W.LOWER_ALNUM, fold=True)
    firsts, texts, n = W.per_text(part, words), len(part.offsets) - 1, len(words.hash)
    total, low, high = np.zeros(texts, np.int64), np.full(texts, n), np.full(texts, -1)
    labels = []
    for _, phrase in _PHRASES:
        k = len(phrase)
        at = np.flatnonzero(words.hash[: max(n - k + 1, 0)] == phrase[0])
        for i in range(1, k):
            at = at[words.hash[at + i] == phrase[i]]
        at = at[words.text[at] == words.text[at + k - 1]]
        text = words.text[at]
        total += np.bincount(text, minlength=texts)
        np.minimum.at(low, text, at - firsts[text])
        np.maximum.at(high, text, at - firsts[text])
        labels.append(np.bincount(text, minlength=texts) > 0)
    has = np.stack(labels, 1)
    names = np.array([label for label, _ in _PHRASES])[np.nonzero(has)[1]]

    at, hashes = W.rolling(words, GRAM)
    hashes = hashes.view(np.int64)
    maybe = np.flatnonzero(_MAYBE[hashes & 0xFFFF])
    maybe = maybe[np.isin(hashes[maybe], _RUN_HASHES)]
    at, hashes = at[maybe], hashes[maybe]
    runs = pa.StructArray.from_arrays([pa.array(at - firsts[words.text[at]], pa.int64()), pa.array(hashes, pa.int64())], ["at", "hash"])
    none = total == 0
    return [
        pa.array(np.diff(firsts), pa.int64()), pa.array(total, pa.int64()), pa.array(low, pa.int64(), mask=none), pa.array(high, pa.int64(), mask=none),
        _lists(has.sum(1), pa.array(names.tolist(), pa.string())), _lists(np.bincount(words.text[at], minlength=texts), runs),
    ]


def _scan(texts: pa.Array) -> pa.Array:
    parts = [_scan_slice(p) for p in W.slices(texts)] or [_scan_slice(W.Slice(0, np.zeros(1, np.int64), np.zeros(0, np.uint8)))]
    columns = [pa.concat_arrays(c) for c in zip(*parts, strict=True)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_base", "first_word", "last_word", "base_labels", "runs"])


def in_order(notice: list[int], words: list[int]) -> int:
    """How many words of a notice occur in some other words in the same order."""
    places: dict[int, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(notice)) - 1
    left = every
    for word in words:
        met = left & places.get(word, 0)
        left = (left + met | left - met) & every
    return len(notice) - left.bit_count()


_NOTICE_WORDS = [[int(W.hash_word(w)) for w in notice.split()] for _, notice in NOTICES]


def _confirm(rows: pa.Array) -> pa.Array:
    """The labels whose notices stand in a text, each with the best share of words found."""
    texts, spans = (pa.array(rows.field(i)) for i in (0, 1))
    out = []
    for part in W.slices(texts):
        words = W.split_words(part, W.LOWER_ALNUM, fold=True)
        firsts = W.per_text(part, words)
        for i, found in enumerate(spans.slice(part.first, len(firsts) - 1).to_pylist()):
            best: dict[str, float] = {}
            for notice, low, high in ((s["notice"], s["low"], s["high"]) for s in found):
                wanted = _NOTICE_WORDS[notice]
                start = firsts[i] + max(0, low - DRIFT)
                here = words.hash[start : min(firsts[i] + high + len(wanted) + DRIFT, firsts[i + 1])]
                held = in_order(wanted, here.tolist())
                if len(wanted) - held <= (0 if notice < len(NAMES) else len(wanted) // SPARE):
                    best[NOTICES[notice][0]] = max(best.get(NOTICES[notice][0], 0.0), held / len(wanted))
            out.append(list(best.items()))
    return pa.array([[{"label": name, "share": share} for name, share in o] for o in out], pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())])))


def _notices(rows: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per ``key``, the labels of the notices found and the best share of their words."""
    spark = scanned.sparkSession
    known = spark.createDataFrame(_RUNS, "hash long, notice int, place long, size long")
    votes = (
        scanned.select("key", F.explode("runs").alias("run")).select("key", "run.*").distinct()
        .join(F.broadcast(known), "hash")  # a few runs for each notice
        .groupBy("key", "notice", "size", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    order = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
        .groupBy("key", "notice", "size", "span").agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .where(F.col("votes") >= VOTES * F.col("size"))
        .groupBy("key").agg(F.collect_list(F.struct("notice", "low", "high")).alias("spans"))
    )
    texts = rows.select("key", "text").join(stored(spans, "license-spans"), "key").dropDuplicates(["key"])
    confirmed = texts.select("key", arrow_column(_confirm, "array<struct<label: string, share: double>>", F.struct("text", "spans")).alias("found"))
    return confirmed.select("key", F.col("found.label").alias("found"), F.array_max("found.share").alias("coverage"))


def find_licenses(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, word and phrase counts, ``base_labels``, ``labels`` and ``score``.

    ``score`` is the share of words found of the best notice, or 1 for a fixed phrase.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    scanned = stored(expand(rows, arrow_column(_scan, _SCAN, F.col("text"))).drop("text"), "license-runs")
    return (
        scanned.drop("runs").join(_notices(rows, scanned), "key", "left")
        .withColumn("labels", F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))))
        .withColumn("base_labels", F.array_sort("base_labels"))
        .withColumn("score", F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))))
        .drop("key", "found", "coverage")
    )
