import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logsift.llm import jobs, language, licenses, quality, secrets
from logsift.llm.tables import expand
from tests.llm import plain


def test_rule_counts_match_plain_python(odd_documents):
    found = quality.rule_statistics(odd_documents).select("text", *quality.COUNTS[:5]).collect()
    assert len(found) == 23
    for row in found:
        assert tuple(row)[1:] == plain.rule_counts(row.text)


def test_quality_survives_missing_labels_and_tables(odd_documents, no_documents, spark):
    none = spark.createDataFrame([(None, None), (9, None)], "doc_id long, quality int")
    judged = quality.judge(odd_documents, none).collect()
    assert len(judged) == 23 and all(r.kept != r.base_failed for r in judged)
    assert quality.judge(no_documents, none).count() == 0


def test_forest_sets_outliers_apart():
    rng = np.random.default_rng(1)
    usual = rng.normal(size=(2000, 4))
    forest = quality.fit_forest(usual)
    scores = quality.anomaly(forest, np.vstack([usual[:200], np.full((5, 4), 9.0)]))
    assert scores[200:].min() > scores[:200].max()
    assert len(set(quality.anomaly(quality.fit_forest(np.ones((50, 4))), usual[:9]))) == 1


def test_quality_agrees_with_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = jobs.document_quality(spark, root).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    share = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert share[1, True] > 50 * share.get((1, False), 0)
    assert share[0, False] > 4 * share.get((0, True), 0)


def test_phrases_match_plain_python(odd_documents, no_documents):
    found = licenses.find_licenses(odd_documents).collect()
    expected = Counter((r.doc_id, *map(str, plain.phrase_places(r.text, licenses.PHRASES))) for r in odd_documents.collect())
    assert Counter((r.doc_id, *map(str, (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in found) == expected
    assert next(r for r in found if r.doc_id == 17).labels == ["apache-2.0"]
    assert licenses.find_licenses(no_documents).count() == 0


def test_notices_with_changes_are_found_once_most_is_there(spark):
    mit = next(text for label, text in licenses.TEXTS if label == "mit")
    words = mit.split()
    texts = [f"x {mit} y {mit}", " ".join([*words[:9], "and", *words[9:]]), " ".join(words[:6]), " ".join(reversed(words))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(rows).collect()} == {0: ["mit"], 1: ["mit"], 2: [], 3: []}


USUAL = {
    "Licensed under the MIT License": "mit",
    "licensed under the terms of the MIT license.": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Licensed under the Apache License 2.0": "apache-2.0",
    """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice appears.""": "isc",
    "Permission is hereby granted, free of charge, to any person getting a copy of this software and files": "mit",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that": "bsd",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
    published by the Free Software Foundation, either version 3 of the License""": "gpl",
}
PROSE = ["Released under the same license as before.", "We use and copy this software with or without a permission to modify it.",
         "Licensed under the Apache License, version 1.1", "The public domain is free, and this is software."]


def test_usual_wordings_get_their_labels_and_prose_gets_none(spark):
    texts = [*USUAL, *PROSE, *(f"{'word ' * 50}{t} {'and so on ' * 50}" for t in USUAL)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = [r.labels for r in sorted(found)]
    assert labels == [[label] for label in USUAL.values()] + [[] for _ in PROSE] + [[label] for label in USUAL.values()]


def test_each_sentence_survives_any_single_change(spark):
    rows = [(n, " ".join([*words[:i], "changed", *words[i + 1 :]])) for n, (_, text) in enumerate(licenses.TEXTS) for words in [text.split()] for i in range(len(words))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(licenses.TEXTS[r.doc_id][0] in r.labels for r in found) and len(found) == len(rows)


def test_secret_patterns():
    # The credentials below are made up for this test.
    key = "abcdefghij0123456789ABCDEFGHIJ0123456789"
    access = "AKIA" + "Q7" * 8

    def kinds(text):
        return [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in secrets.find_secrets(text)]

    assert kinds('é PassWord" : "abc.12=" x') == [("assign", 'PassWord" : "abc.12=')]
    assert kinds("token=abc secret=abcdef") == [("assign", "secret=abcdef")]
    assert kinds("password = secret=longer") == [("assign", "password = secret=longer")]
    assert kinds(f"{'0a' * 12} {'0a' * 11}") == [("hex", "0a" * 12)]
    assert kinds(f"AKIA12 {access}") == [("access", access)]
    assert kinds(f"key {key} at https://host.example/x") == []
    assert kinds(f"{access} {key} at https://host.example/x") == [("access", access), ("key", key), ("endpoint", "https://host.example")]
    assert kinds(f"{access} {'far ' * 200} {key}") == [("access", access)]


def test_secrets_are_masked_and_clean_texts_stay(odd_documents, spark):
    masked = odd_documents.select("doc_id", "text", secrets.mask_secrets(F.col("text")).alias("masked")).collect()
    assert [(r.doc_id, r.masked) for r in masked if r.text != r.masked] == [(12, "[hex]")]  # a long run of a and b
    # A made-up credential.
    rows = spark.createDataFrame([("ñ password=hunter22 end",)], "text string")
    assert rows.select(secrets.mask_secrets(F.col("text"))).first()[0] == "ñ [assign] end"


def test_languages_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    right, total = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.95


def test_texts_without_letters_have_no_language(odd_documents, no_documents):
    known = language.learn(odd_documents)
    assert set(known) == {"en"}
    found = expand(odd_documents.select("doc_id", "text"), language.language(F.col("text"), known)).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {0, 1, 2, 19}
    assert language.learn(no_documents) == {} and language.classify("text", ()) == ("und", 0.0)
