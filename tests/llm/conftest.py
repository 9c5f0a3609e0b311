import random

import pytest

from tests.conftest import data_root, sf001, spark

__all__ = ["data_root", "sf001", "spark"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, repeated rows, ties, a very long text and clashing names."""
    rng = random.Random(5)
    vocabulary = ["été", "Word", "the", "río", "a", "of", "stone", "X9", "naïve", "end."]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", "\n", ","]) for _ in range(n))

    base, passage = prose(300), prose(120)
    near = base.split(" ")
    near[150] = "changed"
    texts = [
        None, "", "   \n\t", "one", "one two three", "ONE two, three!", base, base, " ".join(near), prose(300), passage + prose(200), prose(150) + passage,
        "ab" * 900, "same line here\n" * 60, prose(30_000), "word joined　text " * 8, "CC-BY all rights reserved. General Public License\nAll Rights\tReserved",
        "Licensed under the Apache License, Version 2.0.", "<|endoftext|> 12345  ", "#$%&|<>" * 9,
    ]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None) for i, t in enumerate(texts)]
    rows += [rows[6], rows[0], (None, "no id " * 30, "en", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    from pyspark.sql import functions as F

    clashing = ["row", "key", "kept", "topic", "score", "mixing", "length", "tokens", "labels", "runs", "quality"]
    return frame.withColumns({c: F.lit(c) for c in clashing})


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
