import random
from collections import Counter

import numpy as np

from logsift.llm import near_duplicates, near_vectors, repeats
from logsift.llm import words as W
from tests.llm import plain


def _signature(weights):
    weights = np.array(weights)
    held = weights > 0
    hashes = W.mix(np.arange(1, len(weights) + 1, dtype=np.uint64))
    return near_duplicates.signatures(np.zeros(held.sum(), int), hashes[held], weights[held], 1, 4096)[0]


def test_signatures_estimate_weighted_similarity():
    for a, b in [([1] * 10, [1] * 8 + [0] * 2), ([5, 3, 1, 9], [4, 3, 2, 0]), ([1000, 1], [600, 1]), ([7], [3])]:
        similarity = sum(map(min, a, b)) / sum(map(max, a, b))
        assert abs((_signature(a) == _signature(b)).mean() - similarity) < 0.04


def _expected(rows):
    texts = [(r.doc_id, plain.runs(r.text)) for r in rows if r.doc_id is not None]
    links = []
    for i, (a, x) in enumerate(texts):
        for b, y in texts[:i]:
            common = sum((x & y).values())
            if common and common >= 0.8 * sum((x | y).values()):
                links.append((a, b))
    return plain.classes({t[0] for t in texts}, links)


def test_near_duplicates_match_all_pairs(odd_documents, no_documents, monkeypatch):
    expected = _expected(odd_documents.collect())
    assert expected[7] == expected[8] == 6 and expected[5] == 4
    found = near_duplicates.near_duplicates(odd_documents)
    assert {r.doc_id: r.component_id for r in found.collect()} == expected
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(100)] = f"new{rng.randrange(5)}"
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()} == _expected(table.collect())


def test_repeated_passages_match_a_search_of_all_strings(odd_documents, no_documents):
    rows = [r for r in odd_documents.collect() if len(r.text or "") < 20_000]
    table = odd_documents.where("text is null or length(text) < 20000")
    texts = [(r.text or "").encode() for r in rows]
    expected = sorted((str(r.doc_id), len(t), bytes(b for b, c in zip(t, covered) if not c)) for r, t, covered in zip(rows, texts, plain.repeated_bytes(texts, repeats.SPAN)))
    found = repeats.remove_repeats(table).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found) == expected
    assert sum(s.stop - s.start for r in found for s in r.removed) == sum(len(t) for t in texts) - sum(len(e[2]) for e in expected) > 5000
    assert repeats.remove_repeats(no_documents).count() == 0


def test_common_suffixes_are_dealt_out(spark, monkeypatch):
    """A passage shared by many texts that differ around it, compared in several places."""
    monkeypatch.setattr(repeats, "TOGETHER", 5)
    rng = random.Random(4)

    def noise(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage = noise(450)
    texts = [noise(rng.randrange(300)) + passage + noise(rng.randrange(300)) for _ in range(25)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = plain.repeated_bytes([t.encode() for t in texts], repeats.SPAN)
    expected = {i: "".join(c for c, gone in zip(t, covered[i]) if not gone) for i, t in enumerate(texts)}
    assert {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(table).collect()} == expected


def test_no_task_holds_all_stretches_of_a_common_suffix(spark, monkeypatch):
    compare = repeats._compare

    def watched(batches):
        held = Counter()

        def counted():
            for batch in batches:
                held.update(batch.column("suffix").to_pylist())
                assert max(held.values(), default=0) <= 5
                yield batch

        yield from compare(counted())

    monkeypatch.setattr(repeats, "TOGETHER", 5)
    monkeypatch.setattr(repeats, "_compare", watched)
    rng = random.Random(9)
    footer = "".join(rng.choice("abcdefgh ") for _ in range(300))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(300)) + footer for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(table).collect()} == dict(enumerate(texts))


def _vectors(spark, dtype):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 24))
    close = base[:20] + rng.normal(size=(20, 24)) * 0.2
    group = base[30] + rng.normal(size=(40, 24)) * 0.05
    vectors = [*base.tolist(), *close.tolist(), *group.tolist(), base[3].tolist(), (base[3] * 1e-3).tolist(), [0.0] * 24, [], None]
    vectors += [[1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.1], [1.0, 0.0], [3.0], [-2.0], [5.0]]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], f"vec_id long, embedding array<{dtype}>, id string")


def _expected_vectors(rows):
    good = {r.vec_id: np.array(r.embedding) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    links = [
        (a, b) for a, x in good.items() for b, y in good.items()
        if a < b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95
    ]
    counts = {r.vec_id: sum(r.vec_id in link for link in links) for r in rows}
    return counts, plain.classes(counts, links)


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    for dtype, living, chunk in (("float", 4000, 8000), ("double", 4, 3)):
        monkeypatch.setattr(near_vectors, "LIVING", living)
        monkeypatch.setattr(near_vectors, "CHUNK", chunk)
        table = _vectors(spark, dtype)
        counts, classes = _expected_vectors(table.collect())
        found = near_vectors.near_vectors(table).collect()
        assert {r.vec_id: r.n_links for r in found} == counts
        assert {r.vec_id: r.component_id for r in found} == classes
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
