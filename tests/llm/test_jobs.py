"""What the jobs return, compared with plain Python on tables with nulls and repeated rows, and on empty ones."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from logsift.llm import jobs
from tests.llm import plain

PATTERNS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("documents", "pages", "embeddings", "labels"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def _texts(spark, root):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]


def test_secret_findings(spark, odd):
    expected = Counter()
    for doc_id, text in _texts(spark, odd):
        found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if len(m[1]) >= SHORTEST[kind]]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        expected[doc_id, *(sum(f[3] == k for f in found) for k in PATTERNS), hashlib.sha256(spans.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in jobs.secret_findings(spark, odd).collect()) == expected


def test_packed_sequences(spark, odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, places = Counter(), defaultdict(list)
    for doc_id, text in _texts(spark, odd):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)] if len(ids) > 1024 else [0, len(ids)]
        for n, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[doc_id, n, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))] += 1
    rows = jobs.packed_sequences(spark, odd).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in map(sorted, places.values()):
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 1024


def test_archived_pages(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = set()
    for page_id, payload in pages.items():
        original = first[payload] if len(payload) >= 100 and first[payload] != page_id else None
        expected.add((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if original is not None else "response", original))
    assert {tuple(r)[:5] for r in jobs.archived_pages(spark, odd).collect()} == expected


def test_repeated_passages_are_gone(spark, odd):
    rows = [(i, t.encode()) for i, t in _texts(spark, odd) if len(t) < 3000][:150]
    table = spark.createDataFrame([(i, t.decode()) for i, t in rows], "doc_id long, text string")
    expected = Counter()
    for (doc_id, text), covered in zip(rows, plain.repeated_bytes([t for _, t in rows], 400)):
        starts = sum(c and not before for c, before in zip(covered, [False, *covered]))
        expected[doc_id, len(text), sum(covered), starts, hashlib.sha256(bytes(b for b, c in zip(text, covered) if not c)).hexdigest()] += 1
    assert Counter(map(tuple, jobs.describe_repeats(table).collect())) == expected


@pytest.mark.parametrize("job", ["archived_pages", "secret_findings", "packed_sequences", "repeated_passages", "nearest_vectors"])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert getattr(jobs, job)(spark, empty).collect() == []
