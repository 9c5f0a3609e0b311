import gzip
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logsift.llm import packing, warc
from logsift.session import stored, work_dir


def test_tokens_match_the_published_tokenizer(odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for r in odd_documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END]
        edges = [*range(len(ids), 0, -packing.CAPACITY), 0][::-1]
        expected += [(str(r.doc_id), n, a, tuple(ids[a:b])) for n, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
    found = packing.tokenize(odd_documents.select("doc_id", "text")).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == sorted(expected)


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(6)
    lengths = [rng.choice([1, 7, 300, 512, 513, 1024, rng.randrange(1, 1025)]) for _ in range(3000)] + [400] * 1500
    rows = stored(spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string"), "test-pieces")
    sequences = defaultdict(list)
    for r in packing.pack(rows).collect():
        sequences[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert Counter(d for s in sequences.values() for _, _, d in s) == Counter(range(len(lengths)))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n, _ in sorted(pieces))]
        assert [o for o, _, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(rows.limit(0)).count() == 0


def test_packing_does_not_shuffle_token_ids(spark, capsys):
    rows = spark.range(5000, numPartitions=4).select((F.col("id") % 1024 + 1).alias("length"), F.lit(b"made up").alias("ids"))
    packing.pack(rows).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("ids#" in columns for columns in shuffled)
    assert packing.pack(rows).select("sequence_id", "offset").distinct().count() == 5000


def test_best_fit_fills_exact_gaps():
    runs = packing.best_fit({700: 3, 324: 2, 300: 1, 24: 1})
    assert max(first + n for _, _, n, first, _ in runs) == 3


def _pages(spark):
    body = "<p>long enough to be stored only once, ñ</p>" * 4
    html = [None, "", "short", "short", body, body + "!", body, body, "x" * 70_000, "\r\n\r\nContent-Length: 3\r\n\r\n" * 9]
    return spark.createDataFrame([(i, f"https://site.example/{i} x\r\nA: b" if i % 3 else None, h, "d") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")


def test_archives_give_back_every_page(spark):
    pages, folder = _pages(spark), work_dir(spark, "test-warc") + "/a"
    assert warc.write_warc(pages, folder) == 10
    for split in (50, 1000, 1 << 25):
        rows = {r.record_id: r for r in warc.read_warc(spark, folder, split).collect()}
        assert len(rows) == 10
        for page in pages.collect():
            r, payload = rows[f"<urn:page:{page.page_id}>"], (page.html or "").encode()
            again = page.page_id in (6, 7)
            assert (r.type, r.refers_to, r.payload_bytes) == (("revisit", "<urn:page:4>") if again else ("response", None)) + (len(payload),)
            assert again or bytes(r.payload) == payload


def test_reader_ignores_headers_that_hold_no_record(tmp_path):
    page = {"page_id": 1, "url": "u", "payload": b"x", "digest": "d", "original": None}
    first, second = warc.record(page, "now"), warc.record(page | {"page_id": 2}, "now")
    other = gzip.compress(b"no archive")
    path = str(tmp_path / "a.warc.gz")
    with open(path, "wb") as out:
        out.write(first + second)
    assert [r["record_id"] for r in warc.read_range(path, 1, 10_000)] == ["<urn:page:2>"]
    with open(path, "wb") as out:
        out.write(other + first)
    assert [r["record_id"] for r in warc.read_range(path, 0, 10_000)] == ["<urn:page:1>"]
    assert zlib.decompress(first, 31).startswith(b"WARC/1.1\r\n")


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd_documents, no_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, ""), "test-stage")
        assert after.columns == docs.columns, name
        docs = after
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert ids <= set(range(20)) | {None} and not ids & {0, 1, 2, 7, 8, 19}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.agg(F.sum("length")).first()[0] == packed.agg(F.sum(F.octet_length("ids") / 4)).first()[0]
    empty = no_documents
    for _, stage in corpus_pipeline.STAGES:
        empty = stored(stage(spark, empty, ""), "test-stage")
    assert empty.count() == 0


def test_near_duplicates_go_whatever_their_ids(spark):
    """Different texts under one id both stay; copies without an id go."""
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    near = texts[0].replace("a30", "changed")
    rows = [(7, texts[0]), (7, texts[1]), (3, near), (None, texts[2]), (None, texts[2]), (None, texts[1]), (9, texts[1]), (5, None), (6, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(3, near), (7, texts[1]), (None, texts[2]), (5, None), (6, None), (None, None)]))


def test_documents_without_copies_are_not_shuffled(spark):
    """They stay in the order of their input; only a text with copies may move."""
    texts = [" ".join(f"word{i}of{n}" for i in range(30)) for n in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[7])], "doc_id long, text string").coalesce(1)
    kept = [r.doc_id for r in dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "").collect()]
    assert kept == [*range(7), *range(8, 200), 7]
