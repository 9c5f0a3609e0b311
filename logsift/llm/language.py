"""Language identification by compression.

Each language gets a Zstandard dictionary of raw text. A text is compressed with every
dictionary; the one that makes it smallest names the language. Where two come out nearly
equal the answer is not trusted (``sure`` is false).

Null texts and texts without letters are ``und`` with score 0. Equal texts get equal answers.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import arrow_column

UNKNOWN = "und"
PIECE = 2048  # characters compressed at once, so that the dictionary matters throughout a long text
MARGIN = 0.005

_LETTER = regex.compile(r"\p{L}")


def learn(documents: DataFrame, texts: int = 256, characters: int = 2000) -> dict[str, bytes]:
    """Dictionaries from a bounded sample: for each language ``texts`` excerpts of ``characters``.

    The sample is chosen by a hash of ``doc_id``. Rows without text or language teach nothing.
    """
    order = F.struct(F.xxhash64("doc_id"), F.col("doc_id"), F.col("excerpt"))
    rows = (
        documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "doc_id", F.lower(F.substring("text", 1, characters)).alias("excerpt"))
        .groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(texts)).alias("part"))
        .agg(F.min_by("excerpt", order).alias("excerpt"))
        .orderBy("lang", "part").collect()
    )
    return {lang: "\n".join(r.excerpt for r in rows if r.lang == lang).encode() for lang in dict.fromkeys(r.lang for r in rows)}


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int = 6) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        out.append((lang, zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False, write_dict_id=False)))
    return out


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language and how much smaller it compresses than the next, from 0 to 1."""
    if not text or not dictionaries or not _LETTER.search(text):
        return UNKNOWN, 0.0
    pieces = [text[i : i + PIECE].lower().encode() for i in range(0, len(text), PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in _compressors(dictionaries))
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``sure`` (the margin is not narrow)."""
    known = tuple(sorted(dictionaries.items()))

    def predict(texts: pa.Array) -> pa.Array:
        found = [classify(t, known) for t in texts.to_pylist()]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array([f[1] >= MARGIN for f in found], pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "sure"])

    return arrow_column(predict, "struct<lang_pred: string, score: double, sure: boolean>", text)
