"""Quality rules: an isolation forest over per-document rule statistics.

A few fixed rules reject the clearly broken documents. For the rest, an isolation
forest measures how few random splits set a document's statistics apart from those of
good documents, and labelled rows decide how unusual is too unusual.

Null text counts as empty: no words, so the fixed rules reject it. Without usable
labels nothing but the fixed rules rejects a document. Equal rows get equal results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm import words as W
from logsift.llm.tables import arrow_column, expand
from logsift.session import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
FEATURES = ("word_length", "symbols", "upper", "marks")
WINDOW = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?|{}[]#*$%&<>=~^\\"))
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_NOT_NEWLINE = np.arange(256) != 0x0A
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first byte of a UTF-8 character


def _sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a hash occurs earlier in its text, and whether it occurs there twice or more."""
    keys = W.mix(hashes + W.mix(text.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    earlier, twice = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[order], twice[order] = same[:-1], same[:-1] | same[1:]
    return earlier, twice


def _count(part: W.Slice) -> list[np.ndarray]:
    words = W.split_words(part, W.NOT_SPACE)
    firsts = W.per_text(part, words)
    at, hashes = W.rolling(words, WINDOW)
    _, twice = _seen_before(words.text[at], hashes)
    n = len(words.hash)
    cover = np.bincount(at[twice], minlength=n + 1) - np.bincount(at[twice] + WINDOW, minlength=n + 1)
    repeated = np.cumsum(cover)[:n] > 0

    lines = W.split_words(part, _NOT_NEWLINE)
    solid = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(W.NOT_SPACE[part.data], out=solid[1:])
    worded = solid[lines.end] > solid[lines.start]
    earlier, _ = _seen_before(lines.text[worded], lines.hash[worded])
    return [
        np.diff(firsts),
        _sums(W.NOT_SPACE[part.data] & _CHARACTER[part.data], part.offsets),
        _sums(_SYMBOL[part.data], part.offsets),
        np.bincount(lines.text[worded][earlier], minlength=len(part.offsets) - 1),
        _sums(repeated, firsts),
        _sums(_UPPER[part.data], part.offsets),
        _sums(_MARK[part.data], part.offsets),
    ]


def _statistics(texts: pa.Array) -> pa.Array:
    parts = [_count(p) for p in W.slices(texts)]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def rule_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts the rules use (``COUNTS``) to a table with a ``text`` column."""
    kind = "struct<" + ",".join(f"{c}: long" for c in COUNTS) + ">"
    return expand(documents, arrow_column(_statistics, kind, F.col("text")))


def fails_rules() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated 8-word windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features() -> Column:
    """What the forest looks at. Repetition is left to the fixed rules.

    The constants keep a single sign or capital in a very short text from standing out.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    return F.array(
        chars / F.greatest(words, F.lit(1)), F.col("n_symbols") / (words + 20), F.col("n_upper") / (chars + 100), F.col("n_marks") / (words + 20)
    )


class Forest(NamedTuple):
    """Trees as arrays; a node's children are at 2i + 1 and 2i + 2, leaves have feature -1."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    norm: float


def _expected_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random tree sets one of n points apart."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def fit_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> Forest:
    """Isolation trees over random subsets of ``rows``, each split at random values."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    levels = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    size = 2 ** (levels + 1) - 1
    feature, split, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
        while todo:
            node, level, part = todo.pop()
            low, high = part.min(0), part.max(0)
            varied = np.flatnonzero(high > low)
            if level == levels or not len(varied):
                depth[t, node] = level + _expected_depth(len(part))
                continue
            f = rng.choice(varied)
            feature[t, node], split[t, node] = f, rng.uniform(low[f], high[f])
            left = part[:, f] < split[t, node]
            if left.all() or not left.any():  # the value fell on the edge
                feature[t, node], depth[t, node] = -1, level + _expected_depth(len(part))
                continue
            todo += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
    return Forest(feature, split, depth, float(_expected_depth(sample)) or 1.0)


def anomaly(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; higher means set apart by fewer splits."""
    total = np.zeros(len(rows))
    for feature, split, depth in zip(forest.feature, forest.split, forest.depth, strict=True):
        node = np.zeros(len(rows), np.int64)
        while (inner := feature[node] >= 0).any():
            values = rows[np.arange(len(rows)), np.maximum(feature[node], 0)]
            node = np.where(inner, 2 * node + 1 + (values >= split[node]), node)
        total += depth[node]
    return 2.0 ** (-total / len(forest.depth) / forest.norm)


def _score(forest: Forest) -> Column:
    def score(rows: pa.Array) -> pa.Array:
        flat = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return pa.array(anomaly(forest, flat))

    return arrow_column(score, "double", features())


def _threshold(scored: DataFrame, bins: int = 1000, cost: float = 100.0) -> float:
    """The score that separates labelled rows best when losing a good one costs ``cost`` bad ones."""
    table = scored.groupBy(F.floor(F.col("anomaly") * bins).cast("int").alias("bin"), F.col("quality").alias("good")).count()
    counts = np.zeros((2, bins + 2))
    for row in table.collect():  # at most two rows for each bin
        counts[int(row.good), row.bin + 1] += row["count"]
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    caught_bad, lost_good = shares[:, ::-1].cumsum(1)[:, ::-1]
    gain = caught_bad - cost * lost_good
    best = int(gain.argmax())
    return (best - 1) / bins if gain[best] > 0 else 2.0


def judge(documents: DataFrame, labels: DataFrame, max_fit_rows: int = 20_000) -> DataFrame:
    """Per document: ``doc_id``, the counts, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The forest is fitted on at
    most ``max_fit_rows`` labelled good documents, chosen by a hash of their id; the
    threshold comes from all labelled rows.
    """
    counts = stored(rule_statistics(documents.select("doc_id", "text")).drop("text"), "quality-counts")
    judged = counts.withColumn("base_failed", fails_rules())
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = judged.where(~F.col("base_failed")).join(known, "doc_id")
    fit = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows).select(features()).collect()
    if not fit:
        return judged.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    forest = fit_forest(np.array([r[0] for r in fit]))
    score = _score(forest)
    threshold = _threshold(labelled.withColumn("anomaly", score))
    return judged.withColumn("anomaly", score).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
