"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table with the columns of ``docs``;
the last returns the packed token sequences. ``run`` writes each stage's result to the
shared work folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import language, mixing, near_duplicates, packing, secrets
from logsift.llm.tables import marked, read
from logsift.session import configure, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts whose language can't be told: no letters, or a narrow margin."""
    configure(spark)
    found = language.language(F.col("text"), language.learn(docs))
    return docs.withColumn("_language", found).where("_language.sure").drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-identical texts: that with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so neither those that share a ``doc_id`` nor those
    without one are lost or left out. Of equal rows one stays. Texts are shuffled only where a row may have copies.
    """
    configure(spark)
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    members = stored(rows.select("doc_id", "_row").join(classes, "_row"), "pipeline-members")
    groups = stored(members.groupBy("component_id").agg(first.alias("_row"), F.count(F.lit(1)).alias("n")), "pipeline-groups")
    copies = members.join(groups.where("n > 1").select("component_id"), "component_id", "left_semi").select("_row")
    rows = marked(rows, "_row", stored(copies, "pipeline-copies"))
    chosen = rows.where("_marked").join(groups.select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return rows.where("not _marked").unionByName(chosen).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, access identifiers and keys by their kind."""
    configure(spark)
    docs = docs.withColumn("text", secrets.mask_secrets(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that no source, language or length dominates."""
    return mixing.sample(docs).where("mixing.kept").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024."""
    configure(spark)
    return packing.pack(packing.tokenize(docs.select("doc_id", "text")))


STAGES = [
    ("language id", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
