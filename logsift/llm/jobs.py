"""Jobs over the training-data tables, each ``(spark, root) -> DataFrame``.

They run an operator with production settings over whole tables and return one compact
row per document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import language, licenses, mixing, near_duplicates, near_vectors, nearest, packing, quality, repeats, secrets, warc
from logsift.llm.tables import expand, read
from logsift.session import work_dir


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like ordinary text, by fixed rules and an isolation forest."""
    judged = quality.judge(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Which license phrases and notices each document holds."""
    found = licenses.find_licenses(read(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, access identifiers and keys."""
    found = read(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG),
        F.sha2(secrets.describe(of(*secrets.STRONG)), 256).alias("base_sha256"),
        secrets.describe(F.col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = read(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    known = language.learn(documents.where(~F.col("held_out")))
    return expand(documents.select("doc_id", "held_out", "text"), language.language(F.col("text"), known)).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed training sequences."""
    pieces = packing.tokenize(read(spark, root, "documents").select("doc_id", "text"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep so that sources, languages and lengths are in balance."""
    rows = mixing.sample(read(spark, root, "documents"))
    return rows.select("doc_id", "source", "lang", "mixing.*")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives written from all pages hold for each page when read back."""
    folder = work_dir(spark, "warc") + "/archives"
    warc.write_warc(read(spark, root, "pages"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    held = warc.read_warc(spark, folder)
    digest = F.when(F.col("type") == "response", F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
    return held.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-identical texts each document belongs to, and which one to keep."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors point almost the same way as each vector, and which one to keep."""
    return near_vectors.near_vectors(read(spark, root, "embeddings"))


def describe_repeats(documents: DataFrame) -> DataFrame:
    """How much of each document was removed, in how many places, and a hash of what is left."""
    rest = repeats.remove_repeats(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return rest.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once every passage of 400 bytes that occurs again is removed."""
    return describe_repeats(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    vectors = read(spark, root, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))
