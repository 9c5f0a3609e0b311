"""Follow a landing folder of finished log files as a stream.

Collectors drop complete files into the folder; each new file's lines are
emitted once, and the checkpoint resumes after a restart.  With
``start='latest'`` the files already present when the job first starts are
skipped: their names are saved beside the checkpoint on the first start and
reused on every restart.  Names, not modification times, decide, because
``mv`` and ``rsync -t`` land files that look old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logsift.sources.tables import MAX_FILE_AGE


def files_at_start(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """``(present)``: the files in ``folder`` when the job first started."""
    path = checkpoint.rstrip("/") + "_files_at_start"
    saved = spark.read.schema("present string")
    try:
        return saved.parquet(path)
    except AnalysisException:
        pass
    # Only names are listed; the binary source reads no content that is not selected.
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        present = listing.load(folder).select(F.col("_metadata.file_path").alias("present"))
    except AnalysisException:  # nothing there yet
        present = spark.createDataFrame([], "present string")
    present.write.parquet(path)
    return saved.parquet(path)


def follow_logs(spark: SparkSession, folder: str, source: str, checkpoint: str, start: str = "latest",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``folder`` as a stream of (origin_path, source, value).

    Lines are cut on LF only.  ``start='earliest'`` also emits the files
    already present.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(folder).withColumn("file", F.col("_metadata.file_path"))
    if start == "latest":
        present = files_at_start(spark, folder, checkpoint)
        df = df.join(present, df["file"] == present["present"], "left_anti")
    return df.select(F.regexp_replace("file", r"^file:(//)?", "").alias("origin_path"), F.lit(source).alias("source"), "value")
