"""Named parquet tables under a root folder, as batch or streaming frames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsift.session import configure

# Files are never too old to be read, however far behind the newest they are.
MAX_FILE_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` (a file or a folder of parquet files).

    Spark cannot split a file that is a single row group.  Where tables are
    stored so, set ``spark.logsift.readPartitions`` to deal their rows out to
    that many tasks; unset, nothing is reshuffled.
    """
    df = configure(spark).read.parquet(table_path(root, name))
    parts = spark.conf.get("spark.logsift.readPartitions", None)
    return df.repartition(int(parts)) if parts else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of its parquet files.

    A folder is followed as files land in it.  A single file is addressed
    through a one-name glob, since the file stream source expects a folder
    or a pattern.
    """
    path = table_path(root, name)
    schema = configure(spark).read.parquet(path).schema
    if not os.path.isdir(path) and "://" not in path:
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
