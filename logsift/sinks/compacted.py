"""A partitioned table that live jobs add small files to and that merges them into large ones.

The table is what its commits say: each names the data files it adds and those it replaces. A
commit appears in one step, so readers see all of it or nothing, appends and merges never wait for each
other, and a job that dies before its commit leaves no trace for readers. Replaced files stay where they are
for readers that still use them; ``replaced_files`` lists what may be deleted later.

Should two merges replace the same files, the first by name counts and the other is ignored: both
hold the same rows.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logsift.sources.storage import list_files, open_file, resolve

TARGET_BYTES = 128 << 20


class CompactedTable:
    def __init__(self, path: str, schema: StructType, by: Sequence[str]):
        """``schema`` is that of the table's rows, ``by`` its partition columns."""
        self.path, self.schema, self.by = path.rstrip("/"), schema, list(by)

    # ---------------------------------------------------------------- commits

    def _commit(self, name: str, add: dict[str, int], replace: Sequence[str] = ()) -> None:
        files, folder = resolve(f"{self.path}/commits")
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{name}.part") as f:
            f.write(json.dumps({"add": add, "replace": list(replace)}).encode())
        files.move(f"{folder}/{name}.part", f"{folder}/{name}.json")

    def _names(self) -> list[str]:
        return [path for path, _, _ in list_files(f"{self.path}/commits/*.json")]

    def _state(self) -> tuple[dict[str, int], set[str], int]:
        """Current data files with their sizes, replaced ones, and the number of the latest merge."""

        def load(path: str) -> dict:
            with open_file(path) as f:
                return json.load(f)

        names = self._names()
        with ThreadPoolExecutor(16) as pool:
            commits = dict(zip(names, pool.map(load, names), strict=True))
        current: dict[str, int] = {}
        merges = []
        for name, commit in commits.items():
            if commit["replace"]:
                merges.append((name, commit))
            else:
                current |= commit["add"]
        replaced: set[str] = set()
        for _, commit in sorted(merges):
            if current.keys() >= set(commit["replace"]):
                current = {f: n for f, n in current.items() if f not in commit["replace"]} | commit["add"]
                replaced |= set(commit["replace"])
        return current, replaced, max((int(name.rpartition("/merge-")[2][:10]) for name, _ in merges), default=0)

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write rows to a folder of their own; returns its files, relative to the table."""
        run = f"data/run={uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy(*self.by).parquet(f"{self.path}/{run}")
        found = list_files(f"{self.path}/{run}/**/*.parquet")
        return {run + path.partition(run)[2]: size for path, size, _ in found}

    def _read(self, spark: SparkSession, files: Sequence[str]) -> DataFrame:
        if not files:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/{f}" for f in files))

    # ------------------------------------------------------------------- use

    def append(self, rows: DataFrame, batch: int | str) -> None:
        """Add a batch; one that was added before is left as it is."""
        name = f"append-{batch}"
        if not any(path.endswith(f"/{name}.json") for path in self._names()):
            self._commit(name, self._write(rows))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows committed by now."""
        return self._read(spark, sorted(self._state()[0]))

    def replaced_files(self) -> list[str]:
        return [f"{self.path}/{f}" for f in sorted(self._state()[1])]

    def merge(self, spark: SparkSession, target: int = TARGET_BYTES) -> int:
        """Merge each partition's files that are smaller than ``target``; returns how many were replaced.

        Rows are dealt to files by their content, so that a task that is run again writes the same ones.
        """
        current, _, number = self._state()
        partitions = defaultdict(list)
        for file, size in current.items():
            if size < target:
                partitions[file.split("/", 2)[2].rpartition("/")[0]].append(file)
        small = {p: files for p, files in partitions.items() if len(files) > 1}
        chosen = sorted(f for files in small.values() for f in files)
        if not chosen:
            return 0
        pieces = {p: -(-sum(current[f] for f in files) // target) for p, files in small.items()}
        rows = self._read(spark, chosen)
        piece = F.lit(0)
        large = [(p, n) for p, n in pieces.items() if n > 1]
        if large:
            sizes = spark.createDataFrame(large, "_partition string, _pieces int")
            folder = F.regexp_extract(F.col("_metadata.file_path"), r"/run=[0-9a-f]+/(.*)/[^/]*$", 1)
            rows = rows.withColumn("_partition", folder).join(F.broadcast(sizes), "_partition", "left")
            piece = F.pmod(F.xxhash64(*self.schema.names), F.coalesce("_pieces", F.lit(1)))
        merged = self._write(rows.withColumn("_piece", piece).repartition(*self.by, "_piece"))
        self._commit(f"merge-{number + 1:010d}-{uuid.uuid4().hex}", merged, chosen)
        return len(chosen)
