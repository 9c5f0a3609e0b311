"""A keyed table of first occurrences, grown by idempotent merges.

The table keeps, per key, the row that sorts first by an ordering (for
log lines: earliest read, then smallest id).  Each merge writes one new
part and appends a commit record ``(version, base)``; the table is every
part from ``base`` to the latest committed version.

* In-order merges (no batch row sorts before the stored row of its key)
  append only the rows whose keys are new: one anti-join on the key, and
  the stored parts are never rewritten.
* A merge that would replace stored rows writes a full new snapshot part
  and moves ``base`` to it.

Each part notes which range of one key it holds for every value of the others (for log lines:
which bytes of which files), and a merge opens only parts whose ranges meet its own keys.
Log files grow, so new lines meet none and lines read again meet the part that holds them.

A merge that dies before its commit record leaves the table unchanged;
replaying a batch adds nothing, since its keys are already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logsift.session import stored


class SnapshotTable:
    def __init__(self, path: str, collapse: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                 order: Sequence[str], ranged: str):
        self.path = path.rstrip("/")
        self.collapse = collapse
        self.keys = list(keys)
        self.order = list(order)
        self.ranged = ranged
        self.others = [k for k in self.keys if k != ranged]

    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _part(self, version: int) -> str:
        return f"{self.path}/part-{version:08d}"

    def head(self, spark: SparkSession) -> tuple[int, int] | None:
        """(latest version, its base version), or None for an empty table."""
        try:
            row = spark.read.parquet(self._commits()).orderBy(F.col("version").desc()).first()
        except AnalysisException:
            return None
        return None if row is None else (int(row["version"]), int(row["base"]))

    def version(self, spark: SparkSession) -> int | None:
        h = self.head(spark)
        return None if h is None else h[0]

    def read(self, spark: SparkSession) -> DataFrame | None:
        h = self.head(spark)
        if h is None:
            return None
        return spark.read.parquet(*[self._part(v) for v in range(h[1], h[0] + 1)])

    def _write(self, spark: SparkSession, rows: DataFrame, version: int) -> None:
        """Write one part, then the key ranges it holds."""
        rows.write.mode("overwrite").parquet(self._part(version))
        held = spark.read.schema(rows.schema).parquet(self._part(version))
        ranges = held.groupBy(*self.others).agg(F.min(self.ranged).alias("__from"), F.max(self.ranged).alias("__to"))
        ranges.withColumn("__version", F.lit(version)).write.mode("overwrite").parquet(f"{self._part(version)}/_ranges")

    def parts_meeting(self, spark: SparkSession, rows: DataFrame) -> list[int]:
        """The parts that may hold keys of ``rows``."""
        latest, base = self.head(spark)
        ranges = spark.read.parquet(*(f"{self._part(v)}/_ranges" for v in range(base, latest + 1)))
        key = F.col(self.ranged)
        met = rows.select(*self.keys).join(ranges, self.others).where(key.between(F.col("__from"), F.col("__to")))
        return sorted(r["__version"] for r in met.select("__version").distinct().collect())

    def _commit(self, spark: SparkSession, version: int, base: int) -> None:
        spark.createDataFrame([(version, base)], "version long, base long").write.mode("append").parquet(
            self._commits())

    def merge(self, spark: SparkSession, batch: DataFrame) -> int:
        """Fold ``batch`` into the table; returns the new version number."""
        h = self.head(spark)
        fresh = stored(self.collapse(batch), "merge-batch")
        if h is None:
            self._write(spark, fresh, 0)
            self._commit(spark, 0, 0)
            return 0
        version, base = h
        current = self.read(spark)
        nxt = version + 1
        # One pass inserts the rows with new keys and notes whether any row belongs before a stored one.
        parts = [self._part(v) for v in self.parts_meeting(spark, fresh)]
        met = spark.read.schema(current.schema).parquet(*parts) if parts else current.limit(0)
        old = met.select(*self.keys, F.struct(*self.order).alias("__stored"))
        joined = fresh.withColumn("__new", F.struct(*self.order)).join(old, self.keys, "left")
        seen = Observation()
        joined = joined.observe(seen, F.count_if(F.col("__new") < F.col("__stored")).alias("earlier"))
        self._write(spark, joined.filter(F.col("__stored").isNull()).select(*current.columns), nxt)
        if seen.get["earlier"]:
            self._write(spark, self.collapse(current.unionByName(fresh.select(*current.columns))), nxt)
            base = nxt
        self._commit(spark, nxt, base)
        return nxt
