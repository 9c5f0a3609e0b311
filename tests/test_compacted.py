"""Tables whose small files are merged while they are read and written."""

import pytest
from pyspark.sql import functions as F

from logsift.sinks.compacted import CompactedTable


@pytest.fixture
def table(spark, tmp_path):
    schema = spark.range(0).select("id", F.lit("x").alias("text"), F.lit("p").alias("kind")).schema
    return CompactedTable(str(tmp_path / "table"), schema, ["kind"])


def _rows(spark, start, stop):
    return spark.range(start, stop).select("id", F.lit("same text").alias("text"), (F.col("id") % 3).cast("string").alias("kind"))


def _ids(frame):
    return sorted(r["id"] for r in frame.collect())


def _files(table, spark):
    return table.read(spark).select("kind", F.col("_metadata.file_path").alias("file")).distinct().count()


def test_readers_see_each_row_once_before_during_and_after_a_merge(spark, table, monkeypatch):
    assert table.read(spark).collect() == [] and table.merge(spark) == 0
    for n in range(4):
        table.append(_rows(spark, 10 * n, 10 * n + 10), n)
    table.append(_rows(spark, 0, 10), 0)  # the same batch again
    before = table.read(spark)
    write = table._write

    def interrupted(rows):
        files = write(rows)
        table.append(_rows(spark, 40, 50), 4)
        assert _ids(table.read(spark)) == list(range(50))
        return files

    monkeypatch.setattr(table, "_write", lambda rows: (monkeypatch.setattr(table, "_write", write), interrupted(rows))[1])
    assert table.merge(spark) > 3
    assert _ids(table.read(spark)) == list(range(50)) and _ids(before) == list(range(40))
    assert table.merge(spark) > 3, "the files added meanwhile come next"
    assert _files(table, spark) == 3 and table.merge(spark) == 0


def test_a_merge_that_dies_changes_nothing(spark, table, monkeypatch):
    for n in range(3):
        table.append(_rows(spark, 10 * n, 10 * n + 10), n)
    commit = table._commit
    monkeypatch.setattr(table, "_commit", lambda *a, **k: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        table.merge(spark)
    assert _ids(table.read(spark)) == list(range(30))
    monkeypatch.setattr(table, "_commit", commit)
    assert table.merge(spark) and _ids(table.read(spark)) == list(range(30)) and _files(table, spark) == 3


def test_of_two_merges_of_the_same_files_one_counts(spark, table, monkeypatch):
    for n in range(3):
        table.append(_rows(spark, 10 * n, 10 * n + 10), n)
    state = table._state()
    table.merge(spark)
    monkeypatch.setattr(table, "_state", lambda: state)
    table.merge(spark)
    monkeypatch.undo()
    assert _ids(table.read(spark)) == list(range(30))
    table.append(_rows(spark, 30, 40), 3)
    table.merge(spark)
    assert _ids(table.read(spark)) == list(range(40)) and _files(table, spark) == 3


def test_large_partitions_are_cut(spark, table):
    together = "spark.sql.adaptive.coalescePartitions.enabled"  # joins pieces as small as these
    spark.conf.set(together, "false")
    for n in range(3):
        table.append(spark.range(1000 * n, 1000 * n + 1000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"), F.lit("one").alias("kind")), n)
    table.merge(spark, target=150_000)
    spark.conf.set(together, "true")
    assert _ids(table.read(spark)) == list(range(3000)) and 1 < _files(table, spark) <= 4
