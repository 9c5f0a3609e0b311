"""Sequences that many lists have in common, with anything in between."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import ship_package, work_dir

END = -1
_PLACES = "array<struct<gap: int, item: string, early: boolean>>"


def _places(items: list[str], sequence: list[str]) -> list[tuple[int, str, bool]]:
    """Items that could be added to a sequence which occurs in ``items``.

    Gap i lies before the sequence's item i, ``END`` after its first occurrence.  ``early`` tells
    whether an item also fits into the gap within that first occurrence.
    """
    ends = [-1]
    for item in sequence:
        ends.append(items.index(item, ends[-1] + 1))
    places = {(END, item): False for item in items[ends[-1] + 1:]}
    for early, stop in ((False, len(items)), (True, ends[-1] + 1)):
        for gap in reversed(range(len(sequence))):
            stop -= 1
            while items[stop] != sequence[gap]:
                stop -= 1
            places |= {(gap, item): early for item in items[ends[gap] + 1:stop]}
    return [(gap, item, early) for (gap, item), early in places.items()]


def common_sequences(rows: DataFrame, items: str, at_least: int) -> DataFrame:
    """``rows`` with each ``sequence`` that occurs in the list ``items`` and in ``at_least`` rows.

    A sequence occurs where its items stand in its order.  It is left out if a longer one occurs in
    the same rows.  Sequences grow by one item a round, all at once.  One isn't grown if some item
    always fits into the same gap of its first occurrence: whatever it grows into is then a piece of
    what the sequence with that item grows into.  So a script of n steps that many rows share takes
    n rounds, not 2**n sequences.  Only counts are grouped, never the rows of a sequence.
    Lists hold no nulls.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "common-sequences")
    ship_package(spark)
    places_in = F.udf(_places, _PLACES, useArrow=True)

    def written(df: DataFrame, name: str, mode: str = "error") -> DataFrame:
        df.write.mode(mode).parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    state, length = written(rows.withColumn("sequence", F.array().cast("array<string>")), "rows-0"), 0
    while True:
        places = state.select("sequence", F.explode(places_in(items, "sequence")).alias("place"))
        places = written(places.groupBy("sequence", "place.gap", "place.item").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("place.early").alias("n_early")), f"places-{length}")
        kinds = state.groupBy("sequence").agg(F.count(F.lit(1)).alias("rows")).join(places, "sequence", "left").groupBy("sequence").agg(
            F.coalesce(F.bool_or(F.col("n") == F.col("rows")), F.lit(False)).alias("contained"),
            F.coalesce(F.bool_or(F.col("n_early") == F.col("rows")), F.lit(False)).alias("covered"))
        kinds = written(kinds, f"kinds-{length}")
        found = written(state.join(kinds.where("not contained and size(sequence) > 0").select("sequence"), "sequence").select(*state.columns), "found", "append")
        longer = places.where((F.col("gap") == END) & (F.col("n") >= at_least)).join(kinds.where("not covered"), "sequence").select("sequence", "item")
        if longer.isEmpty():
            return found
        ahead = F.filter(places_in(items, "sequence"), lambda place: place["gap"] == END)["item"]
        grown = state.withColumn("item", F.explode(ahead)).join(longer, ["sequence", "item"])
        length += 1
        state = written(grown.withColumn("sequence", F.concat("sequence", F.array("item"))).select(*state.columns), f"rows-{length}")
