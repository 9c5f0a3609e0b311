"""Search texts for a large table of plain strings, such as known bad addresses, hosts and commands.

Strings and texts are cut into names, such as words, numbers and whole addresses. Each string is looked
up by the one name in it that the fewest other strings share, so long lists of similar commands don't all
meet in one place, and the work grows with the texts and not with texts times strings. What the lookup finds
is then checked letter by letter. An indicator counts only where it stands free: not inside a longer word,
number or address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import stored

# Dots between letters or digits belong to a name, since an indicator can't begin or end at them.
NAME = r"[a-z0-9_-]++(?:(?<=[a-z0-9])\.(?=[a-z0-9])[a-z0-9_-]++)*+"
FREE_BEFORE, FREE_AFTER = r"(?<![a-z0-9_-])(?<![a-z0-9]\.)", r"(?![a-z0-9_-])(?!\.[a-z0-9])"


def _names(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(NAME), F.lit(0))


def _free_standing(text: Column, indicator: Column) -> Column:
    """Whether a lower-case text holds an indicator that touches no further letter or digit."""
    return F.rlike(text, F.concat(F.lit(FREE_BEFORE + r"\Q"), indicator, F.lit(r"\E" + FREE_AFTER)))


def clean_indicators(indicators: DataFrame) -> DataFrame:
    """Distinct stripped, lower-case ``indicator`` values that are not empty."""
    return indicators.select(F.lower("indicator").alias("indicator")).where("indicator != ''").distinct()


def lookup_keys(indicators: DataFrame) -> DataFrame:
    """Each ``indicator`` with the ``key`` to look it up by: a hash of the rarest name in it, of equally rare ones the longest.

    Indicators without a name get their first character's.
    """
    names = indicators.select("indicator", F.explode_outer(F.array_distinct(_names(F.col("indicator")))).alias("name"))
    name = F.coalesce("name", F.left("indicator", F.lit(1)))
    keys = names.select("indicator", F.xxhash64(name).alias("key"), F.length(name).alias("length"))
    # Most names are in one indicator only; a left join with the few others leaves the rows of an indicator together.
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("shared")).where("shared > 1")
    order = F.coalesce("shared", F.lit(1)) - F.col("length") / (F.col("length") + 1)  # the fraction only decides between equals
    return keys.join(shared, "key", "left").groupBy("indicator").agg(F.min_by("key", order).alias("key"))


def find_indicators(texts: DataFrame, text: str, indicators: DataFrame) -> DataFrame:
    """The rows of ``texts`` with each ``indicator`` they contain, ignoring case.

    ``indicators`` comes from ``clean_indicators``. A row appears once for each indicator in it; rows
    without any, or without text, are left out.
    """
    low = F.col("_low")
    wanted = stored(lookup_keys(indicators).withColumnRenamed("key", "_key"), "indicator-keys")
    names = _names(low)
    if not indicators.where(~F.col("indicator").rlike(NAME)).isEmpty():
        names = F.concat(names, F.split(F.regexp_replace(low, NAME, ""), ""))
    keys = F.array_distinct(F.transform(names, lambda name: F.xxhash64(name)))
    rows = texts.withColumn("_low", F.lower(text)).where(F.length("_low") > 0).withColumn("_key", F.explode(keys))
    return rows.join(wanted, "_key").where(_free_standing(low, F.col("indicator"))).drop("_key", "_low")
