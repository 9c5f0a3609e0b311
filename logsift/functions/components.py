"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import stored


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of a link; a component is named by its smallest node.

    Each round points all neighbours of a node to the smallest of them, first upwards, then
    downwards, until every link leads straight to its component's name. Links never grow in
    number, and rounds grow with the logarithm of the longest chain. Links with a null end
    are ignored.
    """
    ends = F.col(a), F.col(b)
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    given = stored(whole.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct(), "components")
    loops, current = given.where("high = low").select("low"), given.where("high != low")
    before = None
    for _ in range(max_rounds):
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        upper = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        smallest = upper.groupBy("high").agg(F.min("low").alias("root"))
        lower = upper.join(smallest, "high").select(F.explode(F.array(F.struct("high", "root"), F.struct(F.col("low").alias("high"), "root"))).alias("link"))
        current = stored(lower.select(F.col("link.high"), F.col("link.root").alias("low")).where("high != low").distinct(), "components")
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    roots = current.select("low").union(loops.join(current, loops["low"] == current["high"], "left_anti")).distinct()
    return current.toDF("node", "component").unionByName(roots.select(F.col("low").alias("node"), F.col("low").alias("component")))
