"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

A node is a distinct sequence of first turns (role and text); the root has none. The turns of
a conversation become positional columns, ``BLOCK`` to a row, and one ROLLUP over these columns
counts all prefixes at once. Longer conversations go on in further rows, which start from the
node that the previous row ended in.

Nodes are named by their smallest conversation and their depth. So each node belongs to one
conversation, and a second ROLLUP over what the conversations own gives the totals of all
subtrees without walking the trie.

Turns are ordered by ``turn`` (null first), then role and text; a null role or text counts as
empty. Repeated rows are repeated turns. Rows without a ``conv_id`` are left out. Without
conversations there is no node, not even a root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import digests
from logsift.session import stored

BLOCK = 4
WORD = r"[^\x20\x09-\x0D]+"
SLOTS = [f"t{i}" for i in range(1, BLOCK + 1)]


def _step(position: Column, turn: Column) -> Column:
    """What a turn adds to the key of a path; keys are combined by exclusive or."""
    return F.struct(F.xxhash64(position, turn).alias("a"), F.xxhash64(F.lit("b"), position, turn).alias("b"))


def _join(x: Column, y: Column) -> Column:
    return F.struct(x["a"].bitwiseXOR(y["a"]).alias("a"), x["b"].bitwiseXOR(y["b"]).alias("b"))


def _none() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _turns(turns: DataFrame) -> DataFrame:
    """Each turn as a hash with its place, its conversation's length and the path up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "text")
    id = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    rows = rows.select(
        "conv_id", F.struct(id.alias("id"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")).alias("turn"),
        F.row_number().over(ordered).alias("position"), F.count(F.lit(1)).over(conversation).alias("length"))
    rows = rows.withColumn("step", _step(F.col("position"), F.col("turn.id")))
    so_far = conversation.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("path", F.struct(*(F.bit_xor(f"step.{k}").over(so_far).alias(k) for k in "ab")))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``BLOCK`` turns to a row, with the path before them; a conversation without turns has one empty row."""
    slot = (F.col("position") - 1) % BLOCK
    blocks = turns.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("block")).agg(
        F.max("length").alias("length"),
        F.max(F.when(slot == 0, _join(F.col("path"), F.col("step")))).alias("before"),
        *(F.max(F.when(slot == i, F.col("turn"))).alias(name) for i, name in enumerate(SLOTS)))
    ids = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    empty = ids.join(blocks.where("block = 0"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("length"), _none().alias("before"),
        *(F.lit(None).cast(blocks.schema[s].dataType).alias(s) for s in SLOTS))
    return blocks.unionByName(empty)


def _prefixes(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the conversations of every prefix, with its depth, path, parent's path and last turn."""
    found = blocks.sparkSession.sql(
        f"""SELECT block, before, {", ".join(SLOTS)}, {BLOCK} - bit_count(grouping_id()) AS used, min(conv_id) AS conv_id, {totals}
            FROM {{blocks}} GROUP BY block, before, ROLLUP ({", ".join(SLOTS)})""", blocks=blocks)
    last = F.get(F.array(*SLOTS), F.col("used") - 1)
    at = F.col("block") * BLOCK
    found = found.withColumn("last", last).where("last IS NOT NULL OR (block = 0 AND used = 0)")
    steps = [F.when(F.col("used") > i, _step((at + i + 1).cast("int"), F.col(f"{s}.id"))).otherwise(_none()) for i, s in enumerate(SLOTS)]
    own = _step((at + F.col("used")).cast("int"), F.col("last.id"))
    found = found.withColumn("path", reduce(_join, steps, F.col("before"))).withColumn("depth", at + F.col("used"))
    return found.withColumn("parent", F.when(F.col("depth") > 0, _join(F.col("path"), own))).drop("block", "before", "used", *SLOTS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node that each conversation ends in.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` adds the ``conv_id`` of
    conversations that may have no turns. Nodes: ``path`` (the node's key), ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    from here down) and ``saved_tokens`` (words from here down that need not be stored again because
    conversations share them). Ends: ``path, conv_id``.
    """
    placed = stored(_turns(turns), "trie-turns")
    blocks = stored(_blocks(placed, turns if conversations is None else conversations), "trie-blocks")
    nodes = _prefixes(blocks, "count(*) AS n_convs, max(length) AS longest")
    saved = (F.col("n_convs") - 1) * F.coalesce("last.words", F.lit(0))
    nodes = nodes.select("path", "parent", "conv_id", "depth", "n_convs", saved.alias("saved"), (F.col("longest") == F.col("depth")).cast("long").alias("leaf"))
    nodes = stored(nodes, "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = _prefixes(blocks.join(owned, "conv_id"), "sum(saved) AS saved_below, sum(leaves) AS n_leaves").select("conv_id", "depth", "saved_below", "n_leaves")
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, "parent", "left")
    children = named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    named = named.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
    named = named.join(below, ["conv_id", "depth"]).join(children, ["conv_id", "depth"], "left").select(
        "path", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"))
    ends = placed.where("position = length").select("path", "conv_id").unionByName(blocks.where("length = 0").select(_none().alias("path"), "conv_id"))
    return named, ends


def describe(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes with ``ends_sha256``: a hash of the ids of the conversations that end there, in order.

    Ids are joined in runs first, so that a node where very many conversations end is hashed from
    a few long texts.
    """
    nodes, ends = conversation_trie(turns, conversations)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = ends.groupBy("path.a", "path.b", F.floor(F.col("conv_id") / 4096).alias("run")).agg(ids.alias("ids"))
    hashes = digests(runs, ["a", "b"], ["run"], "ids", ",").select(F.struct("a", "b").alias("path"), "sha256")
    return nodes.join(hashes, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
