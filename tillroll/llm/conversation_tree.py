"""The tree of all beginnings that conversations share, with totals of every subtree.

Each distinct sequence of first turns is a node. Subtree totals come from parallel tree contraction: join rounds that
rake (add all leaves to their parents and remove them) and compress (take every other node out of chains without
branches). Rounds grow with the logarithm of the tree's depth for chains, however long. The removed chain nodes are then
put back in reverse order, each with the total of the node below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_spread
from tillroll.operators.ranking import PART, pin_ranges

_ROOT = "0.0"
_IDS_PER_ROW = 4096


def _before(pinned: DataFrame, key: str, totals: dict[str, Column], combine) -> DataFrame:
    """For keys that reach into several ranges: what their rows in earlier ranges come to. One row per range at most."""
    sums = pinned.groupBy(key, PART).agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sums.select(key, PART, *[combine(name).over(earlier).alias(name) for name in totals]).dropna())


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position, role and text: the turns of each conversation numbered from 1 in order of `turn`, null first.

    Null roles and texts become empty. Rows with the same turn number are in order of role and text; repeated rows are
    turns of their own. A conversation of any length is spread over ranges.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    pinned = pin_ranges(rows, ["conv_id", *order])
    carried = _before(pinned, "conv_id", {"_rows": F.count("*")}, F.sum)
    place = F.row_number().over(Window.partitionBy(PART, "conv_id").orderBy(*order))
    return pinned.withColumn("_place", place).join(carried, ["conv_id", PART], "left").select("conv_id", (F.col("_place") + F.coalesce("_rows", F.lit(0))).alias("position"), "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """Per turn: its node and the node before it, named by a 128-bit digest of all turns up to there, and its words."""
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    steps = number_turns(turns).select("conv_id", "position", F.xxhash64("position", "role", "text").alias("a"), F.xxhash64("text", "role", "position").alias("b"), words.cast("long").alias("words"))
    pinned = pin_ranges(steps, ["conv_id", "position"])
    carried = _before(pinned, "conv_id", {"_a": F.bit_xor("a"), "_b": F.bit_xor("b")}, F.bit_xor)
    so_far = Window.partitionBy(PART, "conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    found = pinned.withColumns({"x": F.bit_xor("a").over(so_far), "y": F.bit_xor("b").over(so_far)}).join(carried, ["conv_id", PART], "left")
    x, y = F.col("x").bitwiseXOR(F.coalesce("_a", F.lit(0))), F.col("y").bitwiseXOR(F.coalesce("_b", F.lit(0)))
    node, parent = F.concat_ws(".", x, y), F.concat_ws(".", x.bitwiseXOR(F.col("a")), y.bitwiseXOR(F.col("b")))
    return found.select("conv_id", F.col("position").alias("depth"), node.alias("node"), parent.alias("parent"), "words")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """`node` and, for each column of `values`, its sum over the node's subtree, itself included.

    `nodes` has node, parent (null for roots), depth (one more than the parent's) and n_children. Leaves under one parent are
    summed before they are shuffled, so a node may have any number of children.
    """
    # What removed nodes above a node still owe to its parent goes along with the node, apart from its own total.
    owed = {v: f"owed_{v}" for v in values}
    alive = nodes.select("node", "parent", "depth", F.col("n_children").alias("n"), *values, *[F.lit(0).cast("long").alias(o) for o in owed.values()]).checkpoint()
    bits = max(1, int(alive.agg(F.max("depth")).first()[0] or 0).bit_length())
    done, removed, turn = [], [], 0
    while not alive.isEmpty():
        leaf = F.col("n") == 0
        done.append(alive.where(leaf).select("node", *values))
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("raked"), *[F.sum(F.when(leaf, F.col(v) + F.col(o))).alias(f"more_{v}") for v, o in owed.items()],
            F.min("node").alias("only"), F.min("depth").alias("only_depth"), F.min("n").alias("only_n"),
            *[F.min(o).alias(f"only_{o}") for o in owed.values()])
        # In a chain, neighbours differ in this bit of their depth or stay: no two that touch are taken out together.
        bit, side = turn % bits, 1 - turn // bits % 2
        taken = ((F.col("n") == 1) & (F.col("only_n") > 0) & F.col("parent").isNotNull()
                 & (F.getbit("depth", F.lit(bit)) == side) & (F.getbit("only_depth", F.lit(bit)) == 1 - side))
        grown = alive.where(~leaf).join(below, "node").select(
            "node", "parent", "depth", (F.col("n") - F.col("raked")).alias("n"), "only", taken.alias("taken"), *owed.values(), *[f"only_{o}" for o in owed.values()],
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]).checkpoint()
        out = grown.where("taken")
        removed.append(out.select("node", "only", *[(F.col(v) + F.col(f"only_{o}")).alias(v) for v, o in owed.items()]))
        lifted = out.select(F.col("only").alias("node"), F.col("parent").alias("above"), *[(F.col(v) + F.col(o)).alias(f"more_{v}") for v, o in owed.items()])
        alive = (grown.where("not taken").join(lifted, "node", "left")
                 .select("node", F.coalesce("above", "parent").alias("parent"), "depth", "n", *values,
                         *[(F.col(o) + F.coalesce(f"more_{v}", F.lit(0))).alias(o) for v, o in owed.items()]).checkpoint())
        turn += 1
    totals = done[0] if done else alive.select("node", *values)
    for more in done[1:]:
        totals = totals.unionByName(more)
    for out in reversed(removed):
        if not out.isEmpty():
            known = totals.select(F.col("node").alias("only"), *[F.col(v).alias(f"more_{v}") for v in values])
            totals = totals.unionByName(out.join(known, "only").select("node", *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values]).checkpoint())
    return totals


def _digest_members(members: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its members' ids, ascending and joined by commas. Long lists pass through in pieces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, nodes, digests = None, None, [], []
        for batch in batches:
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    state.update(b",")
                else:
                    if last is not None:
                        nodes.append(last)
                        digests.append(state.hexdigest())
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
            nodes, digests = [], []
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = members.groupBy("node", F.floor(F.col("conv_id") / _IDS_PER_ROW).alias("piece")).agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), from the empty one that all conversations share.

    Columns: conv_id, the smallest conversation that starts so; depth, its number of turns; parent_conv_id, that of the
    sequence without its last turn; n_convs; n_children; n_leaves, the sequences in the subtree that nothing follows;
    saved_tokens, the words that need not be stored or processed again if each sequence in the subtree is kept once;
    ends_sha256, a digest of the conversations that end here. `turns` has conv_id, turn, role and text, as for
    number_turns. `conversations` (conv_id) adds conversations without turns. Without any conversation there are no rows.
    """
    paths = _paths(turns).checkpoint()
    lengths = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        lengths = conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "full")
    ends = lengths.select("conv_id", F.coalesce("node", F.lit(_ROOT)).alias("node")).checkpoint()
    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = paths.groupBy("depth", "node", "parent").agg(*counts, F.min("words").alias("words"))
    root = ends.agg(*counts).where("n_convs > 0").select(F.lit(0).alias("depth"), F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "*", F.lit(0).cast("long").alias("words"))
    named = inner.unionByName(root).checkpoint()
    children = named.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = named.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()
    valued = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    totals = subtree_totals(valued, ["n_leaves", "saved_tokens"])
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = join_spread(nodes, parents, "parent", "left").join(totals, "node").join(_digest_members(ends), "node", "left")
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"))
