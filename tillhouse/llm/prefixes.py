"""The trie of conversations that start alike, and what sharing their openings saves.

A node is a distinct sequence of first turns. It is named by its depth and by the smallest
conversation that starts with it. Sums over subtrees come from an Euler tour of the trie: each node
has an enter and an exit arc, and each arc a successor. Pointer jumping finds every arc's place on the
tour, in a number of rounds that grows with the logarithm of its length. The rows of a subtree then
lie between the places of its two arcs, so its sums are differences of running sums.

Nothing gathers a node's children or members: a third of all conversations may start alike.

Turns are told apart by their place, role and text; sequences by 128 bits of hash. Null roles and
texts count as empty. Turns that tie in place are ordered by role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.merge import rank_within

ROUNDS = 8  # of pointer jumping between two checkpoints
BLOCK = 100_000  # arcs whose running sums one task computes
BUSY_PARENTS = 100_000  # parents with so many children that they are sent to these, at most
LISTED = 50_000  # conversation ids written as one text before they meet the others of their node
_KEY = ["depth", "one", "two"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's prefixes, the empty one included, with hashes of them and of their parents."""
    order = Window.partitionBy("conv_id").orderBy("place", "role", "turn_hash")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    placed = (
        turns.where("place is not null")
        .select("conv_id", "place", role.alias("role"), F.xxhash64(text).alias("turn_hash"),
                F.xxhash64(F.lit(1), text).alias("other_hash"), F.char_length(text).cast("long").alias("chars"))
        .withColumn("depth", F.row_number().over(order).cast("long"))
    )
    whole = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.withColumns({
        "own_one": F.xxhash64("depth", "role", "turn_hash", "other_hash"),
        "own_two": F.xxhash64(F.lit(1), "depth", "role", "turn_hash", "other_hash"),
    }).withColumns({"one": F.bit_xor("own_one").over(whole), "two": F.bit_xor("own_two").over(whole)})
    zero = F.lit(0).cast("long")
    roots = turns.select("conv_id").distinct().select(
        "conv_id", *[zero.alias(c) for c in _KEY], F.lit(None).cast("long").alias("up_one"),
        F.lit(None).cast("long").alias("up_two"), zero.alias("chars"),
    )
    return hashed.select(
        "conv_id", *_KEY, F.col("one").bitwiseXOR(F.col("own_one")).alias("up_one"),
        F.col("two").bitwiseXOR(F.col("own_two")).alias("up_two"), "chars",
    ).unionByName(roots)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node, with a number, its members and its children."""
    nodes = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"), F.min("up_one").alias("up_one"), F.min("up_two").alias("up_two"),
    ).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, _KEY, "left").fillna(0, ["n_children"]).checkpoint()


def _with_parents(nodes: DataFrame) -> DataFrame:
    """All nodes but the root, each with its parent's number, conversation and number of children."""
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"),
    )
    # At most BUSY_PARENTS nodes can have more children than this.
    many = max(nodes.count() // BUSY_PARENTS, 1000)
    key = ["depth", "up_one", "up_two"]
    busy = F.broadcast(parents.where(F.col("siblings") > many))
    below = nodes.where("depth > 0").select("node", "conv_id", *key)
    others = below.join(F.broadcast(parents.where(F.col("siblings") > many).select(*key)), key, "left_anti")
    return below.join(busy, key).unionByName(others.join(parents.where(F.col("siblings") <= many), key))


def _tour(nodes: DataFrame, linked: DataFrame) -> DataFrame:
    """(arc, next): the arcs of the tour. A node's enter arc is twice its number, its exit arc one more."""
    ranked = rank_within(linked, ["parent"], ["conv_id"], "rank").select("node", "parent", "siblings", "rank").checkpoint()
    following = ranked.select("parent", (F.col("rank") - 1).alias("rank"), F.col("node").alias("sibling"))
    enter, leave = (lambda name: F.col(name) * 2), (lambda name: F.col(name) * 2 + 1)
    return (
        ranked.where("rank = 1").select(enter("parent").alias("arc"), enter("node").alias("next"))
        .union(nodes.where("n_children = 0").select(enter("node"), leave("node")))
        .union(ranked.where("rank < siblings").join(following, ["parent", "rank"]).select(leave("node"), enter("sibling")))
        .union(ranked.where("rank = siblings").select(leave("node"), leave("parent")))
        .union(nodes.where("depth = 0").select(leave("node"), F.lit(None).cast("long")))
    )


def steps_to_end(links: DataFrame) -> DataFrame:
    """(arc, steps): how many links lead from each element of a list (arc, next) to its last one.

    Every element knows the ones a step before and after it. In each round it tells them of each
    other, so the step doubles. A round is one shuffle, in which no element gets more than three
    rows, and the number of rounds is known from the start.
    """
    none = F.lit(None).cast("long")

    def told(messages: list[F.Column], rows: DataFrame) -> DataFrame:
        return rows.select(F.inline(F.array(*messages))).where("arc is not null").groupBy("arc").agg(
            *[F.max(c).alias(c) for c in ("prev", "next", "steps")]
        )

    def message(to: str, prev=none, next=none, steps=none) -> F.Column:
        return F.struct(F.col(to).alias("arc"), prev.alias("prev"), next.alias("next"), steps.alias("steps"))

    first_steps = F.when(F.col("next").isNull(), 0).otherwise(1).cast("long")
    state = told([message("arc", next=F.col("next"), steps=first_steps), message("next", prev=F.col("arc"))], links)
    ended = F.when(F.col("next").isNull(), F.col("arc"))
    for number in range(max(links.count() - 1, 0).bit_length()):
        if number % ROUNDS == ROUNDS - 1:
            state = state.checkpoint()
        covered = F.col("steps") + 2**number
        state = told([
            message("prev", next=F.col("next"), steps=covered), message("next", prev=F.col("prev")),
            message("ended", steps=F.col("steps")),
        ], state.withColumn("ended", ended))
    return state.select("arc", "steps")


def _subtree_sums(nodes: DataFrame, tour: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens) over each node's subtree."""
    steps = steps_to_end(tour)
    values = nodes.select(
        (F.col("node") * 2).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    # Counted from the end of the tour: what lies behind a node's enter arc, less what lies behind its exit arc.
    placed = steps.join(values, "arc", "left").fillna(0, ["leaf", "saved"]).withColumn(
        "block", F.expr(f"steps div {BLOCK}")
    )
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("block").orderBy("steps")
    blocks = placed.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).select(
        "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")]
    )
    running = placed.select("arc", "block", *[F.sum(c).over(inside).alias(c) for c in ("leaf", "saved")]).join(blocks, "block")
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    return running.groupBy(F.expr("arc div 2").alias("node")).agg(
        F.sum(sign * (F.col("leaf") + F.col("leaf_before"))).alias("n_leaves"),
        F.sum(sign * (F.col("saved") + F.col("saved_before"))).alias("saved_tokens"),
    )


def _ends(prefixes: DataFrame) -> DataFrame:
    """(depth, one, two, ends_sha256): digest of the conversations that end at each node where some do.

    A digest needs its ids in order, one after the other. They are first written as texts of up to
    LISTED ids, in parallel for one node as well, so that little is left to do in one place.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("end.*", "conv_id")
    placed = last.repartitionByRange(*_KEY, "conv_id").sortWithinPartitions(*_KEY, "conv_id")

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["piece"] = frame.groupby(_KEY).cumcount() // LISTED
            yield frame.groupby([*_KEY, "piece"], as_index=False).agg(
                first=("conv_id", "min"), ids=("conv_id", lambda ids: ",".join(map(str, ids)))
            )[[*_KEY, "first", "ids"]]

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for frame in frames:
            done = []
            for *own, _, ids in frame.itertuples(index=False):
                if own != key:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*_KEY, "ends_sha256"]).astype(dict.fromkeys(_KEY, "int64"))
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*_KEY, "ends_sha256"])

    schema = "depth long, one long, two long"
    texts = placed.mapInPandas(listed, f"{schema}, first long, ids string")
    return texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInPandas(digests, f"{schema}, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over conversations, given as turns (conv_id, place, role, text).

    A row without a place stands for a conversation, which then may have no turns at all. Returns
    conv_id (the smallest member) and depth, parent_conv_id, n_convs, n_children, n_leaves in the
    subtree, saved_tokens (code points that its nodes share, each counted for all members but one)
    and ends_sha256, a digest of the members that end here. An empty table has no trie.
    """
    prefixes = _prefixes(turns).checkpoint()
    nodes = _nodes(prefixes)
    linked = _with_parents(nodes).checkpoint()
    sums = _subtree_sums(nodes, _tour(nodes, linked))
    return (
        nodes.join(linked.select("node", "parent_conv_id"), "node", "left").join(sums, "node")
        .join(_ends(prefixes), _KEY, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    )
