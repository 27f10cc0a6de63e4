"""Formatting reply trees as training conversations.

A message names the message it replies to. Each path from a first message to one without replies
is a branch. Branches are found by self-joins that double the distance to the ancestors they
reach, so a thread of n messages takes log2(n) joins. They are ranked by the mean score of their
messages, and each one chosen becomes one conversation:

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>

Inside a role or text a backslash precedes every backslash, every `###`, the slash of `</turn>`
and, in roles, every colon. So control strings never occur in a text, and `unescape` restores it.

Null texts and roles are empty. A message whose parent is missing starts a tree. Messages that
reply to one another in a circle reach no first message and are left out. Of rows that repeat a
message_id in a tree, the smallest by parent, role and text counts. Of branches with equal scores the
one whose last message has the smaller id ranks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "### "
END = "</turn>\n"
_TEXT_CONTROLS = r"\\|###|(?<=<)/(?=turn>)"
_ROLE_CONTROLS = _TEXT_CONTROLS + "|:"


def escape(text: Column, controls: str = _TEXT_CONTROLS) -> Column:
    return F.regexp_replace(text, f"({controls})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, message_id, distance) for each message on each path from a leaf to its root.

    messages: tree_id, message_id, parent_id; one row per message. Read it from a checkpoint.
    """
    ids = messages.select("tree_id", "message_id", "parent_id")
    parents = ids.select(F.col("tree_id").alias("t"), F.col("message_id").alias("known")).distinct()
    same_tree = F.col("tree_id").eqNullSafe(F.col("t"))
    up = (
        ids.join(parents, same_tree & (F.col("parent_id") == F.col("known")), "left")
        .select("tree_id", "message_id", F.col("known").alias("above"))
        .checkpoint()
    )
    replied = up.where("above is not null").select(F.col("tree_id").alias("t"), F.col("above").alias("known")).distinct()
    leaves = up.join(replied, same_tree & (F.col("message_id") == F.col("known")), "left_anti")
    reach = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("distance"))
    longest = ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    # Each message that has an ancestor at the distance `reached`, with that ancestor.
    links = up.where("above is not null").select(F.col("tree_id").alias("t"), F.col("message_id").alias("known"), "above")
    reached = 1
    while reached < longest:
        further = reach.join(links, same_tree & (F.col("message_id") == F.col("known"))).select(
            "tree_id", "leaf", F.col("above").alias("message_id"), (F.col("distance") + reached).alias("distance")
        )
        reach = reach.unionByName(further).checkpoint()
        nearer, upper = links.alias("n"), links.alias("u")
        links = nearer.join(upper, F.expr("n.t <=> u.t and n.above = u.known")).select("n.t", "n.known", "u.above").checkpoint()
        reached *= 2
    roots = ids.join(parents, same_tree & (F.col("parent_id") == F.col("known")), "left_anti")
    rooted = reach.join(roots.select(F.col("tree_id").alias("t"), F.col("message_id").alias("known")),
                        same_tree & (F.col("message_id") == F.col("known")), "left_semi")
    whole = rooted.select(F.col("tree_id").alias("t"), F.col("leaf").alias("known"))
    return reach.join(whole, same_tree & (F.col("leaf") == F.col("known")), "left_semi")


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The `per_tree` best branches of each tree as conversations.

    messages: tree_id, message_id, parent_id, role, text, score. Returns tree_id, leaf, rank,
    formatted, and loss_spans: start and length in code points of what assistants say, escaped.
    """
    first = F.min(F.struct("parent_id", "role", "text", "score")).alias("m")
    kept = messages.groupBy("tree_id", "message_id").agg(first).select("tree_id", "message_id", "m.*").checkpoint()
    paths = branches(kept)
    scored = (
        paths.join(kept.select(F.col("tree_id").alias("t"), F.col("message_id").alias("known"), "score"),
                   F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("message_id") == F.col("known")))
        .groupBy("tree_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    )
    ranked = scored.withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    ).where(F.col("rank") <= per_tree)
    chosen = ranked.select(F.col("tree_id").alias("t"), F.col("leaf").alias("best"), "rank")
    role = escape(F.coalesce("role", F.lit("")), _ROLE_CONTROLS)
    turns = (
        paths.join(chosen, F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("leaf") == F.col("best")))
        .select("tree_id", "leaf", "rank", "message_id", "distance").alias("p")
        .join(kept.alias("k"), F.expr("p.tree_id <=> k.tree_id and p.message_id = k.message_id"))
        .select(
            "p.tree_id", "leaf", "rank", "distance", (F.col("role") == "assistant").alias("loss"),
            F.concat(F.lit(START), role, F.lit(": ")).alias("head"),
            escape(F.coalesce("text", F.lit(""))).alias("body"),
        )
    )
    length = F.char_length("head") + F.char_length("body") + len(END)
    so_far = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance"))
    turn = F.struct(
        (-F.col("distance")).alias("at"),
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.when(F.col("loss"), F.struct(
            (F.sum(length).over(so_far) - len(END) - F.char_length("body")).cast("int").alias("start"),
            F.char_length("body").alias("length"),
        )).alias("span"),
    )
    return (
        turns.withColumn("turn", turn)
        .groupBy("tree_id", "leaf", "rank").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "tree_id", "leaf", "rank",
            F.array_join("turns.text", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role string, text string>>."""
    pieces = F.split(F.regexp_replace(formatted, r"</turn>\n$", ""), END)
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"),
        unescape(F.regexp_extract(p, head, 2)).alias("text"),
    ))


def read_spans(formatted: str, spans: str) -> Column:
    """All text under the loss mask, unescaped; takes the names of two columns."""
    masked = F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), s.start + 1, s.length)))
    return F.array_join(masked, "")
