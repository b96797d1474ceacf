"""Reply trees to training conversations: rank the branches, format the best with a loss mask."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make control strings harmless: ``<|`` gets a backslash inside, and one that has some gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def best_leaves(nodes: DataFrame, branches: int) -> tuple[DataFrame, list[DataFrame]]:
    """The ``branches`` best leaves of each tree, and tables of every node's ancestor 1, 2, 4, 8 ... steps up.

    Each round joins the nodes that haven't reached a root yet with the table
    and doubles their steps, so the number of rounds is the logarithm of the
    longest path. A leaf's score is
    the mean over its path; ties go to the smaller node.
    """
    parents = nodes.select("tree_id", F.col("parent_id").alias("node_id")).dropna().distinct()
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    reach = stored(nodes.join(known, ["tree_id", "parent_id"], "left")
                   .select("tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
                           F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0.0)).alias("total")), "reply-reach")
    jumps, rounds = [], ceil(log2(max(2, reach.count()))) + 1
    while rounds and reach.filter("up is not null").head(1):
        jumps.append(reach)
        above = reach.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                             F.col("steps").alias("more"), F.col("total").alias("rest"))
        further = reach.filter("up is not null").join(above, ["tree_id", "up"], "left").select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("total"))
        reach = stored(reach.filter("up is null").unionByName(further), "reply-reach")
        rounds -= 1
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id")
    leaves = (reach.filter("up is null").join(parents, ["tree_id", "node_id"], "left_anti")
              .withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches))
    return leaves.select("tree_id", "branch", "node_id", "steps"), jumps


def format_replies(nodes: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One conversation for each of the ``branches`` best root-to-leaf paths of every tree.

    ``nodes`` has tree_id, node_id, parent_id, role, text and score. Returns
    tree_id, branch, score order from 1, ``formatted`` and ``turns``: for each
    turn the place of its text in ``formatted`` (start and length in code
    points) and whether the loss counts there. A node whose parent is missing
    is a root; nodes on or below a cycle belong to no path. Null roles, texts
    and scores count as empty and 0; line breaks in roles become spaces. Nodes
    with a null tree_id form one tree. Of rows with the same tree_id and
    node_id the smallest by parent, role, text and score counts.
    """
    first = F.min(F.struct("parent_id", "role", "text", "score")).alias("first")
    once = nodes.groupBy("tree_id", "node_id").agg(first).select("tree_id", "node_id", "first.*")
    return _format_nodes(stored(once, "reply-nodes"), branches, trained_role)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``format_replies`` for plain conversations (conv_id, turn, role, text); rows with a null conv_id are one conversation."""
    return _format_nodes(as_replies(conversations), 1, trained_role)


def _format_nodes(nodes: DataFrame, branches: int, trained_role: str) -> DataFrame:
    """``format_replies`` for nodes that have one row each."""
    nodes = nodes.withColumn("tree_id", F.struct("tree_id"))  # unlike a null, a struct that holds one equals itself in joins
    leaves, jumps = best_leaves(nodes, branches)
    path = stored(leaves.withColumnRenamed("steps", "place"), "reply-paths")
    for power in reversed(range(len(jumps))):
        jump = jumps[power].filter("up is not null").select("tree_id", "node_id", "up")
        path = stored(path.unionByName(path.join(jump, ["tree_id", "node_id"]).select(
            "tree_id", "branch", F.col("up").alias("node_id"), (F.col("place") - 2**power).alias("place"))), "reply-paths")
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    said = path.join(nodes.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"]).select(
        "tree_id", "branch", "place", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("said"),
        (role == trained_role).alias("loss"))
    turn_size = F.length("head") + F.length("said") + len(END)
    before = Window.partitionBy("tree_id", "branch").orderBy("place")
    placed = said.withColumn("start", (F.sum(turn_size).over(before) - F.length("said") - len(END)).cast("long"))
    turn = F.struct("place", F.concat("head", "said", F.lit(END)).alias("turn"), "start",
                    F.length("said").cast("long").alias("length"), "loss")
    return (placed.groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("all"))
            .select("tree_id.tree_id", "branch", F.array_join(F.col("all.turn"), "").alias("formatted"),
                    F.transform("all", lambda t: F.struct(t["start"], t["length"], t["loss"])).alias("turns")))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees with one branch: every row answers the one before it by turn.

    Rows without a turn come first; rows of the same turn follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
            .select(F.col("conv_id").alias("tree_id"), "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def read_back(formatted: DataFrame) -> DataFrame:
    """(tree_id, branch, turns): role, text and loss of every turn, parsed from the formatted text."""
    parts = F.split("formatted", r"<\|im_end\|>\n", -1)
    body = F.transform(F.slice(parts, 1, F.size("turns")), lambda p: F.substr(p, F.lit(len(START) + 1)))
    turns = F.zip_with(body, F.col("turns"), lambda p, turn: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2)).alias("text"), turn["loss"].alias("loss")))
    return formatted.select("tree_id", "branch", turns.alias("turns"), F.length("formatted").alias("size"))
