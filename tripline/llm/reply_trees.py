"""Chat formatting of reply trees: the best-ranked branch of each tree as one conversation.

A tree is a table of messages that name their parent. Self-joins that double the distance
they reach walk from every message to its root, so a thread of n messages takes log n
rounds. Branches (root-to-leaf paths) are ranked by the mean score of their messages.

Template: ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn. A ``<|`` inside a text gets a
backslash between its characters (one more if it has some already), so no text can forge a
control string and unescaping restores it exactly. Roles are URL-encoded for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def from_turns(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages (tree, message, parent, score, role, text) of linear conversations.

    Turns follow each other by number, nulls first; ties go by role and text. Each row is a
    reply to the one before it.
    """
    order = Window.partitionBy(tree).orderBy(turn, "role", "text")
    return (turns.withColumn("message", F.row_number().over(order).cast("bigint"))
            .select(F.col(tree).alias("tree"), "message",
                    F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, branch, position, message) of the best ``per_tree`` branches; position 0 is the leaf.

    ``branch`` is the leaf's id. Branches rank by mean score, then by the smaller leaf id; a
    null score counts as 0. Messages whose parents form a cycle, or whose parent is missing,
    have no root and are left out.
    """
    links = stored(messages.where("tree IS NOT NULL AND message IS NOT NULL").select(
        "tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("total")), "links")
    jumps = [links.select("tree", "message", F.col("parent").alias("above"), "total",
                          F.lit(1).cast("bigint").alias("length"))]
    open_before = None
    while True:
        still_open = jumps[-1].where("above IS NOT NULL").count()
        if still_open in (0, open_before):  # what no longer shrinks is a cycle
            break
        open_before = still_open
        here, there = jumps[-1], jumps[-1].select("tree", F.col("message").alias("above"), F.col("above").alias("next"),
                                                  F.col("total").alias("more"), F.col("length").alias("further"))
        reached = here.where("above IS NOT NULL").join(there, ["tree", "above"]).select(
            "tree", "message", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("length") + F.col("further")).alias("length"))
        jumps.append(stored(here.where("above IS NULL").unionByName(reached), "jumps"))

    parents = links.select("tree", F.col("parent").alias("message")).where("message IS NOT NULL").distinct()
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "message")
    leaves = (jumps[-1].where("above IS NULL").join(parents, ["tree", "message"], "left_anti")
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_tree))
    path = stored(leaves.select("tree", F.col("message").alias("branch"), F.lit(0).cast("bigint").alias("position"),
                                "message"), "path")
    for k, jump in enumerate(jumps[:-1]):
        # Each member of a path adds the one 2**k above it, which doubles the path. Only the new
        # members are written; without that, the plan would double each round as well.
        above = jump.where("above IS NOT NULL").select("tree", "message", "above")
        path = path.unionByName(stored(path.join(above, ["tree", "message"]).select(
            "tree", "branch", (F.col("position") + 2 ** k).alias("position"), F.col("above").alias("message")), "path"))
    return path


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, branch, formatted, pieces) per chosen branch.

    ``formatted`` is the whole conversation. ``pieces`` cuts it into (text, loss) in order;
    loss marks what an assistant said, which is what a model is trained on. A null text
    counts as empty, a null role as an empty one. A conversation is one row and has to fit
    one task, as any conversation to train on does.
    """
    told = branches(messages, per_tree).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    turn = F.struct((-F.col("position")).alias("order"), F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.col("text")).alias("text"))
    turns = told.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        piece(t["text"], t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))))
    return (turns.select("tree", "branch", pieces.alias("pieces"))
            .select("tree", "branch", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                    "pieces"))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.transform(blocks, lambda b: F.struct(
        F.url_decode(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substring(b, F.instr(b, "\n") + 1, F.length(b) - F.instr(b, "\n") - len(END))).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation, read back from the format."""
    done = format_conversations(from_turns(turns)).withColumn("turns", read_back(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
