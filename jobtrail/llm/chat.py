"""Turn trees of replies into formatted conversations with a loss mask."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import staged

#: A turn is written ``<turn ROLE>TEXT</turn>`` and a line feed, the role URL-encoded.
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    """Keep control strings out of a text: ``turn`` after ``<`` or ``</`` gets one more backslash
    before it. ``unescape`` takes it away again, so any text survives."""
    return F.regexp_replace(text, r"(</?\\*)turn", r"$1\\turn")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?\\*)\\turn", "$1turn")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id, turn, role, text``) as replies: each row answers
    the one before it by ``turn``, equal turns in order of role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", node.alias("node"), "role", "text").select(
        "conv_id",
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _jumps(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of ``conv_id, node, up, total, steps, size``: in the k-th, ``up`` is 2^k replies
    above ``node`` (null past the root) and ``total`` sums the scores of the ``steps`` nodes below
    it. Each joins the one before with itself. A conversation of ``size`` replies leaves once 2^k
    reaches that size, so a long one costs the short ones nothing.

    Also returns every node's row from the last table that holds it, with that table's ``level``.
    """
    jumps, ends = [], []
    low = nodes.select("conv_id", "node", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).alias("steps"), "size")
    while True:
        low = staged(low, "reply-jumps")
        level, jumps = len(jumps), [*jumps, low]
        longer = F.col("size") > (1 << level)
        ends.append(low.where(~longer).withColumn("level", F.lit(level)))
        low = low.where(longer)
        if low.where(F.col("up").isNotNull()).isEmpty():
            ends.append(low.withColumn("level", F.lit(level)))
            return jumps, reduce(DataFrame.unionByName, ends)
        high = low.select("conv_id", F.col("node").alias("up"), F.col("up").alias("top"), F.col("total").alias("more"), F.col("steps").alias("far"))
        low = low.join(high, ["conv_id", "up"], "left").select(
            "conv_id",
            "node",
            F.col("top").alias("up"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("far", F.lit(0))).alias("steps"),
            "size",
        )


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every reply tree: ``conv_id, branch, node, place``, one row
    per node of a path, ``place`` counting from the root.

    A path's rank (``branch``, from 1) goes by the mean score of its nodes, then the smaller
    leaf. Only chosen paths are written out node by node.
    """
    nodes = staged(
        replies.select(
            "conv_id",
            "node",
            F.when(F.col("parent") < F.col("node"), F.col("parent")).alias("parent"),
            F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
        ),
        "reply-nodes",
    )
    known = nodes.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    sizes = nodes.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size"))
    nodes = nodes.join(known, ["conv_id", "parent"], "left").withColumn("parent", F.when(F.col("known"), F.col("parent")))
    jumps, ends = _jumps(nodes.join(sizes, "conv_id"))
    answered = jumps[0].select("conv_id", F.col("up").alias("node")).distinct()
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    leaves = staged(
        ends.join(answered, ["conv_id", "node"], "left_anti")
        .withColumn("branch", F.row_number().over(rank))
        .where(F.col("branch") <= branches)
        .select("conv_id", "branch", "node", F.col("steps").alias("place"), "level"),
        "reply-leaves",
    )
    ending = lambda level: leaves.where(F.col("level") == level).drop("level")
    path = ending(len(jumps) - 1)
    for level in reversed(range(len(jumps) - 1)):
        path = staged(path, "reply-paths")  # read twice below, else the plan doubles each time
        above = path.join(jumps[level].where(F.col("up").isNotNull()), ["conv_id", "node"])
        above = above.select("conv_id", "branch", F.col("up").alias("node"), (F.col("place") - (1 << level)).alias("place"))
        path = path.unionByName(above).unionByName(ending(level))
    return path


def format_conversations(replies: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """Format the best path or paths of every reply tree as one conversation each.

    ``replies`` has ``conv_id, node, parent, role, text, score``; a reply has a larger ``node``
    than what it answers. Returns ``conv_id, branch, n_turns, formatted`` and ``loss_spans``: where
    the texts of role ``learn`` stand in ``formatted`` (``start`` from 0 and ``length``, in characters).

    Null text or role is empty, a null score 0. A reply to a missing, null or later node
    begins a conversation; of several with one ``conv_id`` the best path counts. Of rows with equal
    ``conv_id`` and ``node`` one stays. Rows without ``conv_id`` or ``node`` are left out.
    """
    replies = replies.where(F.col("conv_id").isNotNull() & F.col("node").isNotNull())
    first = F.min(F.struct("parent", "role", "text", "score"))
    replies = staged(replies.groupBy("conv_id", "node").agg(first.alias("r")).select("conv_id", "node", "r.*"), "replies")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head, body = F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">")), escape(text)
    turns = best_paths(replies, branches).join(replies, ["conv_id", "node"]).select(
        "conv_id",
        "branch",
        "place",
        F.concat(head, body, F.lit(CLOSE)).alias("turn"),
        F.char_length(head).alias("ahead"),
        F.char_length(body).alias("length"),
        (role == learn).alias("learnt"),
    )
    before = Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn").cast("long")).over(before), F.lit(0)) + F.col("ahead")
    span = F.struct(F.col("start"), F.col("length").cast("long").alias("length"))
    return (
        turns.withColumn("start", start)
        .groupBy("conv_id", "branch")
        .agg(
            F.count(F.lit(1)).alias("n_turns"),
            F.array_join(F.sort_array(F.collect_list(F.struct("place", "turn")))["turn"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("learnt"), span))).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text`` as they were given."""
    parts = F.split(formatted, CLOSE)
    role = lambda t: F.substring_index(t, ">", 1)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            F.url_decode(F.substr(role(t), F.lit(len(OPEN) + 1))).alias("role"),
            unescape(F.substr(t, F.char_length(role(t)) + 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was given, nothing between."""
    part = lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, part), "")
