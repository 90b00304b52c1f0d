"""Communities of job titles: groups with more moves inside than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.graphs import _title_moves
from jobtrail.workspace import stored

#: No single move may be left that raises the modularity by more than this,
LEFT_BY_ONE = 5e-7
#: nor moves that would raise it by more than this if their gains added up.
LEFT_BY_ALL = 1e-4
#: Before the last pass, gains that add up to less than this wait for it.
LEFT_FOR_LATER = 2e-3


def _best_moves(edges: DataFrame, nodes: DataFrame, weight: float, number: str) -> DataFrame:
    """The best move of every node of the grouping ``node, deg, group``: its ``target`` and ``gain`` in modularity."""
    sums = nodes.groupBy("group").agg(F.sum("deg").alias("group_deg"))
    near = edges.join(nodes.select(F.col("node").alias("dst"), "group"), "dst").select(F.col("src").alias("node"), "group", "w")
    near = near.unionByName(nodes.select("node", "group", F.lit(0).cast("long").alias("w")))
    near = near.groupBy("node", "group").agg(F.sum("w").alias("w")).join(sums, "group")
    near = near.join(nodes.withColumnRenamed("group", "own"), "node")
    home = F.col("group") == F.col("own")
    # What a node adds to the modularity by being in a group, the node itself left out of the group.
    others = F.col("group_deg") - F.when(home, F.col("deg")).otherwise(F.lit(0))
    near = near.withColumn("worth", F.col("w") / weight - F.col("deg") / weight * others / (2 * weight))
    alone = F.struct(F.lit(0.0).alias("worth"), F.xxhash64("node", F.lit(number)).alias("target"))
    best = near.groupBy("node", "deg", F.col("own").alias("group")).agg(
        F.max(F.when(home, F.col("worth"))).alias("stays"),
        F.max(F.when(~home, F.struct("worth", F.col("group").alias("target")))).alias("best"),
    )
    best = best.withColumn("best", F.greatest("best", alone))
    return best.select("node", "deg", "group", "best.target", (F.col("best.worth") - F.col("stays")).alias("gain"))


def _moved(edges: DataFrame, moves: DataFrame, weight: float, number: str) -> DataFrame:
    """The grouping after all moves that still gain when those with an earlier turn are made too.

    Every node that leaves the same group or joins the same one lowers the gain by the product of both
    degrees, and every neighbour that leaves the group a node joins, or joins the one it leaves, by the
    weight between them. So the modularity rises in every round, by the first move at least. Large gains
    tend to have early turns, with some luck, so that the same moves don't stand in each other's way again.
    """
    luck = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(1000)) / 1000 + 0.1
    ready = moves.where(F.col("gain") > LEFT_BY_ONE / 1000).withColumn("turn", F.struct((F.col("gain") * luck).alias("by"), "node"))
    one = ready.select(F.col("node").alias("src"), "group", "target", "turn")
    two = ready.select(F.col("node").alias("dst"), F.col("group").alias("left"), F.col("target").alias("joined"), F.col("turn").alias("earlier"))
    crossed = (F.col("target") == F.col("left")).cast("long") + (F.col("joined") == F.col("group")).cast("long")
    crossing = edges.join(one, "src").join(two, "dst").where((F.col("earlier") > F.col("turn")) & (crossed > 0))
    crossing = crossing.groupBy(F.col("src").alias("node")).agg(F.sum(F.col("w") * crossed).alias("crossed"))
    earlier = lambda c: Window.partitionBy(c).orderBy(F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    beside = lambda c: F.coalesce(F.sum("deg").over(earlier(c)), F.lit(0))
    ready = ready.withColumn("beside", beside("target") + beside("group")).join(crossing, "node", "left")
    lost = F.coalesce("crossed", F.lit(0)) / weight + F.col("deg") / weight * F.col("beside") / (2 * weight)
    going = ready.where(F.col("gain") > lost).select("node", F.col("target").alias("to"))
    return moves.join(going, "node", "left").select("node", "deg", F.coalesce("to", "group").alias("group"))


def _settle(edges: DataFrame, nodes: DataFrame, weight: float, last: bool = False) -> tuple[DataFrame, bool]:
    """Move nodes between groups until little is left to gain, and in the ``last`` pass until no move is worth
    it; also tells whether any node moved."""
    above = F.coalesce(F.sum(F.when(F.col("gain") > 0, F.col("gain"))), F.lit(0.0))
    rounds = 0
    while True:
        number = str(rounds)  # as text, it is no part of the generated code, which all rounds then share
        moves = stored(_best_moves(edges, nodes, weight, number), "best-moves")
        most, total = moves.agg(F.max("gain"), above).first()
        if total <= LEFT_FOR_LATER and not (last and (most > LEFT_BY_ONE or total > LEFT_BY_ALL)):
            return nodes, rounds > 0
        nodes = stored(_moved(edges, moves, weight, number), "nodes")
        rounds += 1


def communities(edges: DataFrame) -> DataFrame:
    """Groups of nodes with high modularity: ``node, group`` (a number).

    ``edges`` has ``src, dst, w`` (whole numbers) in both directions, without loops. Nodes move to the
    group that raises the modularity most; then whole groups do the same, as nodes of a smaller graph;
    at last single nodes again, until no move is worth it (after Blondel et al., 2008, with
    many nodes moving at once).
    """
    weight = (edges.agg(F.sum("w")).first()[0] or 0) / 2
    names = edges.groupBy(F.col("src").alias("name")).agg(F.sum("w").alias("deg"))
    names = stored(names.withColumn("node", F.monotonically_increasing_id()), "names")
    nodes = names.select("node", "deg", F.col("node").alias("group"))
    if not weight:
        return names.select(F.col("name").alias("node"), F.col("node").alias("group"))
    of = names.select("name", "node")
    edges = edges.join(of.toDF("src", "a"), "src").join(of.toDF("dst", "b"), "dst")
    edges = stored(edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w"), "edges")
    nodes, _ = _settle(edges, nodes, weight)
    while True:
        of = nodes.select("node", "group")
        between = edges.join(of.toDF("src", "a"), "src").join(of.toDF("dst", "b"), "dst").where(F.col("a") != F.col("b"))
        between = stored(between.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), "group-edges")
        groups = stored(nodes.groupBy(F.col("group").alias("node")).agg(F.sum("deg").alias("deg")), "groups")
        groups, moved = _settle(between, groups.withColumn("group", F.col("node")), weight)
        if not moved:
            break
        groups = groups.select(F.col("node").alias("group"), F.col("group").alias("larger"))
        nodes = stored(nodes.join(groups, "group").select("node", "deg", F.col("larger").alias("group")), "nodes")
    nodes, _ = _settle(edges, nodes, weight, last=True)
    return names.select("node", "name").join(nodes, "node").select(F.col("name").alias("node"), "group")


def title_communities(profiles: DataFrame) -> DataFrame:
    """Communities of titles: ``title, community`` (its least title by code point), ``size`` (titles in it).

    Two different titles are linked as often as people held them one right after the other, in
    either order, by start date. Titles without such a move have no row; null is no title.
    """
    moves = _title_moves(profiles).where(F.col("src") != F.col("dst"))
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = moves.select(F.inline(both)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    found = stored(communities(stored(edges, "title-moves")), "communities")
    sizes = stored(found.groupBy("group").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("size")), "sizes")
    return found.join(sizes, "group").select(F.col("node").alias("title"), "community", "size")
