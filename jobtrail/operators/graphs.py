"""Graphs built from careers: title families, title PageRank, co-worker groups.

Connected components use large-star / small-star rounds over DataFrames; every round's
edges are checkpointed to the shared checkpoint folder, which keeps plans short and
lets a job survive lost executors without recomputing from scratch.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import end_date, start_date
from jobtrail.functions.jobs import consecutive_pairs, sorted_dated_jobs
from jobtrail.operators.joins import join_spread
from jobtrail.workspace import cut_lineage

HIST = "profile.jobHistory"


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``hi, lo`` pairs (hi > lo), self-loops dropped."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of itself and its
    neighbours."""
    adj = e.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        e.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    larger = F.count_if(F.col("b") > F.col("a")).alias("n")
    low = cut_lineage(adj.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), larger))
    return (
        join_spread(adj.where(F.col("b") > F.col("a")), low, "a", by="b", count="n")
        .select(F.col("b").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    low = cut_lineage(e.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n")))
    joined = join_spread(e, low, "hi", by="lo", count="n")
    to_min = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where(
        F.col("hi") != F.col("lo")
    )
    self_link = low.select(F.col("hi"), F.col("m").alias("lo"))
    return to_min.unionByName(self_link).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``node, component`` where the
    component is the smallest node name in it (compared as text).

    ``edges`` has ``src, dst``; ``nodes`` has ``node`` and lists every node, so that
    nodes without edges form their own component. Uses the alternating large-star /
    small-star rounds of Kiveris et al. (2014), which turn every component into a star
    around its smallest node in O(log^2 n) rounds, each a few joins and aggregations.
    The edge set is checkpointed every round and the loop ends when a round leaves it
    unchanged. A hub's edges are combined map-side and dealt over several tasks in the joins.
    """
    e = cut_lineage(_canonical(edges))
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        changed = (
            nxt.withColumn("_new", F.lit(True))
            .join(e.withColumn("_old", F.lit(True)), ["hi", "lo"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .limit(1)
            .count()
        )
        e = nxt
        if changed == 0:
            break
    star = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(star, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def _with_sizes(members: DataFrame) -> DataFrame:
    """``members`` with the ``size`` of their component, counted map-side first, so that one
    large component does not meet in one task."""
    members = cut_lineage(members)
    sizes = cut_lineage(members.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    joined = join_spread(members, sizes, "component", by=members.columns[0], count="size")
    return joined.select(*members.columns, "size")


def _title_moves(profiles: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(sorted_dated_jobs(F.col(HIST)))
    return profiles.select(F.explode(pairs).alias("m")).select(
        F.col("m.prev.title").alias("src"), F.col("m.next.title").alias("dst")
    )


def _dated_titles(profiles: DataFrame) -> DataFrame:
    return (
        profiles.select(F.explode(sorted_dated_jobs(F.col(HIST))).alias("j"))
        .select(F.col("j.title").alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def title_transition_components(profiles: DataFrame) -> DataFrame:
    """Title families: titles linked when a person moved between them in consecutive
    dated jobs. ``title, component`` (smallest title of the family by code point),
    ``size`` (titles in the family). Every title of a dated job appears, linked or not.
    """
    nodes = _dated_titles(profiles)
    edges = (
        _title_moves(profiles)
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    comp = connected_components(edges, nodes)
    return _with_sizes(comp.withColumnRenamed("node", "title"))


def title_transition_pagerank(
    profiles: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-7,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of titles over career moves: ``title, score`` (scores sum to 1).

    Edge weight a->b is the number of consecutive moves from a to b (a != b); a title
    with no way out spreads its score evenly over all titles.

    With that uniform treatment of dead ends, PageRank equals the solution of
    ``x = (1 - d) / N + d * P^T x`` (dead ends contributing nothing) scaled to sum 1,
    so each round is one join and one aggregation with no global sum; the single
    normalising sum is taken at the end. Ranks are checkpointed every ``check_every``
    rounds, and the loop stops once no rank moved by ``tol`` or more since the last
    checkpoint.
    """
    nodes = cut_lineage(_dated_titles(profiles))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("title"), F.lit(0.0).alias("score"))
    moves = (
        _title_moves(profiles)
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    out_w = moves.groupBy("src").agg(F.sum("_w").alias("_tot"))
    edges = cut_lineage(
        moves.join(out_w, "src").select("src", "dst", (F.col("_w") / F.col("_tot")).alias("p"))
    )
    teleport = (1 - damping) / n
    # Only titles that receive moves carry a score above the teleport share; the
    # others are filled in with it, so each round is one join and one aggregation.
    x = cut_lineage(edges.select(F.col("dst").alias("node")).distinct().withColumn("x", F.lit(1.0 / n)))
    last_check = x
    for round_no in count(1):
        ranks = x.withColumnRenamed("node", "src")
        flow = (
            edges.join(ranks, "src", "left")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.coalesce(F.col("x"), F.lit(teleport if round_no > 1 else 1.0 / n)) * F.col("p")).alias("_in"))
        )
        x = flow.select("node", (F.lit(teleport) + damping * F.col("_in")).alias("x"))
        if round_no % check_every == 0:
            x = cut_lineage(x)
            delta = (
                x.join(last_check.withColumnRenamed("x", "_old"), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("_old"))))
                .first()[0]
            )
            last_check = x
            if delta is None or delta < tol:
                break
    scores = nodes.join(x, "node", "left").select(
        "node", F.coalesce(F.col("x"), F.lit(teleport)).alias("x")
    )
    scores = cut_lineage(scores)
    total = scores.agg(F.sum("x")).first()[0]
    return scores.select(F.col("node").alias("title"), (F.col("x") / F.lit(total)).alias("score"))


def _spans_by_title_location(profiles: DataFrame) -> DataFrame:
    """Jobs with a start date, a title and a location, as day spans ``lo..hi`` (open
    jobs run to the end of time; an end that is text but no date drops the job)."""
    jobs = profiles.select("id", F.explode(HIST).alias("j")).select(
        "id",
        F.col("j.title").alias("title"),
        F.col("j.location").alias("location"),
        start_date(F.col("j")).alias("lo"),
        F.when(F.col("j.toDate").isNull(), F.lit("9999-12-31").cast("date"))
        .otherwise(end_date(F.col("j")))
        .alias("hi"),
    )
    return jobs.where(
        F.col("lo").isNotNull()
        & F.col("hi").isNotNull()
        & (F.col("hi") >= F.col("lo"))
        & F.col("title").isNotNull()
        & F.col("location").isNotNull()
    )


def _sweep(df: DataFrame, keys: list[str], lo: str, hi: str, out: str) -> DataFrame:
    """Number intervals of each ``keys`` group so that overlapping chains share a
    number: sorted by start, a new group starts where the start is past every earlier
    end."""
    w = Window.partitionBy(*keys).orderBy(lo, hi)
    prev_hi = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_hi.isNull() | (F.col(lo) > prev_hi), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        out, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new")


def coworker_components(profiles: DataFrame) -> DataFrame:
    """Groups of people linked by holding the same title in the same town on a shared
    day: ``id, component`` (least id of the group), ``size`` (people in it), for people
    with at least one such link.

    No pairs of people are formed. Jobs of one (title, town) that overlap in time form
    chains; a chain is found by an interval sweep, first within (title, town, start
    month) buckets, so a busy title and town is split over many tasks, and then over
    the few merged spans of those buckets. Each chain links all the people in it,
    expressed as a star from every member to the chain's smallest member; the groups
    are the connected components of those stars.
    """
    spans = _spans_by_title_location(profiles).withColumn(
        "_b", F.year("lo") * 12 + F.month("lo")
    )
    # Used twice below (bucket spans and the join back), so materialised once.
    local = cut_lineage(_sweep(spans, ["title", "location", "_b"], "lo", "hi", "_lc").select(
        "id", "title", "location", "_b", "_lc", "lo", "hi"))
    local_spans = local.groupBy("title", "location", "_b", "_lc").agg(
        F.min("lo").alias("_lo"), F.max("hi").alias("_hi")
    )
    merged = _sweep(local_spans, ["title", "location"], "_lo", "_hi", "_gc")
    chain = F.concat_ws("\u0000", "title", "location", F.col("_gc").cast("string"))
    chains = merged.select("title", "location", "_b", "_lc", chain.alias("chain"))
    members = (
        local.join(chains, ["title", "location", "_b", "_lc"])
        .select("id", "chain")
        .distinct()
    )
    # A chain links all its members; a star from each member to the chain's smallest
    # member keeps exactly those links while dropping the chain nodes.
    chains_of_two = cut_lineage(
        members.groupBy("chain").agg(F.min("id").alias("_lead"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    )
    links = join_spread(members, chains_of_two, "chain", by="id", count="_n").select("id", "_lead")
    edges = links.select(F.col("id").alias("src"), F.col("_lead").alias("dst"))
    people = connected_components(edges, links.select(F.col("id").alias("node"))).select(
        F.col("node").alias("id"), "component"
    )
    return _with_sizes(people)
