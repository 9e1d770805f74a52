"""Graph operators: connected components of an edge list, and distances and
groups over a bipartite credit table (actor - film).

The credit operators expand through films rather than through actor pairs: an
actor reaches the films it is credited in, a film reaches its actors.  No step
ever emits all co-star pairs of a film, so a film with a huge cast costs one
row per credit, not its square.

Iterations are joins and aggregates over tables; the state is checkpointed
each round, which cuts the lineage and lets a round restart after an executor
is lost.  Every loop ends when its result no longer changes, not after a fixed
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an edge list with the smallest node of its component.

    ``edges`` holds undirected edges between long ids; nulls and self-loops
    link nothing.  Returns (node, component) for every node with an edge to
    another node.

    Alternates two linking steps until the edges form stars around each
    component's smallest node: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  The rounds grow with the
    logarithm of the component's size, also for long chains.
    """
    u, v = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = _checkpoint(edges.where(F.col(a) != F.col(b)).select(u, v).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _checkpoint(
            links.join(nearest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(nearest.select("u", F.col("m").alias("v"))).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(centres)


def bfs_distance(credits: DataFrame, start, node: str = "actor_id", via: str = "movie_id") -> DataFrame:
    """Fewest steps from ``start`` to every reachable node (start included, distance 0).

    One step joins the frontier to its films and the films to their nodes.  A
    film reached in one step has had all its nodes reached by the next, so
    only the previous step's films and the last two steps' nodes can come up
    again: a step removes just those and writes just its new nodes.  Stops
    when a step finds none.
    """
    spark = credits.sparkSession
    edges = _checkpoint(
        credits.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct())
    frontier = spark.createDataFrame([(start,)], f"{node} bigint")
    before, films = frontier.limit(0), spark.createDataFrame([], f"{via} bigint")
    levels = [frontier.withColumn("distance", F.lit(0))]
    while True:
        films = _checkpoint(edges.join(frontier, node, "left_semi").select(via).distinct().join(films, via, "left_anti"))
        new = _checkpoint(edges.join(films, via, "left_semi").select(node).distinct()
                          .join(frontier, node, "left_anti").join(before, node, "left_anti"))
        if new.isEmpty():
            break
        levels.append(new.withColumn("distance", F.lit(len(levels))))
        before, frontier = frontier, new
    while len(levels) > 1:  # a balanced tree of unions keeps the plan shallow after many steps
        levels = [x[0].unionByName(x[1]) if len(x) == 2 else x[0]
                  for x in (levels[i:i + 2] for i in range(0, len(levels), 2))]
    return levels[0]


def connected_components(nodes: DataFrame, credits: DataFrame, node: str = "actor_id",
                         via: str = "movie_id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Each film links its nodes to its smallest one, so a film adds one edge
    per credit.  Nodes without links keep their own id.
    """
    known = credits.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull())
    first = known.groupBy(via).agg(F.min(node).alias("b"))
    labels = component_labels(known.join(first, via).select(F.col(node).alias("a"), "b"))
    every = nodes.select(node).unionByName(known.select(node)).distinct()
    return every.join(labels.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("group_id"))


def influence(credits: DataFrame, node: str = "actor_id", via: str = "movie_id", damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """PageRank over nodes that share films, each link weighted by the number of films shared.

    A score passes from a node to its films and on to their other nodes, so
    pairs are never formed.  Scores are kept per link (score / links), on which
    the walk is symmetric; that allows Chebyshev steps, which need a third of
    the rounds of plain power iteration.  Stops when the remaining difference
    proves every score right to a relative ``error``.  Nodes without a partner
    have no score.
    """
    edges = credits.select(node, via).where(F.col(node).isNotNull() & F.col(via).isNotNull()).distinct()
    shared = edges.groupBy(via).agg((F.count("*") - 1).alias("others")).where("others > 0")
    edges = _checkpoint(edges.join(shared, via))
    state = _checkpoint(edges.groupBy(node).agg(F.sum("others").alias("links"), F.count("*").alias("films")))
    found = state.agg(F.count("*").alias("nodes"), F.sum("links").alias("links")).first()
    if not found.nodes:
        return state.select(node, F.lit(0.0).alias("score"))
    state = state.withColumns({"now": F.lit(1 / found.links), "before": F.lit(0.0)})
    weight = 1.0
    while True:
        films = edges.join(state.select(node, "now"), node).groupBy(via).agg(F.sum("now").alias("passed"))
        reached = edges.select(node, via).join(films, via).groupBy(node).agg(F.sum("passed").alias("passed"))
        moved = ((1 - damping) / found.nodes + damping * (F.col("passed") - F.col("films") * F.col("now"))) / F.col("links")
        state = _checkpoint(state.join(reached, node).select(node, "links", "films", "now", "before", moved.alias("step")))
        left = state.agg(F.max(F.abs(F.col("step") - F.col("now"))).alias("most"), F.min("step").alias("least")).first()
        if left.most <= error * (1 - damping) * left.least:
            return state.select(node, (F.col("step") * F.col("links")).alias("score"))
        state = state.select(node, "links", "films", (weight * (F.col("step") - F.col("before")) + F.col("before")).alias("next"), "now")
        state = state.withColumnsRenamed({"now": "before"}).withColumnsRenamed({"next": "now"})
        weight = 2 / (2 - damping ** 2) if weight == 1 else 1 / (1 - damping ** 2 * weight / 4)
