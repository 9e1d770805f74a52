"""A Merkle manifest: one digest for a whole table, and a proof for each of its rows.

The rows of a group are the leaves of a tree.  On each level, every run of
``fanout`` neighbouring nodes becomes one parent, whose digest covers theirs,
until one node is left.  The groups' last nodes are the leaves of one more
tree, which ends in the root.  A row's proof holds the digests beside its way
up; with them the root can be computed from the row alone, so a changed,
missing or added row shows without reading the others.

A level is an equijoin of the nodes with themselves: the first node of each
run looks up its siblings by their numbers (its own plus 1, 2 and so on; with
two nodes to a run that is its own XOR 1) and then stands for the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.hotkeys import join_counted
from salesmart.llm.staging import staged
from salesmart.operators.relational import position_in_order

FANOUT = 16
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes; null is written as ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Parents of (tree, place, size, digest), each with its children's digests in order."""
    last = F.least(F.col("place") + fanout, F.col("size")) - 1
    first = nodes.where(F.col("place") % fanout == 0).select("tree", "place", "size", F.explode(F.sequence("place", last)).alias("sibling"))
    found = first.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
    children = F.transform(F.array_sort(F.collect_list(F.struct("sibling", "digest"))), lambda x: x["digest"])
    return (found.groupBy("tree", "place", "size").agg(children.alias("run"))
            .select("tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"),
                    "run", F.sha2(F.array_join("run", ""), 256).alias("digest")))


def _levels(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level's parents, lowest first, and each tree's last node as (tree, digest)."""
    levels, tops = [], nodes.where("size = 1").select("tree", "digest")
    while largest > 1:
        nodes = staged(_runs(nodes.where("size > 1"), fanout), "manifest-level")
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // fanout)
    return levels, tops


def _beside(run: str, slot: Column) -> Column:
    """The digests before and after one slot of a run."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice(run, slot + 2, F.size(run)), "").alias("after"))


def _proved(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Add each node's way up and its tree's last node.

    ``tops`` has (tree, subroot, proof), where the proof leads on from the
    tree's last node.  Ways are handed down level by level, so the part that
    many nodes share is put together once.
    """
    above = None
    for level in reversed(levels):
        here = level.where("size = 1").select("tree", "place", "run").join(tops, "tree")
        if above is not None:
            here = here.unionByName(level.where("size > 1").select("tree", "place", "run").join(above, ["tree", "place"]))
        parents = here
        above = here.select("tree", "place", "run", "subroot", "proof", F.explode(F.sequence(F.lit(0), F.size("run") - 1)).alias("slot")).select(
            "tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "subroot",
            F.concat(F.array(_beside("run", F.col("slot"))), "proof").alias("proof"))
    alone = nodes.where("size = 1").join(tops, "tree")
    if above is None:
        return alone
    slot = (F.col("place") % fanout).cast("int")
    among = (nodes.where("size > 1").withColumn("up", F.expr(f"place div {fanout}"))
             .join(parents.withColumnRenamed("place", "up"), ["tree", "up"])
             .withColumn("proof", F.concat(F.array(_beside("run", slot)), "proof")).drop("up", "run"))
    return alone.unionByName(among)


def manifest(rows: DataFrame, digest: str = "digest", group: str = "source", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Build the trees over ``rows``; returns them with ``subroot``, ``root`` and ``proof``.

    ``digest`` holds each row's own digest (see `row_digest`).  Rows of a
    group ascend by ``order``, nulls first, those with equal values by digest;
    groups ascend bytewise, the null group first.  A proof is an array of
    (before, after): on each level, the digests of the siblings on either
    side.  Other columns of ``rows`` are kept, unless they have the names of
    added ones.  An empty table has no root and gives no rows.
    """
    kept = F.struct(*(F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof"))).alias("kept")
    leaves = staged(rows.select(F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit("")).alias("member"), F.col(order).alias("rank"),
                                F.col(digest).alias("digest"), kept), "manifest-leaves")
    placed = staged(position_in_order(leaves, [F.col("member").asc(), F.col("rank").asc_nulls_first(), F.col("digest").asc()]), "manifest-order")
    groups = placed.groupBy("member").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = staged(position_in_order(groups, [F.col("member").asc()], "tree"), "manifest-groups")
    found = groups.agg(F.max("size").alias("largest"), F.count("*").alias("groups")).first()
    nodes = join_counted(placed, groups, "member", "size").select("tree", (F.col("position") - F.col("first")).alias("place"), "size", "digest", "kept")
    nodes = staged(nodes, "manifest-nodes")
    levels, subroots = _levels(nodes.drop("kept"), found.largest or 0, fanout)
    members = staged(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                     F.lit(found.groups).alias("size"), "digest"), "manifest-subroots")
    upper, top = _levels(members, found.groups, fanout)
    last = top.first()
    root = F.lit(last.digest if last else None).cast("string")
    end = members.sparkSession.range(1).select(F.col("id").alias("tree"), F.lit("").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("proof"))
    tops = _proved(members, upper, end, fanout).select((F.col("place") + 1).alias("tree"), F.col("digest").alias("subroot"), "proof")
    return _proved(nodes, levels, staged(tops, "manifest-tops"), fanout).select("kept.*", "subroot", root.alias("root"), "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, digest, lambda sofar, step: F.sha2(F.concat(step["before"], sofar, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
