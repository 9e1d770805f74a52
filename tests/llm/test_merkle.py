import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.merkle import folded_root, manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests, fanout):
    """The last node above some digests, and each one's siblings per level as (before, after)."""
    ways, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for way, k in zip(ways, range(len(at))):
            first = at[k] // fanout * fanout
            way.append(("".join(nodes[first:at[k]]), "".join(nodes[at[k] + 1:first + fanout])))
            at[k] //= fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], ways


@pytest.mark.parametrize("fanout, groups", [(16, 3), (2, 3), (16, 40), (3, 1)])
def test_manifest_equals_trees_built_one_by_one(spark, fanout, groups):
    """One group holds most rows; groups and ids may be null, and some rows are repeated."""
    r = random.Random(fanout)
    rows = [(i if i % 50 else None, r.choice([None, "é", "z", *(f"g{k}" for k in range(groups))]) if i % 3 else "a", f"text {i}", i) for i in range(600)]
    rows += rows[:5] + [(1, "alone", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree int")
    found = manifest(docs.select("*", row_digest(F.col("doc_id"), F.col("text")).alias("digest")), fanout=fanout)
    found = found.select("*", folded_root(F.col("digest"), F.col("proof")).alias("folded"), proof_digest(F.col("proof")).alias("proved")).collect()
    members = {}
    for i, source, text, _ in rows:
        members.setdefault(source, []).append((i is not None, i or 0, sha(("-" if i is None else f"{len(str(i))}:{i}") + f"{len(text)}:{text}")))
    order = sorted(members, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([x[2] for x in sorted(members[s])], fanout) for s in order}
    root, tops = tree([built[s][0] for s in order], fanout)
    want = sorted((x[2], built[s][0], root, root, sha("".join(b + a for b, a in way + top)))
                  for s, top in zip(order, tops) for x, way in zip(sorted(members[s]), built[s][1]))
    assert sorted((x.digest, x.subroot, x.root, x.folded, x.proved) for x in found) == want
    assert {x.tree for x in found} == {x[3] for x in rows}


def test_a_changed_row_does_not_fit_its_proof(spark):
    docs = spark.createDataFrame([(i, "s", f"t{i}") for i in range(40)], "doc_id long, source string, text string")
    proved = manifest(docs.select("*", row_digest(F.col("text")).alias("digest")))
    now = row_digest(F.when(F.col("doc_id") == 7, F.lit("T7")).otherwise(F.col("text")))
    assert [r.doc_id for r in proved.where(folded_root(now, F.col("proof")) != F.col("root")).collect()] == [7]
    assert manifest(docs.limit(0).withColumn("digest", F.col("text"))).count() == 0
