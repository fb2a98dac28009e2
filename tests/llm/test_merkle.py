"""The Merkle manifest against trees built one after another in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from callscope.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fan_out):
    """The root of leaves, and for each the (before, after) digests on its way up."""
    level, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + fan_out] for i in range(0, len(level), fan_out)]
        for leaf, place in enumerate(at):
            run, slot = runs[place // fan_out], place % fan_out
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            at[leaf] = place // fan_out
        level = [digest(*run) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("fan_out", [2, 16])
def test_manifest_equals_trees_built_in_memory(spark, fan_out):
    groups = {None: 3, "": 1, "a": 300, "b": 17, "B": 16, "é": 1, "-": 33}
    rows = [(i, source, f"text {i}") for source, n in groups.items() for i in range(n)]
    rows += [(None, "b", None), (5, "b", "text 5"), (5, "b", "other text of a repeated id"), (5, "b", "text 5")]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, source string, text string, root int, path string, at int").repartition(5)
    found = merkle.manifest(docs.select("doc_id", "source", "text", "at", merkle.leaf_digest("doc_id", "source", "text").alias("leaf")), "source", "doc_id", fan_out=fan_out)
    assert found.columns == ["doc_id", "source", "text", "at", "leaf", "subroot", "root", "path"]

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(part, row))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf for *_, leaf in sorted(by_source[s])], fan_out) for s in names}
    root, upper = tree([built[s][0] for s in names], fan_out)
    want = sorted((leaf, built[s][0], root, path + upper[names.index(s)])
                  for s in names for (*_, leaf), path in zip(sorted(by_source[s]), built[s][1]))
    got = found.withColumn("folded", merkle.folded("leaf")).withColumn("proof", merkle.proof_digest()).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in got) == want
    assert all(r.folded == root and r.proof == digest(*(a + b for a, b in r.path)) for r in got)


def test_changed_rows_fold_to_another_root_and_an_empty_table_gives_no_rows(spark):
    docs = spark.range(40).select("id", F.lit("s").alias("source"), merkle.leaf_digest("id").alias("leaf"))
    proofs = merkle.manifest(docs, "source", "id")
    changed = F.when(F.col("id") == 7, merkle.leaf_digest(F.lit(8))).otherwise(F.col("leaf"))
    assert [r.id for r in proofs.where(merkle.folded(changed) != F.col("root")).collect()] == [7]
    assert merkle.manifest(docs.where("false"), "source", "id").count() == 0
    assert merkle.manifest(docs.where("id = 3"), "source", "id").first().root == docs.where("id = 3").first().leaf
