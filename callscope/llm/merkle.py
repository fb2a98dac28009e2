"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are the leaves of one tree per group; the trees' roots are the leaves of one more tree.
Each level is a self-join: the first node of every run asks for its siblings by their
computed places, and becomes the parent. (In a binary tree that is place XOR 1.) Then what
stands beside each node on its way up is handed down the same levels, run by run, so no
step ever holds more than one run of nodes in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.decontaminate import small
from callscope.session import durable

FAN_OUT = 16


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over values, each as its length in UTF-8 bytes, a colon and the text, or "-" if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """rows with ``at``, the place in its tree from 0 in the given order, and ``n``, the tree's size.

    Sorted in ranges, so that a tree of any size is spread over many tasks; only the
    number of its rows in each range is added up in one place.
    """
    # Equal rows may be many: their place in the input spreads them over ranges.
    rows = rows.withColumn("_input", F.monotonically_increasing_id())
    keys = [tree, *order, "_input"]
    placed = durable(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_input")
                     .withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    ranges = placed.groupBy(tree, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    of_tree = Window.partitionBy(tree)
    ranges = ranges.select(tree, "_range", (F.sum("_rows").over(of_tree.orderBy("_range")) - F.col("_rows") - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(of_tree).alias("n"))
    ranges = durable(ranges)
    return placed.join(small(ranges, ranges.count()), [tree, "_range"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_range", "_row", "_shift")


def parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The next level of nodes(tree, at, n, digest), with the digests below each as ``run``.

    A tree that is down to one node keeps it as it is, with a null run.
    """
    asked = (nodes.where((F.col("n") > 1) & (F.col("at") % fan_out == 0))
             .select("tree", "n", F.col("at").alias("first"), F.explode(F.sequence("at", F.least(F.col("at") + fan_out, "n") - 1)).alias("at")))
    joined = asked.join(nodes.select("tree", "at", "digest"), ["tree", "at"])
    runs = (joined.groupBy("tree", "n", "first").agg(F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("run"))
            .select("tree", F.expr(f"first div {fan_out}").alias("at"), F.expr(f"(n + {fan_out - 1}) div {fan_out}").alias("n"),
                    F.sha2(F.array_join("run.digest", ""), 256).alias("digest"), F.col("run.digest").alias("run")))
    return runs.unionByName(nodes.where("n = 1").select("tree", "at", "n", "digest", F.lit(None).cast("array<string>").alias("run")))


def climb(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels above nodes(tree, at, n, digest), until every tree is down to one node."""
    most, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    while most > 1:
        levels.append(durable(parents(levels[-1] if levels else nodes, fan_out)))
        most = -(-most // fan_out)
    return levels


def hand_down(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """``tops`` (tree, at, path and what else belongs to a tree) carried to the nodes below the lowest level.

    Returns it by (tree, at) of the parents on that level, with their run. ``path`` lists for
    each level up to the root the digests (before, after) beside the node there.
    """
    known = tops
    for above, level in zip([None, *reversed(levels)], reversed(levels)):
        if above is not None:
            known = below(level.select("tree", "at", F.col("run").alias("own_run")), known, fan_out).withColumnRenamed("own_run", "run")
        else:
            known = level.join(known.drop("at"), "tree").drop("n", "digest")
        known = durable(known)
    return known


def below(nodes: DataFrame, known: DataFrame, fan_out: int) -> DataFrame:
    """nodes(tree, at, ...) with all that is known of their parents, and the path one step longer."""
    slot = F.col("place") % fan_out
    beside = F.struct(F.array_join(F.slice("run", 1, slot.cast("int")), "").alias("before"),
                      F.array_join(F.slice("run", (slot + 2).cast("int"), fan_out), "").alias("after"))
    joined = nodes.withColumnRenamed("at", "place").withColumn("at", F.expr(f"place div {fan_out}")).join(known, ["tree", "at"])
    return (joined.withColumn("path", F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat(F.array(beside), "path")))
            .drop("at", "run").withColumnRenamed("place", "at"))


def manifest(leaves: DataFrame, tree: str, *order: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Prove every row of ``leaves``, which has its digest as hexadecimal text in column ``leaf``.

    Rows with the same value of column ``tree`` (nulls are one value) form a tree in the
    given order, nulls first; rows equal in it are ordered by their digest, so the
    result is the same in every run. On each level, every fan_out consecutive nodes become the
    digest of their joined digests, until one is left. These, ordered by ``tree``
    (bytewise), do likewise. Returns the columns of leaves and: subroot, the root of the
    row's tree; root; and path, the digests (before, after) beside the row's node on each
    level up to the root. An empty table has no root and gives no rows.
    """
    # A text key that sorts as the values do, with null first.
    rows = durable(leaves.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                                 F.struct(*order).alias("order"), "leaf", F.struct(*leaves.columns).alias("row")))
    rows = numbered(rows, "tree", "order", "leaf").select("tree", "at", "n", F.col("leaf").alias("digest"), "row")
    nodes = rows.drop("row")
    levels = climb(nodes, fan_out)
    subroots = (levels[-1] if levels else nodes).select(F.lit("").alias("all"), F.col("tree").alias("of"), "digest")
    subroots = durable(numbered(subroots, "all", "of").select(F.col("all").alias("tree"), "at", "n", "of", "digest"))
    upper = climb(subroots.drop("of"), fan_out)
    root = (upper[-1] if upper else subroots).select("tree", "at", F.col("digest").alias("root"), F.expr("cast(array() AS array<struct<before: string, after: string>>)").alias("path"))
    tops = subroots.select("tree", "at", "of", F.col("digest").alias("subroot"))
    tops = below(tops, hand_down(upper, root, fan_out), fan_out) if upper else tops.join(root, ["tree", "at"])
    tops = durable(tops.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "root", "path"))
    found = below(rows.drop("n", "digest"), hand_down(levels, tops, fan_out), fan_out) if levels else rows.join(tops.drop("at"), "tree")
    return found.select("row.*", "subroot", "root", "path")


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf's digest leads to along a path; that of the manifest if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 over all digests of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)
