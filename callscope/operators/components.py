"""Groups of linked things: connected components of a graph too large for one machine, and callers that are one party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import durable


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link nodes to the least node next to them; edges go from high to low.

    With both_ways, a node hands its least neighbour (or itself) to its higher
    neighbours; without, to its lower ones and itself.
    """
    near = edges.select("high", "low")
    if both_ways:
        near = near.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    else:
        near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    linked = near.join(least, "node")
    if both_ways:
        linked = linked.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        linked = (linked.where("other != least").select(F.col("other").alias("high"), F.col("least").alias("low"))
                  .union(least.select(F.col("node"), F.col("least"))))
    return linked.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges(a, b); component is the least node reachable.

    Alternates large and small stars until nothing changes, which takes a number of
    steps that grows with the logarithm of the graph. Only one count and one hash sum
    per step reach the driver. Loops and repeated edges do no harm; nodes are non-null
    longs or texts. No edges give no rows.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
    edges = durable(edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before, now = None, state(edges)
    while now != before and now[0]:
        edges = durable(_stars(_stars(edges, True), False))
        before, now = now, state(edges)
    return (edges.toDF("node", "component")
            .union(edges.select("low", "low").distinct()))


def linked_callers(summary: DataFrame) -> DataFrame:
    """Each caller with its party: all callers joined by a chain of shared access keys or addresses.

    A party is named after its least caller. Null and empty keys and addresses link
    nobody, and a key never meets an address of the same text. Of the callers that share a value
    each is linked with the least one only, so a value that very many share brings no pairs.
    """
    rows = summary.where("service_caller IS NOT NULL")
    shared = F.explode(F.array(F.struct(F.lit("key").alias("kind"), F.col("access_key").alias("value")),
                               F.struct(F.lit("address").alias("kind"), F.col("request_ip").alias("value"))))
    uses = durable(rows.select("service_caller", shared.alias("use")).select("service_caller", "use.*").distinct())
    known = uses.where("value != ''")
    least = known.groupBy("kind", "value").agg(F.min("service_caller").alias("a"))
    parties = durable(connected_components(known.join(least, ["kind", "value"]).select("a", F.col("service_caller").alias("b"))))
    callers = (uses.select("service_caller").distinct().join(parties.withColumnRenamed("node", "service_caller"), "service_caller", "left")
               .select("service_caller", F.coalesce("component", "service_caller").alias("party")))
    return callers.join(callers.groupBy("party").agg(F.count("*").alias("party_callers")), "party").select("service_caller", "party", "party_callers")
