"""Find benchmark items that leaked into documents, in native expressions.

Windows as long as an item are cut from a document wherever it shares a run of words with
that item (a window without one has similarity zero), and get a SimHash fingerprint.
Fingerprints are cut into blocks; two that differ in few bits have a block that differs in
very few, so every item's blocks are listed with all their close neighbours, and equal
blocks bring together all pairs within the radius. What is that close is then compared
exactly, by its word runs weighted with their counts.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import durable

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Sides of a join with up to this many rows (about 40 bytes each) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int) -> DataFrame:
    """df to be broadcast if it has few rows, else to be joined by a shuffle of both sides."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df.hint("merge")


def run_hashes(text: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words in a text, in order and with repeats.

    Words are letters and digits in lower case. A shorter text is one run; one without
    words has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(
        F.size(w) < size, F.array(F.xxhash64(w))).otherwise(F.transform(
            F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size)))))[0]


def fingerprint(runs: str) -> Column:
    """SimHash of a column of hashes: a bit is set if it is in over half of them."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
        if(2 * aggregate({runs}, 0, (n, h) -> n + int(shiftrightunsigned(h, b) & 1)) > size({runs}), 1L, 0L), b))""")


def shared_weight(a: str, b: str) -> Column:
    """Size of the common part of two arrays, each value as often as both have it."""
    return F.expr(f"""aggregate(array_intersect({a}, {b}), 0, (n, h) -> n + least(
        size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))""")


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, similarity: float = 0.8, radius: int = 15) -> DataFrame:
    """Pairs of docs(doc_id, text) and items(item_id, text) that the document contains.

    Returns doc_id, item_id, similarity (weighted Jaccard of the runs of ``size`` words, of
    the best window) and first_run, where that window starts. A pair is reported from the
    given similarity on if the fingerprints differ in at most ``radius`` of 64 bits; copies
    differ in none, and of windows at similarity 0.8 about one in thirty differs in more.
    An item shorter than ``size`` words only equals a whole document. Texts without words
    leak nothing; rows with a null id are left out. Repeated rows give one result.
    """
    items = durable(items.where("item_id IS NOT NULL").select("item_id", run_hashes(F.col("text"), size).alias("item_runs"))
                    .where("size(item_runs) > 0").distinct().withColumn("item_print", fingerprint("item_runs")))
    starts = durable(items.select(F.posexplode("item_runs").alias("offset", "run"), F.size("item_runs").alias("length"))
                     .groupBy("run").agg(F.collect_set(F.struct("offset", "length")).alias("spots")))

    hashed = docs.where("doc_id IS NOT NULL").select("doc_id", run_hashes(F.col("text"), size).alias("runs"))
    windows = (hashed.select("doc_id", F.posexplode("runs").alias("at", "run"))
               .join(small(starts, starts.count()), "run")
               .select("doc_id", "at", F.explode("spots").alias("spot"))
               .select("doc_id", F.greatest(F.col("at") - F.col("spot.offset"), F.lit(0)).alias("first_run"), F.col("spot.length").alias("length"))
               .distinct())
    windows = durable(windows.groupBy("doc_id").agg(F.collect_list(F.struct("first_run", "length")).alias("windows")))
    cut = (docs.where("doc_id IS NOT NULL").select("doc_id", "text").join(small(windows, windows.count()), "doc_id")
           .select("doc_id", "windows", run_hashes(F.col("text"), size).alias("runs"))
           .select("doc_id", "runs", F.explode("windows").alias("w")).where("w.first_run < size(runs)")
           .select("doc_id", "w.first_run", F.expr("slice(runs, w.first_run + 1, w.length)").alias("runs"))
           .withColumn("print", fingerprint("runs")))

    near = F.expr(f"filter(sequence(0, {(1 << BLOCK_BITS) - 1}), x -> bit_count(x) <= {radius // BLOCKS})")
    block = lambda bits, k: F.shiftrightunsigned(bits, k * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
    blocks = lambda bits: F.array(*(F.struct(F.lit(k).alias("k"), block(F.col(bits), k).alias("bits")) for k in range(BLOCKS)))
    neighbours = (items.select("item_id", "item_print", F.explode(blocks("item_print")).alias("own"))
                  .select("*", F.explode(near).alias("flip"))
                  .select("item_id", "item_print", F.struct(F.col("own.k").alias("k"), F.col("own.bits").bitwiseXOR(F.col("flip")).alias("bits")).alias("block")))
    listed = items.count() * BLOCKS * sum(comb(BLOCK_BITS, n) for n in range(radius // BLOCKS + 1))
    pairs = (cut.select("*", F.explode(blocks("print")).alias("block")).join(small(neighbours, listed), "block")
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
             .select("doc_id", "first_run", "runs", "item_id").distinct())
    weight = shared_weight("runs", "item_runs")
    return (pairs.join(items.select("item_id", "item_runs"), "item_id")
            .withColumn("common", weight)
            .withColumn("similarity", F.col("common") / (F.size("runs") + F.size("item_runs") - F.col("common")))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.min_by("first_run", F.struct(-F.col("similarity"), "first_run")).alias("first_run")))
