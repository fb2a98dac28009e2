"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Pairs of fingerprints are found by the pigeonring principle. Cut the bits into 2r + 1
segments laid out in a ring. If two fingerprints differ in at most r bits, then from
some segment on every chain of l consecutive segments differs in at most l * r / (2r + 1)
bits. So the first two segments of that chain are equal, which gives the join key, and
the longer chains prune what meets there before whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.llm.bpe import slices
from callscope.llm.decontaminate import small
from callscope.operators.components import connected_components
from callscope.session import durable

BITS = 64
HASH_SEED = 42
LARGE_BUCKET = 64
PIECE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are what white space separates, with A-Z in lower case; each run of
    ``shingle`` words counts, repeats included. A shorter text is one run; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs, total = iter([b" ".join(words)]), 1
    else:
        runs, total = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    ones = np.zeros(BITS, np.int64)
    while piece := [xxhash.xxh64_intdigest(r, HASH_SEED) for r in islice(runs, PIECE)]:
        ones += np.unpackbits(np.array(piece, "<u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of docs(doc_id, text)."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()),
                     pa.array([fingerprint(t, shingle) for t in rows.column("text").to_pylist()], pa.int64())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def add_fingerprint(docs: DataFrame, column: str, shingle: int = 3) -> DataFrame:
    """docs with the fingerprint of text as 16 hexadecimal digits in one more column, replacing one of that name."""
    kept = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                prints = [f"{fingerprint(t, shingle) % (1 << BITS):016x}" for t in rows.column("text").to_pylist()]
                yield rows.append_column(column, pa.array(prints, pa.string()))

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(column, T.StringType())]))


def ring(radius: int) -> list[int]:
    """Masks of the 2 * radius + 1 segments, as unsigned integers."""
    cuts = [BITS * i // (2 * radius + 1) for i in range(2 * radius + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def chains(radius: int) -> list[list[tuple[int, int]]]:
    """For each start, the growing chains as (mask, most differing bits)."""
    masks = ring(radius)
    n = len(masks)
    return [[(sum(masks[(i + k) % n] for k in range(length)), length * radius // n) for length in range(1, n + 1)]
            for i in range(n)]


def link_bucket(start: int, prints: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the fingerprints of one bucket that differ in at most radius bits."""
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tests = [(np.uint64(mask), most) for mask, most in chains(radius)[start][2:]]
    a, b = [], []
    for i in range(len(prints) - 1):
        apart = prints[i + 1:] ^ prints[i]
        near = np.arange(i + 1, len(prints))
        for mask, most in tests:
            keep = np.bitwise_count(apart & mask) <= most
            apart, near = apart[keep], near[keep]
        for j in near.tolist():
            x, y = top(i), top(j)
            if x != y:
                root[y] = x
                a.append(nodes[i])
                b.append(nodes[j])
    return np.array(a, np.int64), np.array(b, np.int64)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most radius bits.

    prints(fingerprint, node) has distinct fingerprints. Buckets of more than
    LARGE_BUCKET fingerprints are dealt out again: the next two segments differ in one
    bit at most, so they are equal once the right bit is masked. That key fixes so many
    bits that no group can grow beyond a fixed size, whatever the data.
    """
    plan = chains(radius)
    key = lambda masks: F.array(*(F.struct(F.lit(s).alias("start"), F.lit(hole).alias("hole"),
                                           F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for s, hole, m in masks))
    first = key([(s, -1, plan[s][1][0]) for s in range(len(plan))])
    keyed = prints.select("*", F.explode(first).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = durable(keyed.join(sizes, "key"))
    wider = []
    for s in range(len(plan)):
        both, four = plan[s][1][0], plan[s][min(3, len(plan[s]) - 1)][0]
        wider += [(s, bit, four & ~(1 << bit)) for bit in range(BITS) if (four & ~both) >> bit & 1]
    large = (shared.where(F.col("size") > LARGE_BUCKET).withColumn("start", F.col("key.start")).drop("key")
             .select("fingerprint", "node", "start", F.explode(key(wider)).alias("key")).where("key.start = start").drop("start"))
    groups = (shared.where(F.col("size") <= LARGE_BUCKET).select("fingerprint", "node", "key").unionByName(large)
              .groupBy("key").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
              .where(F.size("members") > 1).select(F.col("key.start").alias("start"), "members"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            cuts = lists.offsets.to_numpy()
            prints, nodes = (lists.values.field(i).to_numpy() for i in range(2))
            for start, low, high in zip(batch.column("start").to_pylist(), cuts, cuts[1:]):
                a, b = link_bucket(start, prints[low:high].view(np.uint64), nodes[low:high], radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group docs(doc_id, text) whose fingerprints are linked by steps of at most radius bits.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id, the smallest
    doc_id of the group, and component_print, the fingerprint that stands for the group.
    Equal fingerprints are always linked, those of texts without words (null, empty, white
    space) too. Repeated rows are repeated in the result. Of an id that occurs with several
    texts each goes its own way, so two groups may have the same component_id. A row without
    doc_id takes part in no group and has a null component_id. Other columns are ignored.
    """
    prints = durable(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    distinct = distinct.select("fingerprint", F.col("fingerprint").alias("node"), "first")
    if radius:
        distinct = durable(distinct)
        linked = durable(connected_components(near_links(distinct.select("fingerprint", "node"), radius)))
        names = durable(linked.join(distinct, "node").groupBy("component").agg(F.min("first").alias("least")))
        distinct = (distinct.join(linked, "node", "left").join(small(names, names.count()), "component", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("node"), F.coalesce("least", "first").alias("first")))
    known = F.col("doc_id").isNotNull()
    digits = lambda column: F.lpad(F.lower(F.hex(column)), 16, "0")
    return (prints.join(distinct, "fingerprint", "left")
            .select("doc_id", digits("fingerprint").alias("fingerprint"), F.when(known, F.col("first")).alias("component_id"),
                    F.when(known, digits("node")).alias("component_print")))
