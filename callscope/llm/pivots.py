"""Exact search for the rows of greatest inner product, by elimination with pivots.

An extra component brings all vectors to the same length, so the greatest inner product is
the smallest distance. Distances of every vector to a few pivots are computed once; by the
triangle inequality their greatest difference is a lower bound of a distance. A query looks
at candidates in the order of their bounds and stops where no bound can beat what it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 16
FIRST_LOOK = 512  # candidates evaluated before the first stopping test; doubled each time
ROWS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 8_192


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` columns, filled with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.zeros((len(vectors), width))
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the rows, each the farthest from those before it."""
    chosen, nearest = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(n, len(rows)):
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return rows[chosen]


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, longest: float, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of each query's k best rows of a block; ties go to smaller ids."""
    def level(x: np.ndarray) -> np.ndarray:
        return np.c_[x, np.sqrt(np.maximum(longest - (x ** 2).sum(1), 0))]

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
        return np.sqrt(np.maximum(squares, 0)).astype(np.float32)

    table = np.ascontiguousarray(distances(level(rows)).T)
    # A query keeps its own length; only the candidates need to have the same one.
    of_queries = distances(np.c_[queries, np.zeros(len(queries))])
    slack = 1e-3 * (1 + float(np.sqrt(longest)))
    for qid, q, own in zip(query_ids.tolist(), queries, of_queries):
        bound = np.zeros(len(rows), np.float32)
        for column, d in zip(table, own):
            np.maximum(bound, np.abs(column - d), out=bound)
        order, looked, best, score = np.argsort(bound), 0, np.zeros(0, np.int64), np.zeros(0)
        step = FIRST_LOOK
        while looked < len(rows):
            # The greatest score that the next bound still allows.
            most = ((q ** 2).sum() + longest - max(0.0, float(bound[order[looked]]) - slack) ** 2) / 2
            if len(score) == k and most < score[-1]:
                break
            at = order[looked:looked + step]
            at = at[ids[at] != qid]
            found, scores = np.r_[best, ids[at]], np.r_[score, rows[at] @ q]
            if len(found) > 4 * k:
                keep = scores >= np.partition(scores, -k)[-k]
                found, scores = found[keep], scores[keep]
            top = np.lexsort((found, -scores))[:k]
            best, score = found[top], scores[top]
            looked += step
            step *= 2
        if len(best):
            yield qid, best, score


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of vectors(vec_id, vector) with the greatest inner product, for each query.

    Both tables hold whole numbers in double arrays; products must stay below 2**53.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a
    query never finds its own id. Shorter vectors count as filled up with zeros. Rows with
    a null id, vector or component, or one that is not finite, take no part. An id that
    occurs several times counts once, with the greatest of its vectors. A query finds
    fewer rows only if there are fewer; without rows or queries the result is empty.

    Rows and queries are dealt into blocks of bounded size, and each pair of blocks is one
    group, so no task holds more than one block of each.
    """
    fit = "vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    vectors, queries = (df.where(fit).groupBy("vec_id").agg(F.max("vector").alias("vector")) for df in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    asked, asked_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    spark = vectors.sparkSession
    if not n or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked_width, 1)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(64 * PIVOTS).toArrow()
    sample = matrix(sample.column("vector"), width)
    pivots = far_apart(np.c_[sample, np.sqrt(np.maximum(longest - (sample ** 2).sum(1), 0))], PIVOTS)

    row_blocks = max(-(-n // ROWS_PER_BLOCK), min(spark.sparkContext.defaultParallelism, -(-n // 2048)))
    query_blocks = -(-asked // QUERIES_PER_BLOCK)
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = vectors.withColumn("row_block", deal(row_blocks)).withColumn("query_block", every(query_blocks))
    asks = queries.withColumn("query_block", deal(query_blocks)).withColumn("row_block", every(row_blocks))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if left.num_rows and right.num_rows:
            for qid, ids, scores in search_block(left.column("vec_id").to_numpy(), matrix(left.column("vector"), width),
                                                 right.column("vec_id").to_numpy(), matrix(right.column("vector"), width), pivots, longest, k):
                for to, x in zip(out, (np.full(len(ids), qid), ids, scores.astype(np.int64))):
                    to.append(x)
        return pa.table([np.concatenate(x) for x in out], schema=schema)

    keys = ("row_block", "query_block")
    best = rows.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    top = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("top"))
    return (top.select("query_id", F.posexplode("top").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")))
