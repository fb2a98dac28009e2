"""Turn raw documents into token ids: drop toxic texts, near copies and leaked benchmark
items, redact personal data, and encode what is left.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; every stage but the last
keeps the columns of docs. Rows without a doc_id are never compared with others, and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import bpe, decontaminate, personal_data, simhash, toxicity
from callscope.llm.staging import read
from callscope.session import new_run_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents less likely than TOXIC to be toxic, by a model of the labelled ones."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of the smallest id.

    Rows are told apart by id and fingerprint, so an id that occurs with different texts
    loses none of them, and of equal rows one stays.
    """
    groups = simhash.near_duplicates(docs, shingle=3, radius=2).where("doc_id IS NOT NULL")
    first = groups.groupBy("component_print").agg(F.min(F.struct("doc_id", "fingerprint")).alias("f"))
    first = first.select("f.doc_id", F.col("f.fingerprint").alias("_fingerprint"))
    keys = ["doc_id", "_fingerprint"]
    kept = simhash.add_fingerprint(docs.where("doc_id IS NOT NULL"), "_fingerprint").join(first, keys).dropDuplicates(keys)
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts that share an id are judged one by one."""
    key = F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.xxhash64("text").cast("string"))
    leaks = decontaminate.find_leaks(docs.select(key.alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(leaks, "_key", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.read_vocabulary())


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark leaks", drop_leaks),
          ("personal data", redact), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
