"""The text operators applied to whole tables, with production settings.

Each function takes (spark, root), where root holds the tables as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import bpe, decontaminate, licenses, main_text, merkle, personal_data, phrases, pivots, prefix_bpe, quality, simhash, toxicity, warc
from callscope.llm.staging import read
from callscope.session import new_run_dir

# Documents held out from learning, by the CRC-32 of the id as text.
TOXICITY_HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"
QUALITY_HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return bpe.encode(read(spark, root, "documents"), bpe.read_vocabulary(), with_ids=False)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, radius=2)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict matches counted by kind, and all spans."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    count = lambda kind: F.regexp_count("base_spans", F.lit(rf"\b{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, root, "embeddings").select("vec_id", F.expr(
        "transform(embedding, x -> CASE WHEN abs(x) < double('infinity') THEN double(floor(256 * double(x))) END)").alias("vector"))
    return pivots.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned without the held-out fold."""
    docs = read(spark, root, "documents")
    model = toxicity.train(docs, read(spark, root, "labels"), f"NOT ({TOXICITY_HELD_OUT})")
    return (toxicity.score(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", F.expr(TOXICITY_HELD_OUT).alias("held_out"), "score", F.expr("int(score >= 0.7)").alias("predicted")))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.find_licenses(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the similarity."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned without the held-out fold."""
    docs = read(spark, root, "documents")
    model = quality.train(docs, read(spark, root, "labels"), f"NOT ({QUALITY_HELD_OUT})")
    return (quality.score(docs.select("doc_id", "text"), model, "score")
            .select("doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), "score", F.expr(f"int(score >= {quality.ACCEPTED})").alias("predicted")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page archived in WARC files, as read back from them."""
    found = warc.round_trip(read(spark, root, "pages"), new_run_dir(spark, "warc"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def multilingual_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document, for a vocabulary of many languages."""
    return prefix_bpe.encode(read(spark, root, "documents"), prefix_bpe.read_ranks(), with_ids=False)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy in which every fifth one or so has lost its capitals."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.expr("crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0")
    digest = lambda text: merkle.leaf_digest("doc_id", "source", "lang", "n_chars", text)
    leaves = read(spark, root, "documents").select("doc_id", "source", digest("text").alias("leaf"), F.when(
        changed, digest(F.translate("text", upper, upper.lower()))).alias("changed_leaf"))
    folded = merkle.folded(F.coalesce("changed_leaf", "leaf"))
    return (merkle.manifest(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together most and apart least."""
    return phrases.collocations(read(spark, root, "documents"))
