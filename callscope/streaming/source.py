"""Streaming reads of the proxy's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.schemas import TABLES


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether path is a single file in the file system that Spark resolves it to."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(place) and store.getFileStatus(place).isFile()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as a stream of files in arrival order.

    A folder of files streams file by file. A table stored as one file is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


SPREAD = 16


def first_arrivals(stream: DataFrame, identity: list[str], place: str) -> DataFrame:
    """Rows of a stream that equal no earlier row in the identity columns (nulls equal).

    State holds a digest per distinct row, not the row. Copies are first dropped within
    one of SPREAD groups by their place (a number or text that differs between copies), so a
    row re-sent a great many times is spread over as many tasks.
    """
    marked = stream.withColumn("_digest", F.unhex(F.sha2(F.to_json(F.struct(*identity)), 256))).withColumn(
        "_group", F.pmod(F.xxhash64(place), F.lit(SPREAD)))
    return marked.dropDuplicates(["_digest", "_group"]).dropDuplicates(["_digest"]).drop("_digest", "_group")


def run_available_now(stream_writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait until it drains."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def start_continuous(stream_writer, checkpoint: str, processing_time: str = "1 minute"):
    """Start a stream writer on a processing-time trigger and return the running query.

    The query keeps running until stopped; restarting with the same
    checkpoint resumes where it stopped.
    """
    return (stream_writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())
