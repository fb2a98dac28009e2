"""Small helpers for tables kept as Parquet folders by the jobs.

Writes rely on Spark's job commit: a folder written by one job appears with
all its files or not at all, so every publish step below is one write job.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether path exists in the file system that Spark resolves it to."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in path, none if it does not exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [f.getPath().getName() for f in store.listStatus(place)] if store.exists(place) else []


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty DataFrame when nothing was written there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write df replacing the partitions it has rows for; others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_partition(df: DataFrame, path: str, **keys: object) -> None:
    """Write df as the partition named by keys, in place of what was there.

    Unlike a dynamic partition overwrite, an empty df clears the partition.
    """
    folder = "/".join(f"{k}={quote(str(v), safe='')}" for k, v in keys.items())
    df.drop(*keys).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


class VersionedTable:
    """A table whose readers see one complete version at a time.

    Each version is written in full to ``<path>/versions/v=<n>``; only then is
    ``n`` appended to the commit log ``<path>/commits``. Readers take the
    greatest committed version, so they see the table before or after a
    change, never in between. Old versions stay until removed by retention.
    """

    _LOG = T.StructType([T.StructField("version", T.LongType())])

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def current_version(self) -> int | None:
        log = read_or_empty(self.spark, f"{self.path}/commits", self._LOG)
        row = log.agg({"version": "max"}).first()
        return None if row is None else row[0]

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/versions/v={v}")

    def commit(self, df: DataFrame) -> int:
        """Write df as the next version, then publish it."""
        current = self.current_version()
        v = 0 if current is None else current + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/versions/v={v}")
        self.spark.createDataFrame([(v,)], self._LOG).coalesce(1).write.mode("append").parquet(
            f"{self.path}/commits")
        return v
