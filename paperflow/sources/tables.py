"""Readers for the landed tables.

Every table lives in one folder as ``<name>.parquet``.  Readers select only the
columns a job needs so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def entries(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "entries", columns)


def feed_pages(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "feed_pages", columns)


def messages(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "messages", columns)


def paper_store(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "paper_store", columns)


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxonomy", ["code", "label"])


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words", ["word"])


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing at that path.

    Any other failure is raised: a table that cannot be read just now is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream, be it one file or a folder of part files.

    New files or folders that a landing adds as ``<name>*.parquet`` are picked up by the
    next micro-batch.  Each file is read once; the query's checkpoint remembers which.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy per-row work.

    A scan already split into at least as many partitions as the cluster has cores is
    returned unchanged, so large inputs take no extra shuffle.  A scan of a few large
    row groups (one task doing all the parsing) is round-robin repartitioned first.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df if partitions >= cores else df.repartition(cores)
