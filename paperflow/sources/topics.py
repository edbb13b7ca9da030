"""Message-broker topics through Spark's Kafka connector.

The tested path of this package reads and writes topics as landed Parquet folders;
these helpers are the same jobs pointed at a broker.  They need the
``spark-sql-kafka`` package on the classpath and are not exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream with the broker's columns (key, value, topic, partition, offset, ...).

    ``starting`` defaults to the earliest offset so a first backfill run reads the
    whole topic; later runs resume from their checkpoint.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def as_records(messages: DataFrame) -> DataFrame:
    """(key, value) text messages as the binary key and value a broker expects."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) messages; the key is the paper id, so a key's updates stay ordered."""
    (as_records(messages).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
