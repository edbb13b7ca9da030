"""A keyed table in hash buckets, of which a new version rewrites only the buckets that changed.

A bucket is the unit of work: one folder, written by one task.  Choose their number so that a
bucket holds some hundred megabytes.  Each version has a list of the folder that holds each bucket.  The list
is one file and is written last, so readers see a whole version or the one before it, and a run that
broke off leaves folders that no list names.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperflow.sources.tables import read_if_present

LIST_SCHEMA = "version int, buckets int, schema string, bucket int, written int"


@dataclass(frozen=True)
class BucketTable:
    """One version of the table at ``root``; ``written`` says in which version each bucket was written."""

    root: str
    version: int
    buckets: int
    schema: StructType
    written: dict[int, int]

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, only: list[int] | None = None) -> DataFrame:
        """The rows of the version, or those of some of its buckets."""
        chosen = self.written if only is None else {b: self.written[b] for b in only if b in self.written}
        if not chosen:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.root}/v={v}/bucket={b}" for b, v in chosen.items()])


def open_table(spark: SparkSession, root: str) -> BucketTable | None:
    """The newest version of the table at ``root``, or None if there is none."""
    lists = read_if_present(spark, f"{root}/lists", LIST_SCHEMA)
    newest = lists and lists.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    # One row for each bucket.
    rows = lists.where(F.col("version") == newest).collect()
    return BucketTable(root, newest, rows[0]["buckets"], StructType.fromJson(json.loads(rows[0]["schema"])),
                       {r["bucket"]: r["written"] for r in rows if r["bucket"] is not None})


def create_table(spark: SparkSession, rows: DataFrame, key: str, root: str, version: int, buckets: int) -> BucketTable:
    """Write ``rows`` as the first version of a table."""
    return write_buckets(spark, rows, key, BucketTable(root, 0, buckets, rows.schema, {}), version)


def write_buckets(spark: SparkSession, rows: DataFrame, key: str, table: BucketTable, version: int) -> BucketTable:
    """Commit ``version``, in which ``rows`` replace every bucket that they have rows in."""
    folder = f"{table.root}/v={version}"
    (rows.select(*table.schema.names).withColumn("bucket", table.bucket(key)).repartition(table.buckets, "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(folder))
    found = read_if_present(spark, folder, f"{key} string, bucket int")
    changed = [r["bucket"] for r in found.select("bucket").distinct().collect()]
    written = {**table.written, **dict.fromkeys(changed, version)}
    new = BucketTable(table.root, version, table.buckets, table.schema, written)
    entries = [(version, new.buckets, new.schema.json(), b, v) for b, v in (written or {None: None}).items()]
    spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table.root}/lists")
    return new
