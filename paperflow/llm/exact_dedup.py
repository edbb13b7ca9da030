"""Exact de-duplication by content sort.

Texts count as equal when they are identical after each run of ASCII white space is
replaced by one space.  The normalised texts are range-partitioned by sampled splitters
and sorted, which places equal texts next to each other; neighbours are compared in full
and the smallest identifier of each group stays.

A text that makes up a noticeable share of all rows would fill one sort partition.  Such
texts are found first with a fixed-size frequency sketch.  Their rows are spread over all
partitions, and their group totals come from a partially aggregated count.  The sketch
only decides how rows are spread, never which rows are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperflow.sources.tables import read_table

# A text held by more than this share of the rows is spread over all partitions.
FREQUENT_SHARE = 0.001
# Size of the frequency sketch; more than 1 / FREQUENT_SHARE texts cannot be frequent.
TRACKED_TEXTS = 10_000
# Characters of a text that a range splitter holds; the full text decides equality.
SPLITTER_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _frequent(keyed: DataFrame) -> list[int]:
    """Digests of the texts that may hold more than FREQUENT_SHARE of the rows."""
    found = keyed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(digest, {int(1 / FREQUENT_SHARE)}, {TRACKED_TEXTS})").alias("top")).first()
    least = max(2, found["rows"] * FREQUENT_SHARE)
    return [x["item"] for x in found["top"] or [] if x["count"] >= least]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs``, nested in column ``row``, with the group of equal texts it is in.

    Adds ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` (true for exactly
    one row of each group) and ``text_sha256`` of the normalised text.  Null texts count as
    empty.  Rows without an id stay only when no row of their group has one.  Of rows that
    repeat both id and text one stays.  Other columns may have any name.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"),
    ).withColumn("digest", F.xxhash64("body"))
    frequent = _frequent(keyed)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal ids share a slice, so the kept row of a frequent text is chosen within one.
    piece = F.when(F.col("digest").isin(frequent), F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(F.lit(0))
    ranged = (keyed.withColumn("head", F.substring("body", 1, SPLITTER_CHARS)).withColumn("slice", piece)
              .repartitionByRange("head", "digest", "slice"))
    # The range partitioning already brings these keys together: sort only, no shuffle.
    order = Window.partitionBy("head", "digest", "slice", "body").orderBy(F.col("id").asc_nulls_last())
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.select(
        "row", "id", F.sha2("body", 256).alias("text_sha256"), F.row_number().over(order).alias("place"),
        F.min("id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size"))
    if frequent:
        totals = (keyed.where(F.col("digest").isin(frequent)).groupBy("body")
                  .agg(F.min("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size"))
                  .select(F.sha2("body", 256).alias("text_sha256"), "all_keep", "all_size"))
        marked = (marked.join(F.broadcast(totals), "text_sha256", "left")
                  .withColumn("keep_id", F.coalesce("all_keep", "keep_id"))
                  .withColumn("group_size", F.coalesce("all_size", "group_size")))
    return marked.select(
        "row", "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts."""
    return mark_copies(docs, id_col, text_col).where("kept").select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    keyed = docs.select("doc_id", "text")
    return mark_copies(keyed).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


# One row per document with its group of equal normalised texts.
EXACT_COPIES_SQL = r"""
WITH n AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY body) AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept, sha256(body) AS text_sha256
FROM n
"""
