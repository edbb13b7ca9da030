"""Recovers papers from the backfill quarantine without undoing newer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.operators import upsert
from paperflow.plans.messages import BACKFILL_DECODED_CTE, _sql_member
from paperflow.schemas import PAPER_COLUMNS, PAPER_FIELDS, STORE_COLUMNS
from paperflow.session import run_folder
from paperflow.sources import messages as msg
from paperflow.sources import tables


def run_repairs(messages: DataFrame, store: DataFrame, out: str) -> DataFrame:
    """Repair the rejected backfill messages and apply those that are the latest of their paper.

    Writes a report of all rejected messages (``out/repairs``, which is returned), those that stay in
    quarantine with their text (``out/quarantine``) and the store after the repairs (``out/store``).  Each
    is written as a whole, so running again on the same messages changes nothing.
    """
    spark = messages.sparkSession
    sent = messages.where(F.col("topic") == msg.BACKFILL_TOPIC).withColumnRenamed("key", "message_key")
    place = ["partition", "offset", "timestamp"]
    decoded = msg.decode(tables.spread(sent), ["topic", *place, "message_key"])
    # Accepted messages only count by their key and place; the texts of rejected ones are kept.
    rejected = F.col("reason").isNotNull()
    narrow = (decoded.select("topic", *place, "reason", F.when(~rejected, F.col("key")).alias("key"),
                             *[F.when(rejected, F.col(c)).alias(c) for c in ("raw", "message_key")])
              .dropDuplicates(msg.IDENTITY).persist())
    try:
        repaired = msg.repair(narrow.where(rejected), [*place, "reason"])
        sound = narrow.where(~rejected).select("key", *place).unionByName(repaired.where("NOT lost").select("key", *place))
        ends = sound.groupBy("key", "partition").agg(F.max(F.struct("offset", "timestamp")).alias("last"))
        latest = ends.groupBy("key").agg(F.max(F.struct("last.timestamp", "partition", "last.offset")).alias("latest")).select(
            "key", "latest.partition", "latest.offset", F.lit(True).alias("newest"))
        outcome = F.when(F.col("lost"), "lost").when(F.col("newest"), "stored").otherwise("outdated")
        report = repaired.join(latest, ["key", "partition", "offset"], "left").select(
            "partition", "offset", "reason", outcome.alias("outcome"), *PAPER_COLUMNS)
        report.write.mode("overwrite").parquet(f"{out}/repairs")
        report = spark.read.parquet(f"{out}/repairs")
        lost = report.where("outcome = 'lost'").select("partition", "offset")
        (narrow.where(rejected).join(lost, ["partition", "offset"], "left_semi").select(*msg.IDENTITY, "reason", "raw")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
    finally:
        narrow.unpersist()
    stored = report.where("outcome = 'stored'").withColumnRenamed("key", "_id")
    upsert.merge_into_store(store, stored).select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{out}/store")
    return report


def repair_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected backfill message: repaired and stored, repaired but outdated, or lost."""
    return run_repairs(tables.messages(spark, folder), tables.paper_store(spark, folder, STORE_COLUMNS),
                       run_folder(spark, "repair_rejected_messages"))


# --- DuckDB reference query ------------------------------------------------------------

def _repaired(name: str, dtype) -> tuple[str, str]:
    """(sound, value) DuckDB expressions for one member after its repair."""
    ok, value = _sql_member(name, dtype)
    text = f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"
    if name == "key":
        value = f"coalesce(nullif({value}, ''), nullif(own_key, ''))"
        return f"{ok} AND {value} IS NOT NULL", value
    mended = None
    if dtype.simpleString() == "int":
        mended = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    elif name == "categories":
        mended = f"list_filter(list_transform(string_split({text}, ','), lambda p: trim(p)), lambda p: p <> '')"
    elif name == "human_readable_categories":
        mended = f"CASE WHEN {text} = 'Other' THEN CAST([] AS VARCHAR[]) END"
    return (f"({ok} OR {mended} IS NOT NULL)", f"coalesce({mended}, {value})") if mended else (ok, value)


_MEMBERS = {name: _repaired(name, dtype) for name, dtype in PAPER_FIELDS}

REPAIR_REJECTED_MESSAGES_SQL = f"""
WITH {BACKFILL_DECODED_CTE},
rejects AS (SELECT d.partition, d."offset", d.timestamp, d.reason, d.j, TRY(decode(m.key)) AS own_key
            FROM decoded d JOIN m USING (partition, "offset") WHERE d.reason IS NOT NULL),
mended AS (SELECT partition, "offset", timestamp, reason, {', '.join(f'{value} AS {name}' for name, (_, value) in _MEMBERS.items())}
           FROM rejects WHERE j IS NOT NULL AND {' AND '.join(sound for sound, _ in _MEMBERS.values())}),
sound AS (SELECT key, partition, "offset", timestamp FROM decoded WHERE reason IS NULL
          UNION ALL SELECT key, partition, "offset", timestamp FROM mended),
ends AS (SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) = 1),
latest AS (SELECT * FROM ends QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC) = 1)
SELECT r.partition, r."offset", r.reason,
       CASE WHEN f.key IS NULL THEN 'lost' WHEN l.key IS NULL THEN 'outdated' ELSE 'stored' END AS outcome,
       {', '.join(f'f.{c}' for c in PAPER_COLUMNS)}
FROM rejects r LEFT JOIN mended f USING (partition, "offset") LEFT JOIN latest l USING (partition, "offset")
"""
