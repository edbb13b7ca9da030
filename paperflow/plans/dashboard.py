"""Papers per subject and publication year over the store and both topics, kept current by a stream.

What the dashboard needs of each paper lies in a narrow table in hash buckets.  A micro-batch reads
the buckets that it touches, and adds the difference between their papers before and after to the totals of each
group.  So the work of a batch does not grow with the dashboard's history, and all totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperflow.operators import bucket_table, upsert
from paperflow.plans.messages import DECODED_MESSAGES_CTE
from paperflow.schemas import MESSAGE_SCHEMA
from paperflow.session import run_folder
from paperflow.sources import messages as msg
from paperflow.sources import tables
from paperflow.streaming import jobs

GROUP = ["human_readable_main_category", "published_year"]
FIELDS = [*GROUP, "isVersionOne", "page_num"]
PLACE = ["topic", "partition", "offset", "timestamp"]
BUCKETS = 64


def _totals(papers: DataFrame, sign: Column) -> DataFrame:
    """Totals of each group, every paper counted ``sign`` times."""
    pages = F.when(F.col("page_num") > 0, F.col("page_num"))
    counted = {"papers": F.lit(True), "live_papers": F.col("topic") == msg.LIVE_TOPIC, "first_versions": F.col("isVersionOne"),
               "paged": pages.isNotNull()}
    return papers.groupBy(*GROUP).agg(
        *[F.sum(F.when(c, sign).otherwise(0)).cast("long").alias(n) for n, c in counted.items()],
        F.sum(F.coalesce(pages, F.lit(0)).cast("long") * sign).alias("pages"))


def _last_messages(rows: DataFrame) -> DataFrame:
    """The last message of each paper and topic partition, and which of them is ``current``.

    A paper without messages keeps its row of the snapshot, which has no topic.
    """
    last = (rows.groupBy("_id", "topic", "partition").agg(F.max_by(F.struct(*FIELDS, "offset", "timestamp"), F.coalesce("offset", F.lit(-1))).alias("r"))
            .select("_id", "topic", "partition", "r.*"))
    order = [F.desc_nulls_last("timestamp"), F.coalesce(F.col("topic") == msg.LIVE_TOPIC, F.lit(False)).desc(), F.desc_nulls_last("partition")]
    return last.withColumn("current", F.row_number().over(Window.partitionBy("_id").orderBy(*order)) == 1)


def run_dashboard(messages: DataFrame, snapshot: DataFrame, out: str, trigger: dict | None = None) -> DataFrame:
    """Keep the dashboard at ``out`` current from a stream of topic messages; return it.

    ``snapshot`` is the first state of the papers.  Rejected messages land in ``out/rejects`` with their
    reason.  Version ``v`` of the totals and of the papers holds the batches below ``v - 1``.  The totals are
    written first and skipped if a replayed batch finds its version, so no message is lost or counts twice.
    """
    spark, root, totals = snapshot.sparkSession, f"{out}/papers", f"{out}/totals"
    if bucket_table.open_table(spark, root) is None:
        first = snapshot.select("_id", *FIELDS, *[F.lit(None).cast(MESSAGE_SCHEMA[c].dataType).alias(c) for c in PLACE], F.lit(True).alias("current"))
        if upsert.current_snapshot(spark, totals)[0] < 1:
            upsert.write_version(spark, _totals(first, F.lit(1)).coalesce(1), totals, 1)
        bucket_table.create_table(spark, first, "_id", root, 1, BUCKETS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version, table = batch_id + 2, bucket_table.open_table(spark, root)
        if table.version >= version:
            return
        batch = batch.persist()
        try:
            rejects = batch.where(F.col("reason").isNotNull()).dropDuplicates(msg.IDENTITY)
            jobs.write_batch(rejects.select(*msg.IDENTITY, "reason", "raw"), f"{out}/rejects", batch_id)
            changes = msg.accepted(batch).select(F.col("key").alias("_id"), *FIELDS, *PLACE)
            touched = [r["bucket"] for r in changes.select(table.bucket("_id").alias("bucket")).distinct().collect()]
            before = table.read(spark, touched)
            after = _last_messages(before.drop("current").unionByName(changes)).persist()
            written, known = upsert.current_snapshot(spark, totals)
            if written < version:
                moved = _totals(before.where("current").withColumn("sign", F.lit(-1)).unionByName(
                    after.where("current").withColumn("sign", F.lit(1))), F.col("sign"))
                sums = known.unionByName(moved).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in known.columns if c not in GROUP])
                upsert.write_version(spark, sums.where("papers > 0").coalesce(1), totals, version)
            bucket_table.write_buckets(spark, after, "_id", table, version)
            after.unpersist()
        finally:
            batch.unpersist()

    jobs.await_all([jobs.start_foreach(msg.decode(messages), apply, f"{out}/checkpoint", trigger=trigger)])
    return read_dashboard(spark, out)


def read_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of the dashboard."""
    _, totals = upsert.current_snapshot(spark, f"{out}/totals")
    return totals.select(*GROUP, "papers", "live_papers", "first_versions",
                         F.when(F.col("paged") > 0, F.col("pages") / F.col("paged")).alias("avg_pages"))


def subject_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard after all landed messages of both topics."""
    return run_dashboard(tables.stream_table(spark, folder, "messages", MESSAGE_SCHEMA), tables.paper_store(spark, folder, ["_id", *FIELDS]),
                         run_folder(spark, "subject_dashboard"))


# --- DuckDB reference query ------------------------------------------------------------

SUBJECT_DASHBOARD_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
ends AS (SELECT * FROM decoded WHERE reason IS NULL
         QUALIFY row_number() OVER (PARTITION BY key, topic, partition ORDER BY "offset" DESC) = 1),
latest AS (SELECT * FROM ends QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, topic = 'paper-live' DESC, partition DESC) = 1),
now AS (SELECT topic, {', '.join(FIELDS)} FROM latest
        UNION ALL SELECT NULL, {', '.join(FIELDS)} FROM paper_store WHERE _id NOT IN (SELECT key FROM latest))
SELECT {', '.join(GROUP)}, count(*) AS papers, count(*) FILTER (WHERE topic = 'paper-live') AS live_papers,
       count(*) FILTER (WHERE isVersionOne) AS first_versions, avg(page_num) FILTER (WHERE page_num > 0) AS avg_pages
FROM now GROUP BY ALL
"""
