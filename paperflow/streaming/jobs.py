"""Structured Streaming jobs over the topic and the feed pages.

Every job keeps its progress in a checkpoint folder and writes through a sink that
is safe to replay: file sinks commit each micro-batch once through their own log,
and ``foreachBatch`` writers overwrite the folder of their own batch id, so a
retried or replayed batch leaves the same files.

Windowed metrics run in append mode behind a watermark on the message timestamp:
each window is emitted once, with its final value, when the watermark passes its
end; state for older windows is dropped.  Landed copies of a message are removed
by a de-duplication on (topic, partition, offset, window), which shares the
aggregation's lateness rule and forgets a window's identities when it closes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperflow.operators import windows
from paperflow.schemas import MESSAGE_SCHEMA
from paperflow.sources import messages as msg
from paperflow.sources import tables

LABEL = windows.LABEL
COUNT_DELAY = "5 seconds"
AVERAGE_DELAY = "15 seconds"


# --- sources ---------------------------------------------------------------------------

def message_stream(spark: SparkSession, folder: str, topic: str | None = msg.LIVE_TOPIC,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic messages of ``folder`` as a stream, decoded; rejects left out."""
    return accepted_stream(tables.stream_table(spark, folder, "messages", MESSAGE_SCHEMA, max_files_per_trigger), topic)


def accepted_stream(raw: DataFrame, topic: str | None = msg.LIVE_TOPIC) -> DataFrame:
    """A stream with a broker's columns, decoded; rejects left out."""
    if topic:
        raw = raw.where(F.col("topic") == topic)
    return msg.accepted(msg.decode(raw))


def watermarked(rows: DataFrame, delay: str) -> DataFrame:
    """Rows behind a watermark on ``timestamp``."""
    return rows.withWatermark("timestamp", delay)


def windowed(rows: DataFrame, size: str = windows.WINDOW, slide: str | None = None) -> DataFrame:
    """Rows with their ``window`` (one row per window for sliding windows), one per
    message identity and window.

    De-duplicating on the window keeps the aggregation's lateness rule: a landed copy
    is dropped while its window is open, and state for a window goes when it closes.
    """
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return rows.withColumn("window", win).dropDuplicates(msg.IDENTITY + ["window"])


def _per_window(rows: DataFrame, *aggs) -> DataFrame:
    return (rows.groupBy("window", F.col(LABEL)).agg(*aggs)
            .withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))
            .drop("window"))


# --- metric definitions ----------------------------------------------------------------

def count_metric(rows: DataFrame, delay: str = COUNT_DELAY) -> DataFrame:
    """Messages per 10-second window and label, emitted once the window closes."""
    counted = _per_window(windowed(watermarked(rows, delay)), F.count(F.lit(1)).alias("count"))
    return counted.select("window_start", "window_end", LABEL, "count")


def average_metric(rows: DataFrame, delay: str = AVERAGE_DELAY) -> DataFrame:
    """Mean positive page count per window and label.

    Rows without a positive page count are removed before the watermark, so they
    never move it.
    """
    averaged = _per_window(windowed(watermarked(windows.positive_pages(rows), delay)),
                           F.avg("page_num").alias("avg_pages"))
    return averaged.select("window_start", "window_end", LABEL, "avg_pages")


def sliding_count_metric(rows: DataFrame, delay: str = COUNT_DELAY,
                         size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Messages per sliding window and label."""
    counted = _per_window(windowed(watermarked(rows, delay), size, slide), F.count(F.lit(1)).alias("count"))
    return counted.select("window_start", "window_end", LABEL, "count")


def distinct_papers_metric(rows: DataFrame, delay: str = COUNT_DELAY) -> DataFrame:
    """Distinct paper keys and messages per window and label, exactly.

    Two chained aggregations: per (window, label, key) and then per (window, label).
    Both keep only open windows in state, and each emits a window once.
    """
    per_key = (windowed(watermarked(rows, delay))
               .groupBy("window", F.col(LABEL), F.col("key"))
               .agg(F.count(F.lit(1)).alias("n")))
    per_window = (per_key.groupBy(F.window(F.window_time("window"), windows.WINDOW).alias("w2"), F.col(LABEL))
                  .agg(F.count("key").alias("papers"), F.sum("n").alias("messages")))
    return per_window.select(F.col("w2.start").alias("window_start"), F.col("w2.end").alias("window_end"),
                             LABEL, "papers", F.col("messages").cast("bigint").alias("messages"))


def approx_distinct_papers_metric(rows: DataFrame, delay: str = COUNT_DELAY, lg_k: int = 14) -> DataFrame:
    """Estimated distinct paper keys per window and label from a mergeable HLL sketch.

    Small groups are counted exactly (the sketch keeps a list of hashes until it
    fills); large ones carry a relative standard error of about 1.04 / 2^(lg_k / 2).
    """
    agg = _per_window(windowed(watermarked(rows, delay)), F.hll_sketch_agg("key", lg_k).alias("sketch"))
    return agg.select("window_start", "window_end", LABEL,
                      F.hll_sketch_estimate("sketch").cast("double").alias("papers_estimate"))


# --- running ---------------------------------------------------------------------------

# Runs a job to the end of the available input; other triggers keep it running until stopped.
UNTIL_USED_UP = {"availableNow": True}


def start_to_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                   trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink with its own checkpoint."""
    w = df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or UNTIL_USED_UP)).start()


def start_foreach(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or UNTIL_USED_UP)).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; if one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:  # in turns, so that a failure shows while others run on
            running = [q for q in running if not q.awaitTermination(1)]
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Overwrite the folder of one micro-batch, so replaying the batch is harmless."""
    w = batch.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(f"{path}/batch_id={batch_id}")
