"""Streaming queries: each reads the landed tables as a stream, runs to the end of the
available input with its own checkpoint, and returns what its sink committed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paperflow.operators import upsert, windows
from paperflow.plans.feeds import to_messages
from paperflow.plans.common import load_stop_words, load_taxonomy
from paperflow.plans.messages import DECODED_MESSAGES_CTE, LIVE_DECODED_CTE, decoded_messages
from paperflow.operators.enrich import StopWords, Taxonomy, enrich
from paperflow.schemas import FEED_PAGE_SCHEMA, MESSAGE_SCHEMA, STORE_COLUMNS
from paperflow.session import run_folder
from paperflow.sources import feeds
from paperflow.sources import messages as msg
from paperflow.sources import tables
from paperflow.streaming import jobs

LABEL = windows.LABEL


def _run_to_files(spark: SparkSession, df: DataFrame, job: str, mode: str = "append") -> DataFrame:
    base = run_folder(spark, job)
    q = jobs.start_to_files(df, f"{base}/out", f"{base}/checkpoint", mode)
    jobs.await_all([q])
    return spark.read.parquet(f"{base}/out")


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages per 10-second window and label, 5-second watermark, closed windows only."""
    return _run_to_files(spark, jobs.count_metric(jobs.message_stream(spark, folder)), "stream_window_counts")


def stream_window_avg_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean positive page count per 10-second window and label, 15-second watermark."""
    return _run_to_files(spark, jobs.average_metric(jobs.message_stream(spark, folder)), "stream_window_avg_pages")


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages per one-minute window sliding every 10 seconds, per label."""
    return _run_to_files(spark, jobs.sliding_count_metric(jobs.message_stream(spark, folder)),
                         "sliding_window_counts")


def stream_distinct_papers_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers and messages per 10-second window and label, closed windows only."""
    return _run_to_files(spark, jobs.distinct_papers_metric(jobs.message_stream(spark, folder)),
                         "stream_distinct_papers_per_window")


def approx_distinct_papers_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct papers per 10-second window and label."""
    return _run_to_files(spark, jobs.approx_distinct_papers_metric(jobs.message_stream(spark, folder)),
                         "approx_distinct_papers_per_window")


def run_live_metrics(spark: SparkSession, folder: str, out: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Live metrics job over the landed topic, to the end of the available input."""
    raw = tables.stream_table(spark, folder, "messages", MESSAGE_SCHEMA, max_files_per_trigger)
    jobs.await_all(start_live_metrics(raw, out))
    return read_metrics(spark, out)


def start_live_metrics(messages: DataFrame, out: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start two independent watermarked aggregations over a stream with a broker's columns.

    Counts go to ``out/counts`` and averages to ``out/averages``, each with its own checkpoint.
    ``jobs.await_all`` on the result stops both when either fails.
    """
    live = jobs.accepted_stream(messages)
    return [jobs.start_to_files(jobs.count_metric(live), f"{out}/counts", f"{out}/checkpoints/counts", trigger=trigger),
            jobs.start_to_files(jobs.average_metric(live), f"{out}/averages", f"{out}/checkpoints/averages", trigger=trigger)]


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The stored count and average tables as one table."""
    return windows.union_metrics(spark.read.parquet(f"{out}/counts"), spark.read.parquet(f"{out}/averages"))


def live_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and mean page counts per window and label, stored apart and read as one."""
    return run_live_metrics(spark, folder, run_folder(spark, "live_window_metrics"))


# Steps in which the landed topic arrives for the late-row report.
STEPS = 6


def land_in_steps(messages: DataFrame, landing: str, steps: int = STEPS) -> None:
    """Write the topic once, as one folder ``step=k`` for each part of every partition's offsets."""
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))  # one row for each partition
    step = F.floor(F.col("offset") * steps / F.col("end"))
    messages.join(F.broadcast(ends), ["topic", "partition"]).select(*messages.columns, step.alias("step")).write.partitionBy("step").parquet(landing)


def late_rows(rows: DataFrame, delay: str, metric: str) -> DataFrame:
    """The messages of ``rows`` (with their ``step`` of arrival) that a watermark drops.

    A message is late if its window had ended ``delay`` before the newest message of the earlier steps.
    """
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each step.
    clock = rows.groupBy("step").agg(F.max("timestamp").alias("newest")).select(
        "step", (F.max("newest").over(before) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    window = F.window("timestamp", windows.WINDOW)
    return (rows.withColumn("window", window).join(F.broadcast(clock), "step").where(F.col("window.end") <= F.col("watermark"))
            .select(*msg.IDENTITY, "timestamp", LABEL, F.lit(metric).alias("metric"), F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "watermark"))


def late_row_report(spark: SparkSession, landing: str, out: str, steps: int = STEPS) -> DataFrame:
    """What the two watermarks do to live messages that arrive late, per window, label and metric.

    Runs the live metrics job once for each step of ``landing``, from where it stopped, so every step is a
    micro-batch however many files it has.  Writes the messages that a watermark dropped to ``out/late``, and sets
    what the job emitted beside the value over all messages.  ``late_dropped`` counts the dropped
    messages; a window still open when the input ends has ``emitted`` false.
    """
    for k in range(1, steps + 1):
        raw = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{landing}/step={{{','.join(map(str, range(k)))}}}")
        jobs.await_all(start_live_metrics(raw, out))
    keep = [*msg.IDENTITY, "timestamp", "step"]
    landed = spark.read.parquet(landing).where(F.col("topic") == msg.LIVE_TOPIC)
    live = msg.accepted(msg.decode(landed, keep)).select(*keep, LABEL, "page_num").dropDuplicates(msg.IDENTITY)
    late = late_rows(live, jobs.COUNT_DELAY, "count").unionByName(late_rows(windows.positive_pages(live), jobs.AVERAGE_DELAY, "avg_pages"))
    late.write.parquet(f"{out}/late")
    value = F.coalesce(F.col("count").cast("double"), F.col("avg_pages"))
    keys = ["window_start", "window_end", LABEL, "metric"]
    truth = windows.union_metrics(windows.window_counts(live), windows.window_avg_pages(live)).select(*keys, value.alias("batch_value"))
    emitted = read_metrics(spark, out).select(*keys, value.alias("stream_value"))
    dropped = spark.read.parquet(f"{out}/late").groupBy(*keys).agg(F.count(F.lit(1)).alias("late_dropped"))
    return (truth.join(emitted, keys, "left").join(dropped, keys, "left")
            .select(*keys, "batch_value", "stream_value", F.col("stream_value").isNotNull().alias("emitted"),
                    F.coalesce("late_dropped", F.lit(0)).alias("late_dropped")))


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The late-row report of the landed topic, which arrives in steps."""
    base = run_folder(spark, "stream_late_rows")
    land_in_steps(tables.messages(spark, folder), f"{base}/landing")
    return late_row_report(spark, f"{base}/landing", f"{base}/job")


def processing_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages per 10-second window of processing time and label, complete output.

    The watermark is on the processing time, which never runs backwards, so no message is
    late, whatever its own timestamp says.
    """
    stamped = jobs.message_stream(spark, folder).withColumn("processed_at", F.current_timestamp())
    rows = stamped.withWatermark("processed_at", jobs.COUNT_DELAY).dropDuplicatesWithinWatermark(msg.IDENTITY)
    counts = windows.window_counts(rows, time_col="processed_at")
    base = run_folder(spark, "processing_time_counts")

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/out")

    jobs.await_all([jobs.start_foreach(counts, replace, f"{base}/checkpoint", mode="complete")])
    return spark.read.parquet(f"{base}/out")


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """First message of every paper key on the live topic, each key emitted once."""
    return run_dedup(spark, folder, run_folder(spark, "stream_dedup_messages"))


def run_dedup(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Keep the first message of each key: smallest offset within a partition, then the
    earliest timestamp and smaller partition across partitions.

    The keys seen so far are streaming state, kept in the checkpoint.  A micro-batch emits the first
    message of each key that is new in it, and a restart emits no key twice.
    """
    rows = jobs.message_stream(spark, folder).select("key", "partition", "offset", F.unix_micros("timestamp").alias("time"))
    firsts = rows.groupBy("key").applyInPandasWithState(
        _first_message, "key string, partition int, offset long, time long", "seen boolean", "append", GroupStateTimeout.NoTimeout)
    firsts = firsts.select("key", "partition", "offset", F.timestamp_micros("time").alias("timestamp"))
    jobs.await_all([jobs.start_to_files(firsts, f"{out}/emitted", f"{out}/checkpoint")])
    return spark.read.parquet(f"{out}/emitted")


def _first_message(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first of a key's messages, unless an earlier micro-batch had the key."""
    if state.exists:
        return
    first: dict[int, tuple[int, int]] = {}
    for batch in batches:
        for partition, offset, time in zip(batch["partition"], batch["offset"], batch["time"], strict=True):
            first[partition] = min(first.get(partition, (offset, time)), (offset, time))
    state.update((True,))
    time, partition, offset = min((time, partition, offset) for partition, (offset, time) in first.items())
    yield pd.DataFrame({"key": [key[0]], "partition": [partition], "offset": [offset], "time": [time]})


# --- CSV export ------------------------------------------------------------------------

CSV_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField(LABEL, T.StringType()),
    T.StructField("count", T.LongType()),
])

# Labels come back as they were: padded, empty, null, quoted or with line breaks.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N", "escape": '"'}


def run_csv_export(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Export each non-empty micro-batch of the window counts as a numbered CSV folder.

    Export ``n`` is written to ``out/export_n`` with a header row; the numbering is kept
    in a small log keyed by batch id, so a replayed batch keeps its number.
    """
    counts = jobs.count_metric(jobs.message_stream(spark, folder))

    def export(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()

    def write(batch: DataFrame, batch_id: int) -> None:
        log = tables.read_if_present(spark, f"{out}/log", "batch_id long, number int")
        mine = log.where(F.col("batch_id") == batch_id).select("number").collect() if log is not None else []
        if mine:
            number = mine[0][0]
        else:
            before = log.where(F.col("batch_id") < batch_id).count() if log is not None else 0
            number = before + 1
        batch.select("window_start", "window_end", LABEL, "count").write.mode("overwrite") \
            .options(**CSV_OPTIONS).csv(f"{out}/export_{number}")
        spark.createDataFrame([(batch_id, number)], "batch_id long, number int") \
            .write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")

    jobs.await_all([jobs.start_foreach(counts, export, f"{out}/checkpoint")])
    exported = (spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).option("multiLine", True).csv(f"{out}/export_*")
                .withColumn("batch_number",
                            F.regexp_extract(F.col("_metadata.file_path"), r"export_([0-9]+)/", 1).cast("int")))
    return exported.select("window_start", "window_end", LABEL, "count", "batch_number")


def csv_export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported CSV row of the streaming window counts with its export number."""
    return run_csv_export(spark, folder, run_folder(spark, "csv_export_batches"))


# --- feeds as streams ------------------------------------------------------------------

def page_stream(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    pages = tables.stream_table(spark, folder, "feed_pages", FEED_PAGE_SCHEMA)
    if feed:
        pages = pages.where(F.col("feed") == feed)
    return feeds.parse_pages(pages)


def feed_page_stream_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages read as a stream, each new page expanded into its entries once."""
    entries = feeds.expand(page_stream(spark, folder)).select(*feeds.entry_columns())
    return _run_to_files(spark, entries, "feed_page_stream_entries")


def run_live_pages(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Live job: new live pages parsed, enriched and appended as messages, rejects apart."""
    taxonomy, stop_words = load_taxonomy(spark, folder), load_stop_words(spark, folder)
    parsed = page_stream(spark, folder, "live")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            jobs.write_batch(feeds.rejected(batch), f"{out}/rejects", batch_id)
            papers = enrich(feeds.as_entries(feeds.expand(batch)), taxonomy, stop_words)
            jobs.write_batch(to_messages(papers), f"{out}/messages", batch_id)
        finally:
            batch.unpersist()

    jobs.await_all([jobs.start_foreach(parsed, publish, f"{out}/checkpoint")])
    return spark.read.parquet(f"{out}/messages").select("key", "value")


def live_pages_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Live pages read as a stream and published as one JSON paper message per entry."""
    return run_live_pages(spark, folder, run_folder(spark, "live_pages_to_topic"))


def run_live_feed(pages: DataFrame, taxonomy: Taxonomy, stop_words: StopWords, out: str,
                  trigger: dict | None = None) -> DataFrame:
    """The whole live flow in one job: pages to messages to windowed metrics.

    ``pages`` is a stream of landed feed pages.  Each is parsed once and published to ``out/published``: a
    message for every entry, stamped with the fetch of its page, or a row without a message for a page that was rejected
    (see ``rejected_pages``).  The metrics read the messages from there.
    The file sink shows a micro-batch as a whole or not at all, so no message of a page comes late.
    """
    spark = pages.sparkSession
    parsed = feeds.parse_pages(pages.where(F.col("feed") == "live"))
    place = ["page_id", "position", "fetched_at", "reason"]
    papers = enrich(feeds.as_entries(feeds.expand(parsed, ["fetched_at"], rejects=True)), taxonomy, stop_words, place)
    # An offset that tells the entries of all pages apart: the page, then the place in it.
    offset = F.shiftleft("page_id", 24) + F.col("position")
    message = {"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"), "topic": F.lit(msg.LIVE_TOPIC),
               "partition": F.lit(0), "offset": offset, "timestamp": F.col("fetched_at"), "timestampType": F.lit(0)}
    published = to_messages(papers, place).select(
        *[F.when(F.col("reason").isNull(), column).alias(name) for name, column in message.items()], "page_id", "reason")
    publishing = jobs.start_to_files(published, f"{out}/published", f"{out}/checkpoints/published", trigger=trigger)
    # A job that ends with its input has to publish all of it first.  One that runs on starts everything at
    # once: the file sink has made the folder by now, so windows appear while pages keep arriving.
    if (trigger or jobs.UNTIL_USED_UP) == jobs.UNTIL_USED_UP:
        jobs.await_all([publishing])
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{out}/published")
    jobs.await_all([publishing, *start_live_metrics(messages, out, trigger)])
    return read_metrics(spark, out)


def rejected_pages(spark: SparkSession, out: str) -> DataFrame:
    """(page_id, reason) of the pages that ``run_live_feed`` could not read."""
    return spark.read.parquet(f"{out}/published").where(F.col("reason").isNotNull()).select("page_id", "reason")


def live_feed_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per window and subject of all landed live pages, published and consumed again."""
    return run_live_feed(tables.stream_table(spark, folder, "feed_pages", FEED_PAGE_SCHEMA), load_taxonomy(spark, folder),
                         load_stop_words(spark, folder), run_folder(spark, "live_feed_to_metrics"))


# --- trends ----------------------------------------------------------------------------

def keyword_papers(decoded: DataFrame) -> DataFrame:
    """(keyword, key) of every keyword of every message."""
    return decoded.select("key", F.explode("keywords").alias("keyword")).where(F.col("keyword").isNotNull())


def trending_keywords(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The keywords that live papers carry most often compared with the backfill history."""
    def papers(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.distinct().groupBy("keyword").agg(F.count(F.lit(1)).alias(name))

    live = _run_to_files(spark, keyword_papers(jobs.message_stream(spark, folder)), "trending_keywords")
    history = keyword_papers(msg.accepted(decoded_messages(spark, folder, msg.BACKFILL_TOPIC, dedup=False)))
    counted = papers(live, "live_papers").join(papers(history, "history_papers"), "keyword", "left").select(
        "keyword", "live_papers", F.coalesce("history_papers", F.lit(0)).cast("bigint").alias("history_papers"))
    order = [F.desc("growth"), F.desc("live_papers"), F.asc("keyword")]
    best = counted.withColumn("growth", F.col("live_papers") / (F.col("history_papers") + 1)).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *best.columns)


# --- paper store from the topic --------------------------------------------------------

def run_store_load(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Consume the backfill topic into a change log, quarantining rejects.

    Each micro-batch lands its accepted, decoded messages in ``out/changes`` and its
    rejects with their reason in ``out/rejects``, both under the batch id.  The store
    is read as the snapshot merged with the latest change per key, so replaying a batch
    or restarting from the checkpoint leaves it unchanged.
    """
    raw = tables.stream_table(spark, folder, "messages", MESSAGE_SCHEMA).where(
        F.col("topic") == msg.BACKFILL_TOPIC)
    decoded = msg.decode(raw)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = msg.distinct_messages(batch).persist()
        try:
            jobs.write_batch(batch.where(F.col("reason").isNotNull())
                             .select(*msg.IDENTITY, "reason", "raw"), f"{out}/rejects", batch_id)
            jobs.write_batch(msg.accepted(batch).drop("raw", "corrupt", "reason"), f"{out}/changes", batch_id)
        finally:
            batch.unpersist()

    jobs.await_all([jobs.start_foreach(decoded, land, f"{out}/checkpoint")])
    return read_store(spark, tables.paper_store(spark, folder, STORE_COLUMNS), f"{out}/changes")


def read_store(spark: SparkSession, snapshot: DataFrame, changes: str) -> DataFrame:
    """The store: the snapshot with the latest logged change of every key applied."""
    latest = upsert.latest_per_key(spark.read.parquet(changes))
    return upsert.merge_into_store(snapshot, latest).select(*STORE_COLUMNS)


def compact_store(spark: SparkSession, snapshot: DataFrame, changes: str, root: str) -> DataFrame:
    """Fold the change log into a new version of the snapshot table at ``root``.

    Reads then no longer merge the whole log; the log itself is left in place for the
    job that owns it to retire.
    """
    return upsert.write_version(spark, read_store(spark, snapshot, changes), root)


# --- DuckDB reference queries ----------------------------------------------------------
# A streaming result equals its batch definition restricted to the windows the
# watermark has closed: window_end at most the greatest counted timestamp minus the delay.

def _live_cte() -> str:
    return f"WITH {LIVE_DECODED_CTE}, live AS (SELECT * FROM decoded WHERE reason IS NULL)"


_BUCKET = "time_bucket(INTERVAL 10 SECOND, timestamp)"


def _closed(select: str, source: str, delay: int, width: int = 10) -> str:
    """Aggregate ``source`` per window, then keep windows ended ``delay`` seconds before its last row."""
    return f"""
SELECT * FROM ({select}) g
WHERE g.window_end <= (SELECT max(timestamp) FROM {source}) - to_seconds({delay})
"""


STREAM_WINDOW_COUNTS_SQL = _live_cte() + _closed(f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 10 SECOND AS window_end,
       human_readable_main_category, count(*) AS count
FROM live GROUP BY 1, 2, 3""", "live", 5)

STREAM_WINDOW_AVG_PAGES_SQL = _live_cte() + ", pos AS (SELECT * FROM live WHERE page_num > 0)" + _closed(f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 10 SECOND AS window_end,
       human_readable_main_category, avg(page_num) AS avg_pages
FROM pos GROUP BY 1, 2, 3""", "pos", 15)

LIVE_WINDOW_METRICS_SQL = f"""
SELECT window_start, window_end, human_readable_main_category, 'count' AS metric, count,
       CAST(NULL AS DOUBLE) AS avg_pages FROM ({STREAM_WINDOW_COUNTS_SQL})
UNION ALL
SELECT window_start, window_end, human_readable_main_category, 'avg_pages' AS metric,
       CAST(NULL AS BIGINT) AS count, avg_pages FROM ({STREAM_WINDOW_AVG_PAGES_SQL})
"""

SLIDING_WINDOW_COUNTS_SQL = _live_cte() + f""",
w AS (SELECT {_BUCKET} - to_seconds(10 * k) AS window_start, human_readable_main_category
      FROM live, unnest(range(6)) AS t(k))""" + _closed("""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, human_readable_main_category,
       count(*) AS count
FROM w GROUP BY 1, 2, 3""", "live", 5)

STREAM_DISTINCT_PAPERS_PER_WINDOW_SQL = _live_cte() + _closed(f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 10 SECOND AS window_end,
       human_readable_main_category, count(DISTINCT key) AS papers, count(*) AS messages
FROM live GROUP BY 1, 2, 3""", "live", 5)

STREAM_DEDUP_MESSAGES_SQL = f"""{_live_cte()},
p AS (SELECT key, partition, min("offset") AS "offset", arg_min(timestamp, "offset") AS timestamp
      FROM live GROUP BY key, partition)
SELECT key, arg_min(partition, (timestamp, partition)) AS partition,
       arg_min("offset", (timestamp, partition)) AS "offset", min(timestamp) AS timestamp
FROM p GROUP BY key
"""

TRENDING_KEYWORDS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
k AS (SELECT DISTINCT topic, key, unnest(keywords) AS keyword FROM decoded WHERE reason IS NULL),
n AS (SELECT keyword, count(*) FILTER (WHERE topic = 'paper-live') AS live_papers,
             count(*) FILTER (WHERE topic = 'paper-backfill') AS history_papers
      FROM k WHERE keyword IS NOT NULL GROUP BY keyword),
g AS (SELECT *, live_papers / (history_papers + 1) AS growth FROM n WHERE live_papers > 0)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, live_papers DESC, keyword) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 50
"""
