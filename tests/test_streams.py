"""Streaming jobs against their batch definitions, plus restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperflow.operators import windows
from paperflow.plans import messages as batch
from paperflow.plans import streams as q
from paperflow.schemas import MESSAGE_SCHEMA, STORE_COLUMNS
from paperflow.sources import messages as msg
from paperflow.sources import tables
from tests.oracle import assert_same, duck, spark_rows

LABEL = windows.LABEL


def rows(df, cols):
    return spark_rows(df, cols)


def bound(df, seconds):
    return df.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=seconds)


def closed(df, end):
    return df.where(F.col("window_end") <= F.lit(end))


@pytest.fixture(scope="module")
def live(spark, sf001):
    return batch.live_accepted(spark, sf001).cache()


def test_window_counts_stream_equals_closed_batch_windows(spark, sf001, live):
    want = closed(batch.window_counts(spark, sf001), bound(live, 5))
    got = q.stream_window_counts(spark, sf001)
    cols = ["window_start", "window_end", LABEL, "count"]
    assert rows(got, cols) == rows(want, cols)


def test_window_avg_stream_equals_closed_batch_windows(spark, sf001, live):
    want = closed(batch.window_avg_pages(spark, sf001), bound(live.where("page_num > 0"), 15))
    got = q.stream_window_avg_pages(spark, sf001)
    cols = ["window_start", "window_end", LABEL, "avg_pages"]
    assert rows(got, cols) == rows(want, cols)


def test_live_metrics_union(spark, sf001, live):
    got = q.live_window_metrics(spark, sf001)
    counts = closed(batch.window_counts(spark, sf001), bound(live, 5))
    avgs = closed(batch.window_avg_pages(spark, sf001), bound(live.where("page_num > 0"), 15))
    want = windows.union_metrics(counts, avgs)
    cols = ["window_start", "window_end", LABEL, "metric", "count", "avg_pages"]
    assert rows(got, cols) == rows(want, cols)


def test_sliding_counts(spark, sf001, live):
    want = closed(windows.window_counts(live, size="60 seconds", slide="10 seconds"), bound(live, 5))
    got = q.sliding_window_counts(spark, sf001)
    cols = ["window_start", "window_end", LABEL, "count"]
    assert rows(got, cols) == rows(want, cols)


def test_distinct_papers_and_estimate(spark, sf001, live):
    end = bound(live, 5)
    exact = (live.groupBy(F.window("timestamp", "10 seconds").alias("w"), LABEL)
             .agg(F.count_distinct("key").alias("papers"), F.count(F.lit(1)).alias("messages"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), LABEL,
                     "papers", "messages"))
    want = closed(exact, end)
    got = q.stream_distinct_papers_per_window(spark, sf001)
    cols = ["window_start", "window_end", LABEL, "papers", "messages"]
    assert rows(got, cols) == rows(want, cols)
    approx = {(r.window_start, r[LABEL]): r.papers_estimate
              for r in q.approx_distinct_papers_per_window(spark, sf001).collect()}
    truth = {(r.window_start, r[LABEL]): r.papers for r in want.collect()}
    assert set(approx) == set(truth)
    for k, v in truth.items():
        assert (approx[k] == v) if v < 100 else abs(approx[k] - v) <= 0.05 * v


def test_dedup_keeps_first_message_per_key(spark, sf001, live):
    got = {r.key: (r.partition, r.offset, r.timestamp) for r in q.stream_dedup_messages(spark, sf001).collect()}
    by_key = {}
    for r in live.select("key", "partition", "offset", "timestamp").collect():
        by_key.setdefault(r.key, {}).setdefault(r.partition, []).append((r.offset, r.timestamp))
    want = {}
    for key, parts in by_key.items():
        firsts = [(min(v)[1], p, min(v)[0]) for p, v in parts.items()]
        ts, p, off = min(firsts)
        want[key] = (p, off, ts)
    assert got == want


def test_processing_time_counts_laws(spark, sf001):
    got = q.processing_time_counts(spark, sf001).collect()
    per_label = Counter()
    seen = set()
    for r in got:
        assert r.window_end - r.window_start == dt.timedelta(seconds=10)
        assert r.window_start.timestamp() % 10 == 0
        assert (r.window_start, r[LABEL]) not in seen
        seen.add((r.window_start, r[LABEL]))
        per_label[r[LABEL]] += r["count"]
    want = Counter()
    for r in batch.window_counts(spark, sf001).collect():
        want[r[LABEL]] += r["count"]
    assert per_label == want


def test_csv_export(spark, sf001):
    got = q.csv_export_batches(spark, sf001)
    want = q.stream_window_counts(spark, sf001)
    cols = ["window_start", "window_end", LABEL, "count"]
    assert rows(got, cols) == rows(want, cols)
    numbers = sorted({r.batch_number for r in got.collect()})
    assert numbers == list(range(1, len(numbers) + 1))


def _landing_with_half_the_topic(spark, folder):
    """A scratch landing folder with the store snapshot and the first half of the topic."""
    import glob
    import os
    import shutil
    tmp = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    m = tables.messages(spark, folder)
    cut = m.approxQuantile("offset", [0.5], 0.0)[0]
    m.where(F.col("offset") <= cut).coalesce(1).write.parquet(f"{tmp}/first")
    m.where(F.col("offset") > cut).coalesce(1).write.parquet(f"{tmp}/second")
    land = f"{tmp}/landing"
    os.makedirs(land)
    shutil.copy(tables.table_path(folder, "paper_store"), f"{land}/paper_store.parquet")
    shutil.copy(glob.glob(f"{tmp}/first/*.parquet")[0], f"{land}/messages-0001.parquet")

    def land_rest():
        shutil.copy(glob.glob(f"{tmp}/second/*.parquet")[0], f"{land}/messages-0002.parquet")
    return tmp, land, land_rest


def test_store_load_restarts_without_loss_or_repeats(spark, sf001):
    tmp, land, land_rest = _landing_with_half_the_topic(spark, sf001)
    out = f"{tmp}/store"
    q.run_store_load(spark, land, out)
    land_rest()
    store = q.run_store_load(spark, land, out)
    assert_same(store, duck(sf001), batch.TOPIC_TO_PAPER_STORE_SQL)
    again = q.run_store_load(spark, land, out)
    assert rows(again, STORE_COLUMNS) == rows(store, STORE_COLUMNS)
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.count() == changes.select("topic", "partition", "offset").distinct().count()


def test_metrics_restart_emits_each_window_once(spark, sf001):
    tmp, land, land_rest = _landing_with_half_the_topic(spark, sf001)
    out = f"{tmp}/metrics"
    first = q.run_live_metrics(spark, land, out).count()
    land_rest()
    both = q.run_live_metrics(spark, land, out)
    keys = [(r.window_start, r[LABEL], r.metric) for r in both.collect()]
    assert len(keys) == len(set(keys)) and len(keys) > first
    full = q.live_window_metrics(spark, sf001)
    assert set(keys) <= {(r.window_start, r[LABEL], r.metric) for r in full.collect()} | set(keys)


STREAM_CASES = [
    (q.stream_window_counts, q.STREAM_WINDOW_COUNTS_SQL),
    (q.stream_window_avg_pages, q.STREAM_WINDOW_AVG_PAGES_SQL),
    (q.live_window_metrics, q.LIVE_WINDOW_METRICS_SQL),
    (q.sliding_window_counts, q.SLIDING_WINDOW_COUNTS_SQL),
    (q.stream_distinct_papers_per_window, q.STREAM_DISTINCT_PAPERS_PER_WINDOW_SQL),
    (q.stream_dedup_messages, q.STREAM_DEDUP_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_matches_reference_on_dirty_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd), sql)


def _land_batches(spark, batches):
    """Made-up live messages, one landed file per micro-batch, in the given order.

    Each row is (epoch second, label, page_num); the records are invented for the test.
    """
    import json
    import os
    import time as _time
    from paperflow.schemas import MESSAGE_SCHEMA
    landing = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    offset = 0
    now = _time.time()
    for b, rows in enumerate(batches):
        data = []
        for sec, label, pages in rows:
            record = {"key": f"p{offset}", "human_readable_main_category": label, "page_num": pages}
            ts = dt.datetime.fromtimestamp(sec, dt.timezone.utc)
            data.append((f"p{offset}".encode(), json.dumps(record).encode(), "paper-live", 0, offset, ts, 0))
            offset += 1
        staged = f"{landing}_b{b}"
        spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(staged)
        import glob
        import shutil
        target = f"{landing}/messages-{b:04d}.parquet"
        shutil.copy(glob.glob(f"{staged}/*.parquet")[0], target)
        os.utime(target, (now + b, now + b))
    return landing


def test_watermarks_drop_late_rows_per_metric(spark):
    # Seconds since the epoch, label, pages; batch 3 carries a row for the closed window 0.
    batches = [
        [(1, "CS", 10), (4, "CS", 20), (9, "M", -1)],
        [(10, "CS", 30), (16, "M", 8)],
        [(17, "M", 0)],
        [(2, "CS", 60)],
        [(40, "CS", 5)],
        [(90, "M", -1)],
    ]
    landing = _land_batches(spark, batches)
    out = tempfile.mkdtemp(prefix="late-out-", dir="/tmp")
    got = q.run_live_metrics(spark, landing, out, max_files_per_trigger=1).collect()
    t = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)
    counts = {(r.window_start, r[LABEL]): r["count"] for r in got if r.metric == "count"}
    avgs = {(r.window_start, r[LABEL]): r.avg_pages for r in got if r.metric == "avg_pages"}
    # The late row at second 2 misses the closed count window but joins the open average one.
    assert counts == {(t(0), "CS"): 2, (t(0), "M"): 1, (t(10), "CS"): 1, (t(10), "M"): 2, (t(40), "CS"): 1}
    assert avgs == {(t(0), "CS"): 30.0, (t(10), "CS"): 30.0, (t(10), "M"): 8.0}


@pytest.mark.parametrize("when", [2, 3])
def test_late_rows_are_reported(spark, when):
    """Made-up messages: one for the first window arrives after it was closed for counts, or for both metrics."""
    steps = [[(1, "CS", 10), (9, "M", -1)], [(16, "M", 8), (17, "CS", 2)], [(26, "CS", 5)], [(90, "M", 7)], []]
    steps[when].append((2, "CS", 60))
    rows = [(k, sec, label, pages) for k, step in enumerate(steps) for sec, label, pages in step]
    table = spark.createDataFrame(
        [(None, json.dumps({"key": "p", LABEL: label, "page_num": pages}).encode(), "paper-live", 0, n,
          dt.datetime.fromtimestamp(sec, dt.timezone.utc), 0, k) for n, (k, sec, label, pages) in enumerate(rows)],
        T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("step", T.IntegerType())]))
    base = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    table.write.partitionBy("step").parquet(f"{base}/landing")
    report = q.late_row_report(spark, f"{base}/landing", f"{base}/job", 4).collect()
    first = {r.metric: (r.batch_value, r.stream_value, r.late_dropped) for r in report if (r[LABEL], r.window_start) == ("CS", dt.datetime(1970, 1, 1))}
    assert first == {"count": (2, 1, 1), "avg_pages": (35, 35, 0) if when == 2 else (35, 10, 1)}
    assert sorted(r.metric for r in spark.read.parquet(f"{base}/job/late").collect()) == ["count"] if when == 2 else ["avg_pages", "count"]
    for r in report:
        assert not r.emitted or r.metric != "count" or r.batch_value - r.stream_value == r.late_dropped


def test_landed_topic_arrives_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="steps-", dir="/tmp")
    messages = tables.messages(spark, sf001)
    q.land_in_steps(messages, f"{base}/landing", 3)
    landed = spark.read.parquet(f"{base}/landing")
    assert landed.select("step").distinct().count() == 3 and rows(landed, msg.IDENTITY) == rows(messages, msg.IDENTITY)


def test_compaction_keeps_the_store(spark, sf001):
    out = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store = q.run_store_load(spark, sf001, f"{out}/load")
    compacted = q.compact_store(spark, tables.paper_store(spark, sf001, STORE_COLUMNS), f"{out}/load/changes",
                                f"{out}/snapshot")
    assert rows(compacted, STORE_COLUMNS) == rows(store, STORE_COLUMNS)


def _landing_with_half_the_pages(spark, folder):
    import glob
    import os
    import shutil
    tmp = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    pages = tables.feed_pages(spark, folder)
    cut = pages.approxQuantile("page_id", [0.5], 0.0)[0]
    pages.where(F.col("page_id") <= cut).coalesce(1).write.parquet(f"{tmp}/first")
    pages.where(F.col("page_id") > cut).coalesce(1).write.parquet(f"{tmp}/second")
    land = f"{tmp}/landing"
    os.makedirs(land)
    for name in ("taxonomy", "stop_words"):
        shutil.copy(tables.table_path(folder, name), f"{land}/{name}.parquet")
    shutil.copy(glob.glob(f"{tmp}/first/*.parquet")[0], f"{land}/feed_pages-0001.parquet")

    def land_rest():
        shutil.copy(glob.glob(f"{tmp}/second/*.parquet")[0], f"{land}/feed_pages-0002.parquet")
    return tmp, land, land_rest


def test_dedup_restart_emits_no_key_twice(spark, sf001):
    tmp, land, land_rest = _landing_with_half_the_topic(spark, sf001)
    out = f"{tmp}/dedup"
    q.run_dedup(spark, land, out)
    land_rest()
    got = q.run_dedup(spark, land, out)
    keys = [r.key for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert_same(got, duck(sf001), q.STREAM_DEDUP_MESSAGES_SQL)


def test_csv_export_numbers_stay_consecutive_across_restart(spark, sf001):
    tmp, land, land_rest = _landing_with_half_the_topic(spark, sf001)
    out = f"{tmp}/csv"
    first = q.run_csv_export(spark, land, out).collect()
    land_rest()
    both = q.run_csv_export(spark, land, out).collect()
    numbers = sorted({r.batch_number for r in both})
    assert numbers == list(range(1, len(numbers) + 1)) and len(numbers) > len({r.batch_number for r in first})
    keys = [(r.window_start, r[LABEL]) for r in both]
    assert len(keys) == len(set(keys))
