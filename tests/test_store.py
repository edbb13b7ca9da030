"""The store table, the one-run backfill, the live flow, paper history and trending keywords."""

from __future__ import annotations

import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from paperflow.operators import bucket_table
from paperflow.plans import streams
from paperflow.plans.common import load_stop_words, load_taxonomy
from paperflow.schemas import FEED_PAGE_SCHEMA, MESSAGE_SCHEMA
from paperflow.sources import tables
from paperflow.streaming import jobs
from tests.oracle import  spark_rows


def test_folding_rewrites_only_touched_buckets(spark, odd):
    """Made-up changes to one paper leave the files of all other buckets alone; a broken run changes nothing."""
    root = tempfile.mkdtemp(prefix="buckets-", dir="/tmp")
    rows = spark.range(200).selectExpr("'p' || id AS _id", "id AS n")
    first = bucket_table.create_table(spark, rows, "_id", root, 1, 8)
    assert first.written == dict.fromkeys(range(8), 1)
    bucket = rows.where("_id = 'p7'").select(first.bucket("_id")).first()[0]
    mine = first.read(spark, [bucket]).withColumn("n", F.when(F.col("_id") == "p7", -1).otherwise(F.col("n")))
    mine.write.parquet(f"{root}/v=2/bucket={bucket}")  # a run that ended before its list was written
    assert bucket_table.open_table(spark, root) == first
    second = bucket_table.write_buckets(spark, mine, "_id", first, 2)
    assert second.written == {**first.written, bucket: 2} and bucket_table.open_table(spark, root) == second
    assert {r["_id"]: r.n for r in second.read(spark).collect()} == {f"p{k}": -1 if k == 7 else k for k in range(200)}
    assert first.read(spark).where("n < 0").isEmpty()


def test_empty_bucket_table(spark):
    root = tempfile.mkdtemp(prefix="buckets-", dir="/tmp")
    rows = spark.range(3).selectExpr("'p' || id AS _id", "id AS n")
    empty = bucket_table.create_table(spark, rows.where("false"), "_id", root, 1, 4)
    assert bucket_table.open_table(spark, root).read(spark).count() == 0
    assert bucket_table.write_buckets(spark, rows, "_id", empty, 2).read(spark).count() == 3


def run_until_read(spark, queries, job, *args):
    """Result of a job that runs on, stopped after its ``queries`` streams have read everything."""
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(job, *args, {"processingTime": "1 second"})
        while len(spark.streams.active) < queries and not result.done():
            time.sleep(0.2)
        active = spark.streams.active
        for query in active:
            query.processAllAvailable()
        for query in active:
            query.stop()
        return result.result()


def test_live_flow_runs_until_stopped(spark, sf001):
    out = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    pages = tables.stream_table(spark, sf001, "feed_pages", FEED_PAGE_SCHEMA)
    got = run_until_read(spark, 3, streams.run_live_feed, pages, load_taxonomy(spark, sf001), load_stop_words(spark, sf001), out)
    want = streams.live_feed_to_metrics(spark, sf001)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns) and got.count() > 0


def test_windows_appear_while_pages_arrive(spark, sf001):
    landing, out = tempfile.mkdtemp(prefix="pages-", dir="/tmp"), tempfile.mkdtemp(prefix="live-", dir="/tmp")
    pages = tables.feed_pages(spark, sf001).withColumn("half", F.ntile(2).over(Window.orderBy("fetched_at")))
    part = [pages.where(F.col("half") == k).drop("half") for k in (1, 2)]
    part[0].write.parquet(f"{landing}/feed_pages-1.parquet")
    source = tables.stream_table(spark, landing, "feed_pages", FEED_PAGE_SCHEMA)
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(streams.run_live_feed, source, load_taxonomy(spark, sf001), load_stop_words(spark, sf001), out,
                             {"processingTime": "1 second"})
        deadline = time.time() + 120
        while not result.done() and (tables.read_if_present(spark, f"{out}/counts", "count long") is None
                                     or spark.read.schema("count long").parquet(f"{out}/counts").isEmpty()):
            assert time.time() < deadline
            time.sleep(1)
        assert len(spark.streams.active) == 3
        part[1].write.parquet(f"{landing}/feed_pages-2.parquet")
        active = spark.streams.active
        for query in [*active, *active]:  # the metrics read what the first publishes
            query.processAllAvailable()
        for query in active:
            query.stop()
        got = result.result()
    want = streams.live_feed_to_metrics(spark, sf001)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


def test_failure_of_one_stream_stops_the_others(spark, odd):
    out = tempfile.mkdtemp(prefix="fail-", dir="/tmp")
    source = tables.stream_table(spark, odd, "messages", MESSAGE_SCHEMA)

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure")

    on = {"processingTime": "1 second"}
    queries = [jobs.start_to_files(source, f"{out}/good", f"{out}/c1", trigger=on),
               jobs.start_foreach(source, fail, f"{out}/c2", trigger=on)]
    with pytest.raises(StreamingQueryException):
        jobs.await_all(queries)
    assert not any(query.isActive for query in queries)
