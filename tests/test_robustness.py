"""Malformed input, tables in many files, and storage that fails; all content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from paperflow.plans import entry_reports, streams
from paperflow.schemas import MESSAGE_SCHEMA
from paperflow.sources import messages, tables

AT = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("text,reason", [
    ('{"key":"a"}', None), (' {"key":"a"}\n', None), ('{"key":"a","key":"b"}', None),
    ('{"key":"a"} junk', "bad_json"), ('{"key":"a"}{"key":"b"}', "bad_json"), ('{"key":"a"},{"key":"b"}', "bad_json"),
    ('{"key":"a"}] [1', "bad_json"), ('{"key":"a"}} x', "bad_json"), ('{"key":"a"},"w":{"b":1}', "bad_json"),
    ('[{"key":"a"}]', "bad_json"), ('"a"', "bad_json"), ("", "bad_json"), (None, "null_value"), ("{}", "no_key"),
])
def test_a_message_is_one_json_object(spark, text, reason):
    row = (None, None if text is None else bytearray(text.encode()), "t", 0, 1, AT, 0)
    frame = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert messages.decode(frame).first()["reason"] == reason


FEED = '<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>x</id></entry><entry><title>no id</title></entry></feed>'


@pytest.mark.parametrize("query", [streams.stream_window_counts, streams.processing_time_counts])
def test_streams_read_tables_that_are_folders(spark, tiny, tmp_path, query):
    tables.messages(spark, tiny).repartition(3).write.parquet(str(tmp_path / "messages.parquet"))
    total = lambda folder: query(spark, folder).agg(F.sum("count")).first()[0]
    assert total(str(tmp_path)) == total(tiny) > 0


def test_odd_labels_survive_the_csv_export(spark, tmp_path):
    labels = [" CS ", "", "a\nb", 'say "x"', "a,b", "\\", "plain"]
    def message(k, label, second):
        value = f'{{"key":"{k}","human_readable_main_category":"{label}"}}'
        return None, bytearray(value.encode()), messages.LIVE_TOPIC, 0, k, AT + dt.timedelta(seconds=second), 0
    escaped = [x.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") for x in labels]
    rows = [message(k, x, 1) for k, x in enumerate(escaped)] + [message(99, "end", 100)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages.parquet"))
    found = streams.csv_export_batches(spark, str(tmp_path)).collect()
    assert sorted(r.human_readable_main_category for r in found) == sorted(labels)


def test_reports_read_only_what_they_need(spark, tiny):
    for report in (entry_reports.page_count_histogram, entry_reports.papers_per_category_month, entry_reports.revision_lag):
        plan = report(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
        scan = report(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "summary" not in scan.split("ReadSchema")[-1] and "array_except" not in plan
