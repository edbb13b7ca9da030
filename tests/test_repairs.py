"""Repairs of rejected messages against the reference query and on messages made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from paperflow.plans import repairs as q
from paperflow.schemas import MESSAGE_SCHEMA, STORE_SCHEMA
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(q.repair_rejected_messages(spark, folder), duck(folder), q.REPAIR_REJECTED_MESSAGES_SQL)


def test_repairs_and_what_they_replace(spark):
    """Faulty messages made up for the test."""
    sent = [
        (None, {"key": "a", "page_num": "+12", "published_year": "2020"}),      # 0: stored
        (None, {"key": "b", "page_num": "7"}),                                  # 1: a later sound message follows
        (None, {"key": "b", "page_num": 8}),
        (b"c", {"key": "", "categories": " cs.LG ,, math.CO\t"}),               # 3: takes the message's key
        (b"\xff", {"title": "t"}),                                              # 4: no usable key
        (b"d", {"key": 5}), (b"d", {"key": "d", "page_num": "12 pages"}), (b"d", {"key": "d", "page_num": "99999999999"}),
        (b"d", {"key": "d", "human_readable_categories": "Other", "title": "new"}),  # 8: stored
        (b"d", [1]), (b"d", None),
    ]
    rows = [(k, bytearray(json.dumps(v).encode()) if v is not None else None, "paper-backfill", 0, n, dt.datetime(2024, 1, 1), 0)
            for n, (k, v) in enumerate(sent)]
    messages = spark.createDataFrame([(bytearray(r[0]) if r[0] is not None else None, *r[1:]) for r in rows + rows[:1]], MESSAGE_SCHEMA)
    store = spark.createDataFrame([(k, "old", *[None] * 12) for k in "bdz"], STORE_SCHEMA)
    out = tempfile.mkdtemp(prefix="repairs-", dir="/tmp")
    for _ in range(2):  # a second run changes nothing
        found = {r.offset: r for r in q.run_repairs(messages, store, out).collect()}
        assert {n: r.outcome for n, r in found.items()} == {
            0: "stored", 1: "outdated", 3: "stored", 4: "lost", 5: "lost", 6: "lost", 7: "lost", 8: "stored", 9: "lost", 10: "lost"}
        assert (found[0].page_num, found[0].published_year, found[1].page_num) == (12, 2020, 7)
        assert (found[3].key, found[3].categories, found[8].human_readable_categories) == ("c", ["cs.LG", "math.CO"], [])
        assert spark_rows(spark.read.parquet(f"{out}/store"), ["_id", "title"]) == {
            (k, t): 1 for k, t in [("a", None), ("b", "old"), ("c", None), ("d", "new"), ("z", "old")]}
        assert {r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()} == {4, 5, 6, 7, 9, 10}


def test_nothing_to_repair(spark):
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    store = spark.createDataFrame([("a", *[None] * 13)], STORE_SCHEMA)
    assert q.run_repairs(empty, store, tempfile.mkdtemp(prefix="repairs-", dir="/tmp")).isEmpty()
